"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(labelled: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` ids of every label, in the order of a hash of the id.

    Rows with a null id or label take no part, and repeated ones count once.  The result is small enough to
    broadcast: its size is bounded by ``per_label`` and the number of labels,
    which must be few, as for languages.  Every task passes on no more than
    ``per_label`` rows of a label.
    """
    rows = labelled.select(id_col, label_col).where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).distinct()
    labels = sorted(r[0] for r in rows.select(label_col).distinct().collect())
    samples = [rows.where(F.col(label_col) == label).orderBy(F.xxhash64(id_col), id_col).limit(per_label)
               for label in labels]
    return reduce(DataFrame.union, samples, rows.limit(0))


def sampled_texts(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One text for each sampled id, of repeated ids the one with the smallest hash.

    Tasks keep one text of an id each, however often it is repeated.
    """
    texts = F.struct(F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    return (docs.join(F.broadcast(sample.select(id_col).distinct()), id_col, "left_semi").groupBy(id_col)
            .agg(F.min(texts).alias("one")).select(id_col, F.col("one.text").alias(text_col)))
