"""Mix the sources of a corpus to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate, so each source reaches its target share in
expectation.  The draw inverts the Poisson distribution at a hash of the
document, which makes it repeatable: a task that runs again draws the same
counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.steps import fresh, stored

#: A rate above this is drawn as a sum of independent draws with smaller rates.
PIECE_RATE = 8.0
#: A task makes the copies of so many draws of a document; further ones are spread over other tasks.
PIECES_AT_ONCE = 64
#: Sources up to this number are broadcast with their rates; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def poisson_table(rate: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2, ... until the rest cannot be told from 0."""
    term, total, out = math.exp(-rate), 0.0, []
    for k in range(int(rate + 12 * math.sqrt(rate) + 24)):
        total += term
        out.append(min(total, 1.0))
        term *= rate / (k + 1)
    return out


def repetition_rates(docs: DataFrame, source_col: str, weights: dict[str, float] | None,
                     size: float) -> DataFrame:
    """Mean repetitions for each source: target documents over present documents.

    ``weights`` maps sources to relative weights, and a source it does not name
    gets none.  Without ``weights`` every source gets the same share.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.lit(1.0))
    else:
        pairs = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
        found = F.create_map(*pairs)[F.col("source")] if pairs else F.lit(None).cast("double")
        counts = counts.withColumn("weight", F.coalesce(found, F.lit(0.0)))
    counts = stored(counts)
    docs_in_all, weight_in_all = counts.agg(F.sum("n"), F.sum("weight")).first()
    scale = size * docs_in_all / weight_in_all if weight_in_all else 0.0
    return counts.select("source", (F.col("weight") * scale / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", copy_col: str = "copy") -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order.

    ``size`` is the wanted size of the result as a multiple of the input.  All
    columns of ``docs`` stay, and ``copy_col`` tells a document's repetitions
    apart; a column of that name is replaced.  A null source is a source of its own.  Rows that repeat an id and
    text draw the same number.  An empty table gives an empty result.
    """
    rates = repetition_rates(docs, source_col, weights, size)
    n_sources, highest = rates.agg(F.count("*"), F.max("rate")).first()
    pieces = F.greatest(F.ceil(F.col("rate") / PIECE_RATE), F.lit(1))
    cumulative = F.udf(poisson_table, T.ArrayType(T.DoubleType()))
    key, n_pieces, table, part, piece, times, order = fresh(
        docs, "mix_source", "mix_pieces", "mix_table", "mix_part", "mix_piece", "mix_times", "mix_order")
    rates = rates.select(F.col("source").alias(key), pieces.alias(n_pieces),
                         cumulative(F.col("rate") / pieces).alias(table))
    few = F.col(n_pieces) <= PIECES_AT_ONCE

    def matched(some: DataFrame) -> DataFrame:
        return docs.join(F.broadcast(some) if n_sources <= BROADCAST_SOURCES else some, docs[source_col].eqNullSafe(some[key]))
    drawn = matched(rates.where(few)).withColumn(part, F.lit(0))
    if (highest or 0) > PIECE_RATE * PIECES_AT_ONCE:
        parts = F.sequence(F.lit(0), F.ceil(F.col(n_pieces) / PIECES_AT_ONCE).cast("int") - 1)
        many = matched(rates.where(~few)).withColumn(part, F.explode(parts))
        drawn = drawn.unionByName(many.repartition(F.xxhash64(id_col, text_col, part)))

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != copy_col.lower()]
    identity = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    # 53 random bits as a number between 0 and 1
    uniform = F.shiftrightunsigned(F.xxhash64(identity, F.col(piece)), 11) / F.lit(float(1 << 53))
    first = F.col(part) * PIECES_AT_ONCE + 1
    last = F.least(F.col(n_pieces).cast("int"), first + PIECES_AT_ONCE - 1)
    drawn = (drawn.withColumn(piece, F.explode(F.sequence(first, last)))
             .withColumn(times, F.size(F.filter(F.col(table), lambda p: p <= uniform)))
             .where(F.col(times) > 0)
             .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))))
    number = (F.col(piece) - 1) * len(poisson_table(PIECE_RATE)) + F.col(times)
    copies = drawn.select(*kept, number.cast("long").alias(copy_col), identity.alias(key))
    copies = copies.withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(key), F.col(copy_col))).drop(key)
    return copies.repartition(F.col(order)).sortWithinPartitions(order).drop(order)
