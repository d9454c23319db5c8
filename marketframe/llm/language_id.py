"""Tell the language of texts with a string kernel.

Two texts are similar if they share character n-grams of several lengths; how
often an n-gram occurs does not matter.  The kernel is approximated from
landmark texts (Nystroem), and one ridge regression per language separates it
from the rest.  The kernel is linear in the n-gram presences, so landmarks and
coefficients fold into one matrix, and a batch of texts is scored by one matrix
product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.samples import sample_ids, sampled_texts

BITS = 15
LONGEST = 3
BATCH = 128
_CHUNK = 1 << 20


def presences(texts: list[str | None]) -> np.ndarray:
    """One row for each text: 1 for every hashed n-gram of up to three characters it holds."""
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(out, texts):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        for start in range(0, len(codes), _CHUNK):
            part = codes[start:start + _CHUNK + LONGEST - 1]
            grams = np.zeros(len(part) + 1, np.uint32)
            for n in range(1, min(LONGEST, len(part)) + 1):
                grams = (grams[:-1] + part[n - 1:] + np.uint32(n)) * np.uint32(0x9E3779B1)
                row[grams >> np.uint32(32 - BITS)] = 1
    return out


def fit(texts: list[str | None], langs: list[str], landmarks: int = 256,
        ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """The languages, and for each a column of n-gram weights."""
    names = sorted(set(langs))
    grams = presences(texts)
    grams /= np.sqrt(np.maximum(grams.sum(1, keepdims=True), 1))
    spread = np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int)
    chosen = grams[spread]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = (grams @ chosen.T) @ root
    targets = np.where(np.array(langs)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1]), mapped.T @ targets)
    return names, (chosen.T @ (root @ solved)).astype(np.float32)


def learn_languages(docs: DataFrame, per_label: int = 300, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> tuple[list[str], np.ndarray] | None:
    """Fit on up to ``per_label`` whole texts of every language; rows without a language take no part, repeated ids count once.

    Returns None if no row has a language.
    """
    sample = sample_ids(docs, id_col, lang_col, per_label)
    rows = (sampled_texts(docs.where(F.col(lang_col).isNotNull()), sample, id_col, text_col)
            .join(F.broadcast(sample), id_col).select(id_col, text_col, lang_col).orderBy(lang_col, id_col).collect())
    return fit([r[1] for r in rows], [r[2] for r in rows]) if rows else None


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray] | None, text_col: str = "text",
                     result_col: str = "language") -> DataFrame:
    """Add a struct of the language (``lang``) and its score from 0 to 1 in ``result_col``, which is replaced.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if the model is None.
    """
    # one column of n-gram weights for each language: 128 KB each
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, weights = shared.value or ([], None)
        for texts in parts:
            lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if names and t and any(map(str.isalpha, t))]
            for start in range(0, len(known), BATCH):
                rows = known[start:start + BATCH]
                grams = presences([texts.iloc[i] for i in rows])
                margins = (grams @ weights) / np.sqrt(grams.sum(1, keepdims=True))
                best = margins.argmax(1)
                lang[rows] = np.array(names, object)[best]
                score[rows] = np.clip((margins[np.arange(len(rows)), best] + 1) / 2, 0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return docs.withColumn(result_col, F.pandas_udf(predict, "lang string, score double")(F.col(text_col)))
