"""Exact top-k search by inner product, with bounds from segment statistics.

Each vector is cut into segments.  A segment's mean and deviation bound its
share of an inner product, which is the same as a lower bound on the distance.
Candidates are tested with few long segments first, then with more short ones,
and only the survivors are compared exactly.  Queries meet candidates in blocks
of bounded size, so every task's memory is bounded too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 16384
CANDIDATE_BLOCK = 16384
#: Segments at each resolution, coarse to fine.
LEVELS = (4, 16)
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 64, 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner product bounds that of the vectors from above.

    Per segment of length n these are the mean times the root of n, and the norm
    of the deviations from the mean (Cauchy-Schwarz bounds their product).
    """
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    means = [p.mean(1) if p.shape[1] else np.zeros(len(p)) for p in parts]
    roots = [m * np.sqrt(p.shape[1]) for m, p in zip(means, parts)]
    deviations = [np.linalg.norm(p - m[:, None], axis=1) for m, p in zip(means, parts)]
    return np.stack(roots + deviations, axis=1)


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    """The ``k`` best (query, id, score) of each query; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    new = np.r_[True, query[1:] != query[:-1]] if len(query) else np.zeros(0, bool)
    rank = np.arange(len(query)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return query[rank < k], ids[rank < k], scores[rank < k]


def search_block(query_ids, queries, ids, vectors, k: int):
    """Best candidates of one block for each query: query number, id and score."""
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in LEVELS]
    found = []
    for q in range(0, len(queries), _QUERIES_AT_ONCE):
        mine = slice(q, q + _QUERIES_AT_ONCE)
        count = len(queries[mine])
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        floor = np.full(count, -np.inf)  # the k-th best score so far

        def merge(at, c, scores):
            """The best so far and their k-th scores, with further (query, candidate) pairs."""
            merged = best_of(*(np.concatenate(x) for x in zip(best, (at, ids[c], scores))), k)
            full = np.bincount(merged[0], minlength=count) == k
            lowest = np.full(count, np.inf)
            np.minimum.at(lowest, merged[0], merged[2])
            return merged, np.where(full, lowest, -np.inf)

        for c in range(0, len(vectors), _CANDIDATES_AT_ONCE):
            theirs = slice(c, c + _CANDIDATES_AT_ONCE)
            bound = levels[0][0][mine] @ levels[0][1][theirs].T
            bound[query_ids[mine][:, None] == ids[theirs]] = -np.inf
            # the most promising candidates first: their scores rule out most others
            top = np.argpartition(-bound, min(k, bound.shape[1]) - 1, axis=1)[:, :k]
            at, near = np.repeat(np.arange(count), top.shape[1]), top.ravel()
            real = bound[at, near] > -np.inf
            at_once = np.einsum("ij,ij->i", queries[mine][at[real]], vectors[theirs][near[real]])
            best, floor = merge(at[real], near[real] + c, at_once)
            bound[at, near] = -np.inf
            # a little slack, as bounds are rounded sums
            enough = (floor - 1e-6 * np.abs(floor).clip(1, 1e300))[:, None]
            alive = (bound > -np.inf) & (bound >= enough)
            for own, other in levels[1:]:
                near = np.flatnonzero(alive.any(0))
                alive[:, near] &= own[mine] @ other[theirs][near].T >= enough
            near = np.flatnonzero(alive.any(0))
            exact = queries[mine] @ vectors[theirs][near].T  # sums of integers, so exact in any order
            at, column = np.nonzero(alive[:, near] & (exact >= floor[:, None]))
            best, floor = merge(at, near[column] + c, exact[at, column])
        found.append((best[0] + q, best[1], best[2]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
               vector_col: str = "vector") -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Vectors hold integers whose inner products stay below 2^53.  Columns:
    query_id, rank (from 1), vec_id, score; ties go to the smaller id.  A query
    is never its own result.  Rows with a null id or vector take no part, rows
    that repeat an id count once, with the greatest of their vectors, and only
    vectors of the same length are compared.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
        return (rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(vector_col).alias("vector"))
                .withColumn("length", F.size("vector")))

    queries, candidates = usable(queries), usable(candidates)
    # block counts follow the row counts, so blocks keep their size as tables grow
    n_query_blocks = queries.count() // QUERY_BLOCK + 1
    n_blocks = candidates.count() // CANDIDATE_BLOCK + 1

    def part(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.withColumn("query_block", part(n_query_blocks)).withColumn("block", every(n_blocks))
    held = candidates.withColumn("block", part(n_blocks)).withColumn("query_block", every(n_query_blocks))

    def search(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if own.empty or other.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, ids = own["id"].to_numpy(), other["id"].to_numpy()
        query, vec, score = search_block(query_ids, np.stack(own["vector"]).astype(float),
                                         ids, np.stack(other["vector"]).astype(float), k)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": vec, "score": score.astype(np.int64)})

    keys = ["length", "query_block", "block"]
    partial = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
