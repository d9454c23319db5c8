"""Near-duplicate texts by SimHash fingerprints.

Texts are linked if their 64-bit fingerprints differ in few bits.  The links come
from a self-join of a binary trie: pairs of its nodes are walked down together
while the differing bits add up, and a pair is given up once they exceed the
limit.  To spread the trie over tasks, the bits are cut into blocks.  With
``d`` differing bits allowed and ``d + 3`` blocks, at least three blocks agree in
every linked pair, so each choice of three blocks gives a trie that starts with
them, and only nodes below an equal start need to meet.  A start with too many
fingerprints below it is extended in the same way: the other bits are cut into
``d + 1`` blocks, of which one more agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.steps import fresh, stored, written

SEED = 42
#: Fingerprints that one task joins at a time, and node pairs that it walks at once.
SHARD_ROWS = 50_000
#: A start with more fingerprints than this below it is extended.
GROUP_ROWS = 50_000
FRONTIER = 1 << 20
_AGREEING = 3


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as an unsigned number: a bit is 1 if over half the shingles' hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = max(len(words) - shingle_words + 1, 1)
    starts = np.concatenate([[0], ends[:last - 1]]).tolist()
    ends = (ends[-last:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for i in range(0, last, 1 << 14):
        part = np.ascontiguousarray(hashes[i:i + (1 << 14)]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of every whole text as a signed 64-bit number."""
    def compute(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return F.pandas_udf(compute, "long")(text)


def longer_starts(start: int, max_bits: int, agreeing: int) -> list[int]:
    """``start``, a mask of bits, with every choice of ``agreeing`` blocks of the other bits added."""
    free = [bit for bit in range(64) if not start >> bit & 1]
    blocks = [sum(1 << bit for bit in b.tolist()) for b in np.array_split(np.array(free), max_bits + agreeing)]
    return [start | sum(chosen) for chosen in combinations(blocks, agreeing)]


def reorder(values: np.ndarray, order: list[int]) -> np.ndarray:
    """``values`` with bit ``order[0]`` as the highest bit, ``order[1]`` as the next, and so on."""
    out = np.zeros_like(values)
    for i, bit in enumerate(order):
        out |= ((values >> np.uint64(bit)) & np.uint64(1)) << np.uint64(63 - i)
    return out


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking items ``a`` with items ``b``; a label is the smallest item."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels = further
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def trie_components(trie: np.ndarray, values: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Component of each value among those of the same trie with the same start.

    ``trie`` numbers the trie of every value and ``starts`` its first bits that must
    agree.  Values are distinct and sorted in each trie, and the tries are in
    order.  A trie is implied by the order: a node is a range of values.  The limit is
    raised bit by bit, and node pairs that already lie in one component are left
    out, so a dense group costs no more than its links need.
    """
    ones = np.zeros((65, len(values) + 1), np.int32)
    for depth in range(int(starts.min()), 64):
        np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1), out=ones[depth, 1:])
    labels = np.arange(len(values))
    start_bits = values >> (64 - starts).astype(np.uint64)
    edges = np.flatnonzero((np.diff(start_bits) != 0) | (np.diff(trie) != 0)) + 1
    lows, highs = np.r_[0, edges], np.r_[edges, len(values)]
    several = highs - lows > 1
    root = np.stack([lows, highs, lows, highs, np.zeros(len(lows), np.int64), starts[lows]])[:, several]
    for limit in range(1, max_bits + 1):
        todo = [root]
        while todo:
            pairs = todo.pop()
            if pairs.shape[1] > FRONTIER:
                todo += np.array_split(pairs, 2, axis=1)
                continue
            # runs of equal labels tell whether a whole range lies in one component
            runs = np.r_[0, np.cumsum(np.diff(labels) != 0)]
            a, a_end, b, b_end, _, _ = pairs
            joined = (labels[a] == labels[b]) & (runs[a] == runs[a_end - 1]) & (runs[b] == runs[b_end - 1])
            a, a_end, b, b_end, bits, depth = pairs[:, ~joined]
            single = (a_end - a == 1) & (b_end - b == 1)
            near = single & (np.bitwise_count(values[a] ^ values[b]) <= limit)
            labels = merge(labels, a[near], b[near])
            a, a_end, b, b_end, bits, depth = (x[~single] for x in (a, a_end, b, b_end, bits, depth))
            if not len(a):
                continue
            a_cut = a_end - (ones[depth, a_end] - ones[depth, a])
            b_cut = b_end - (ones[depth, b_end] - ones[depth, b])
            same = (a == b) & (a_end == b_end)
            parts = [(a, a_cut, b, b_cut, bits), (a_cut, a_end, b_cut, b_end, bits), (a, a_cut, b_cut, b_end, bits + 1)]
            parts = [np.stack([*p, depth + 1]) for p in parts]
            parts.append(np.stack([a_cut, a_end, b, b_cut, bits + 1, depth + 1])[:, ~same])
            below = np.concatenate(parts, axis=1)
            full = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= limit)
            lone = (below[0] == below[2]) & (below[1] - below[0] == 1) & (below[1] == below[3])
            below = below[:, full & ~lone]
            if below.shape[1]:
                todo.append(below)
    return labels


def trie_starts(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint with the starts (``agreed``, masks of bits) under which it meets others.

    Any two fingerprints within ``max_bits`` of each other agree in a start that both
    have.  No more than ``GROUP_ROWS`` agree in one, or 2 to the power of ``max_bits``.
    """
    def signed(masks: list[int]) -> list[int]:
        return [m - (1 << 64) if m >> 63 else m for m in masks]

    first = signed(longer_starts(0, max_bits, _AGREEING))
    rows = prints.select("fingerprint", F.explode(F.array(*map(F.lit, first))).alias("agreed"))
    fitting = []
    while True:
        rows = rows.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("agreed")))
        large = written(rows.groupBy("agreed", "bits").agg(F.count("*").alias("n"))
                        .where((F.col("n") > GROUP_ROWS) & (F.bit_count("agreed") < 64 - max_bits)).drop("n"))
        if large.isEmpty():
            break
        fitting.append(rows.join(large, ["agreed", "bits"], "left_anti").select("fingerprint", "agreed"))
        # there are only so many masks, however many starts are too large
        steps = [(m, signed(longer_starts(m % (1 << 64), max_bits, 1))) for m, in large.select("agreed").distinct().collect()]
        longer = prints.sparkSession.createDataFrame(steps, "agreed long, longer array<long>")
        rows = written(rows.join(large, ["agreed", "bits"], "left_semi").join(longer, "agreed")
                       .select("fingerprint", F.explode("longer").alias("agreed")).distinct())
    rows = rows.select("fingerprint", "agreed")
    for more in fitting:
        rows = rows.union(more)
    return rows.distinct() if fitting else rows


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that connect all fingerprints within ``max_bits`` of each other, as stars.

    ``prints`` has distinct values in column ``fingerprint``.  A group of near
    fingerprints gives one link for each member, not one for each pair.
    """
    met = trie_starts(prints, max_bits)
    shards = met.count() // SHARD_ROWS + 1
    shard = F.pmod(F.xxhash64("agreed", F.col("fingerprint").bitwiseAND(F.col("agreed"))), F.lit(shards)).cast("int")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        masks, trie = np.unique(rows["agreed"].to_numpy(), return_inverse=True)
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        turned = np.empty_like(values)
        for i, mask in enumerate(masks.tolist()):
            order = sorted(range(64), key=lambda bit: not mask >> bit & 1)
            turned[trie == i] = reorder(values[trie == i], order)
        rank = np.lexsort((turned, trie))
        starts = np.bitwise_count(masks.view(np.uint64)).astype(np.int64)[trie]
        labels = trie_components(trie[rank], turned[rank], starts[rank], max_bits)
        values = values[rank].view(np.int64)
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"u": values[linked], "v": values[labels[linked]]}).drop_duplicates()

    return met.withColumn("shard", shard).groupBy("shard").applyInPandas(join, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint and component_id.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer.  ``component_id`` is the smallest id that links reach from a document,
    its own included; it is null only if none of them has an id.  Texts without
    words have fingerprint zero and are linked like any other.  ``text_key`` is a
    hash of the text, which tells rows with the same id apart.
    """
    known = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                               fingerprints(F.col(text_col), shingle_words).alias("fingerprint")))
    smallest = stored(known.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(link_fingerprints(smallest.select("fingerprint"), max_bits))
    linked = smallest.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = linked.join(ids, "root").select("fingerprint", "component_id")
    return known.join(classes, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with only the document with the smallest id of every group of near duplicates.

    All columns stay.  Of rows that share this id, the one with the smallest text
    hash stays.  Groups without any id are kept whole.
    """
    classes = stored(near_duplicates(docs, shingle_words, max_bits, id_col, text_col))
    chosen = (classes.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id")
              .agg(F.min("text_key").alias("text_key"), F.count("*").alias("rows")))
    orphans = classes.where(F.col("component_id").isNull()).select("doc_id", "text_key", F.lit(1).alias("rows")).distinct()
    chosen = stored(chosen.union(orphans))
    doc, key, own, rows = fresh(docs, "kept_id", "kept_key", "text_key", "kept_rows")
    chosen = chosen.toDF(doc, key, rows)
    keyed = docs.withColumn(own, F.xxhash64(text_col))
    kept = keyed.join(chosen, keyed[id_col].eqNullSafe(chosen[doc]) & (keyed[own] == chosen[key]), "left_semi")
    if chosen.where(F.col(rows) > 1).isEmpty():
        return kept.drop(own)
    return kept.dropDuplicates([id_col, own]).drop(own)
