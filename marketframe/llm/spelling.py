"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

One edit moves a word's vector of letter counts by two at most: a replaced letter
takes one away and adds one, an inserted one only adds.  K-d trees over these vectors
therefore find every word that may be near, leaving out all boxes that are further
away.  The order of the letters then decides.  Words are searched by pairs of
lengths: among those of their own length, and among those one letter longer.

The words of a length are split over tasks by the upper part of its tree.  A word is
searched for in every task whose box it can reach with one edit; their number grows
with the square of the upper part's depth, thus slowly.  No task returns pairs, only
each word's number of near words and the most frequent one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.steps import written
from marketframe.llm.words import blocks, span_hashes

#: Letter classes: a to z, and all others by the remainder of their code point.
CLASSES = 64
#: Words that one task indexes, and words that are compared one by one.
TASK_WORDS, LEAF_WORDS = 20_000, 48
#: The upper parts of the trees are fitted on about this many words.
SAMPLE_WORDS = 100_000
#: A task counts about this many different words before it passes them on.
HELD_WORDS = 500_000
#: Searches work on so many words or comparisons at once.
BLOCK = 1 << 22

ASCII_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

# A tree is a leaf (any value that is no tuple) or (letter class, count, low side, high side),
# where the low side has at most that count of the letter.


def letter_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the letters A to Z, a to z and U+00C0 to U+00FF in UTF-8 texts.

    Returns the bytes of the joined texts with A to Z in lower case, each run's start
    and end in them, and its number of letters.  Texts are joined by line ends.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    lead = data == 0xC3  # opens the two bytes of U+00C0 to U+00FF, and nothing else
    letters = ASCII_LETTERS[data] | lead
    letters[1:] |= lead[:-1]
    edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    leads = np.cumsum(lead, dtype=np.int32)
    return LOWER[data], starts, ends, ends - starts - (leads[ends - 1] - leads[starts - 1])


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Columns word and n: the runs of Latin letters of at least that length and frequency.

    Only A to Z are lower-cased.  Null texts have no words.  Tasks add up their own
    words before the shuffle.
    """
    def count(parts):
        found = Counter()
        for part in parts:
            for texts in blocks(part["text"]):
                data, starts, ends, lengths = letter_runs(texts)
                long = lengths >= min_length
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                for i, j, k in zip(starts[first].tolist(), ends[first].tolist(), n.tolist()):
                    found[raw[i:j]] += k
                if len(found) > HELD_WORDS:
                    yield _counted(found)
                    found.clear()
        if found:
            yield _counted(found)
    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(found: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())})


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def letter_counts(words: list[str]) -> np.ndarray:
    """Counts of every letter class (rows) in every word (columns)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = _codes(words).astype(np.int64)
    classes = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (CLASSES - 26))
    cells = np.bincount(classes * len(words) + np.repeat(np.arange(len(words)), lengths), minlength=CLASSES * len(words))
    return cells.reshape(CLASSES, len(words)).astype(np.uint8 if lengths.max(initial=0) < 256 else np.int32)


def grow(counts: np.ndarray, rows: np.ndarray, size: int, leaf):
    """A tree over the given columns of ``counts``, halved until ``size`` or fewer are left in a leaf.

    ``leaf`` turns the columns of a leaf into its value.
    """
    if len(rows) <= size:
        return leaf(rows)
    part = counts[:, rows]
    middle = np.partition(part, len(rows) // 2, axis=1)[:, len(rows) // 2].astype(np.int64)
    at = np.concatenate([middle, middle - 1])
    low = np.concatenate([(part <= middle[:, None]).sum(1), (part < middle[:, None]).sum(1)])
    best = int(np.abs(2 * low - len(rows)).argmin())
    if low[best] in (0, len(rows)):  # all have the same counts
        return leaf(rows)
    letter, at = best % CLASSES, int(at[best])
    side = part[letter] <= at
    return letter, at, grow(counts, rows[side], size, leaf), grow(counts, rows[~side], size, leaf)


def within_reach(tree, counts: np.ndarray, lose: int, gain: int) -> Iterator[tuple[object, np.ndarray]]:
    """Each leaf with the columns of ``counts`` that get into its box by losing and gaining so many letters."""
    none = np.zeros(counts.shape[1], np.int32)
    stack = [(tree, np.arange(counts.shape[1]), none, none, {})]
    while stack:
        node, rows, lost, gained, box = stack.pop()
        if not isinstance(node, tuple):
            yield node, rows
            continue
        letter, at, low, high = node
        least, most = box.get(letter, (0, 1 << 30))
        have = counts[letter][rows].astype(np.int32)
        losing = lost + np.maximum(have - at, 0) - np.maximum(have - most, 0)
        gaining = gained + np.maximum(at + 1 - have, 0) - np.maximum(least - have, 0)
        for child, span, keep in ((low, (least, at), losing <= lose), (high, (at + 1, most), gaining <= gain)):
            if keep.any():
                now = (losing[keep], gained[keep]) if child is low else (lost[keep], gaining[keep])
                stack.append((child, rows[keep], *now, box | {letter: span}))


def _signatures(counts: np.ndarray) -> np.ndarray:
    """64 bits for each word, of which a letter more or less flips at most one."""
    bits = np.zeros(counts.shape[1], np.uint64)
    for i in range(CLASSES):
        if i < 26:
            bits |= (counts[i] > 0).astype(np.uint64) << np.uint64(i)
            bits |= (counts[i] > 1).astype(np.uint64) << np.uint64(26 + i)
        else:
            bits ^= (counts[i] & 1).astype(np.uint64) << np.uint64(52 + i % 12)
    return bits


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one inserted in the longer."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= short.shape[1]


def near_pairs(queries: list[str], words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near pairs in two lists, each of words of one length, the queries' being the same or one less."""
    wide = len(words[0])
    same = len(queries[0]) == wide
    counts, theirs = letter_counts(words), letter_counts(queries)
    marks, their_marks = _signatures(counts), _signatures(theirs)
    letters, their_letters = _codes(words).reshape(-1, wide), _codes(queries).reshape(len(queries), -1)
    tree = grow(counts, np.arange(len(words)), LEAF_WORDS, lambda rows: rows)
    for leaf, rows in within_reach(tree, theirs, 1 if same else 0, 1):
        step = max(1, BLOCK // len(leaf))
        for i in range(0, len(rows), step):
            block = rows[i:i + step]
            a, b = np.nonzero(np.bitwise_count(their_marks[block][:, None] ^ marks[leaf]) <= 1 + same)
            a, b = block[a], leaf[b]
            for j in range(0, len(a), BLOCK // wide + 1):
                q, w = a[j:j + BLOCK // wide + 1], b[j:j + BLOCK // wide + 1]
                near = _one_edit(their_letters[q], letters[w])
                yield q[near], w[near]


def _upper_trees(vocabulary: DataFrame) -> dict[int, object]:
    """For every length with many words a tree whose leaves are numbers of tasks.

    Fitted on a sample of ``SAMPLE_WORDS`` words, or on all if there are fewer.
    """
    share = min(1.0, SAMPLE_WORDS / max(1, vocabulary.count()))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))
    lengths = defaultdict(list)
    for row in vocabulary.where(chosen).select("word").collect():
        lengths[len(row.word)].append(row.word)
    task = count(1)
    return {length: grow(letter_counts(words), np.arange(len(words)), max(8, int(TASK_WORDS * share)), lambda _: next(task))
            for length, words in sorted(lengths.items())}


def _deal(vocabulary: DataFrame, trees: dict[int, object]) -> DataFrame:
    """Each word once in the task that indexes it, and in every other one whose words it may be near."""
    def deal(parts):
        for part in parts:
            for length, rows in part.groupby(part["word"].str.len()):
                words, n = rows["word"].to_numpy(object), rows["n"].to_numpy()
                counts = letter_counts(list(words))
                for wide, lose, gain, home in ((length, 0, 0, True), (length, 1, 1, False), (length + 1, 0, 1, False)):
                    for task, found in within_reach(trees.get(wide, -wide), counts, lose, gain):
                        yield pd.DataFrame({"task": task, "word": words[found], "n": n[found], "home": home})
    return vocabulary.mapInPandas(deal, "task long, word string, n long, home boolean")


def _match(group: pd.DataFrame) -> pd.DataFrame:
    """The number of near words found for every word of a task, and the most frequent one."""
    group = group.sort_values("word").sort_values("n", ascending=False, kind="stable").reset_index(drop=True)
    words = group["word"].to_numpy(object)
    lengths = group["word"].str.len().to_numpy()
    home = np.flatnonzero(group["home"])
    near, best = np.zeros(len(group), np.int64), np.full(len(group), len(group))
    for length in np.unique(lengths) if len(home) else ():
        asked = np.flatnonzero((lengths == length) & ~group["home"].to_numpy())
        if not len(asked):
            continue
        for a, b in near_pairs(list(words[asked]), list(words[home])):
            a, b = asked[a], home[b]
            for of, other in ((a, b), (b, a)) if length < lengths[home[0]] else ((a, b),):
                np.add.at(near, of, 1)
                np.minimum.at(best, of, other)
    found = np.flatnonzero(near)
    return pd.DataFrame({"word": words[found], "n_near": near[found], "near": words[best[found]],
                         "near_n": group["n"].to_numpy()[best[found]]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Columns word, n, n_near, near and near_n for different words and their frequencies n.

    Two words are near if one inserted, deleted or replaced letter turns one into the
    other.  ``near`` is the most frequent near word, the first in code-point order among
    equals.
    """
    found = (_deal(vocabulary, _upper_trees(vocabulary)).groupBy("task")
             .applyInPandas(_match, "word string, n_near long, near string, near_n long"))
    rows = vocabulary.select("word", "n").unionByName(found, allowMissingColumns=True)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    return (rows.groupBy("word").agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """The words of a corpus, each with the usual spelling that it is probably a variant of.

    Columns: word; ``form``, its most frequent near word if that occurs at least
    ``times`` as often, else null; ``root``, the end of the chain of forms from the word;
    ``n``, its occurrences; ``n_near``, its near words; ``form_n``, the form's occurrences.
    ``times`` must be over 1, so that chains end.
    """
    vocabulary = written(count_words(docs, text_col, min_length, min_count))
    usual = F.col("near_n") >= times * F.col("n")
    words = written(near_words(vocabulary).select(
        "word", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near")).alias("next"), "n", "n_near",
        F.when(usual, F.col("near_n")).alias("form_n")))
    # each round doubles the part of the chain that a word has followed
    root = F.coalesce("next", "word")
    while True:
        ahead = words.where("next is not null").select(F.col("word").alias("next"), F.col("next").alias("after"))
        if words.join(ahead, "next", "left_semi").isEmpty():
            return words.select("word", "form", root.alias("root"), "n", "n_near", "form_n")
        words = written(words.join(ahead, "next", "left").withColumn("next", F.coalesce("after", "next")).drop("after"))
