"""Remove passages that an earlier document, or the same one, already holds.

A passage is a window of consecutive words.  Every window is filed under an
anchor: of the short word groups inside it, the one with the smallest hash.  Equal
windows have equal anchors, so only windows under an anchor that occurs twice can
repeat.  Their surroundings go to a shard chosen by the anchor, or window by window
if the anchor is very common.  Each shard builds a compressed full-text index of
its texts and searches all of its windows in it, which finds each window's earliest
occurrence.  The words under windows that start earlier elsewhere are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.fm_index import FmIndex
from marketframe.llm.steps import fresh, written
from marketframe.llm.words import blocks, mixed, span_hashes, word_spans

ANCHOR_WORDS = 5
#: Contexts in each shard of the index.
SHARD_CONTEXTS = 50_000
#: An anchor with more contexts than this is spread over the shards.
ANCHOR_CONTEXTS = 50_000
_NO_ID = (1 << 63) - 1
_PIECE = 1 << 22
_AT = (1 << 24) - 1
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def runs(words: np.ndarray, first: np.ndarray, window: int):
    """Runs of consecutive windows with one anchor: first word, number of windows, anchor, text.

    ``words`` are word hashes and ``first`` the first word of each text.
    """
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for piece in range(0, len(words) - window + 1, _PIECE):
        part = words[piece:piece + _PIECE + window - 1]
        n = len(part) - ANCHOR_WORDS + 1
        groups = part[:n].copy()
        for i in range(1, ANCHOR_WORDS):
            groups = groups * _FACTOR + part[i:i + n]
        groups = mixed(groups)
        # the position in the low bits makes the first of equal groups the smallest
        low = (groups & ~np.uint64(_AT)) | np.arange(n, dtype=np.uint64)
        wanted, reach = window - ANCHOR_WORDS + 1, 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            low, reach = np.minimum(low[:-step], low[step:]), reach + step
        anchor = (low & np.uint64(_AT)).astype(np.int64)
        own = text_of[piece:piece + len(part)]
        whole = own[:len(anchor)] == own[window - 1:]
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (own[1:len(anchor)] != own[:len(anchor) - 1])]
        at = np.flatnonzero(new)
        count = np.add.reduceat(whole.astype(np.int64), at)  # a text's last windows are not whole
        at, count = at[count > 0], count[count > 0]
        found.append((at + piece, count, groups[anchor[at]], own[at]))
    return tuple(np.concatenate(x) for x in zip(*found))


def anchors_of(parts: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Each document's anchors, with the number of runs under them."""
    for part in parts:
        docs, at = part["doc"].to_numpy(), 0
        for block in blocks(part["text"]):
            data, starts, ends, first, _ = word_spans(block)
            _, _, anchor, text = runs(span_hashes(data, starts, ends), first, window)
            yield pd.DataFrame({"doc": docs[at + text], "anchor": anchor.view(np.int64)})
            at += len(block)


def contexts_of(parts: Iterator[pd.DataFrame], window: int, shards: int) -> Iterator[pd.DataFrame]:
    """The words around each repeated anchor, with the shard that will look for repeats.

    Of equal contexts in one block of texts only the first one goes there.  The
    windows of the others are known to repeat, so they carry no words.  Where a row
    repeats both id and text, its first context stands for the same place in all copies.

    Contexts under a very common anchor are too many for one shard.  They are cut
    into single windows, each sent as a digest to a shard chosen by its words, so
    that equal windows still meet.
    """
    for part in parts:
        part = part[part["anchors"].notna()]
        docs, keys, at = part["doc"].to_numpy(), part["text_key"].to_numpy(), 0
        for block in blocks(part["text"]):
            data, starts, ends, first, _ = word_spans(block)
            words = span_hashes(data, starts, ends)
            start, count, anchor, text = runs(words, first, window)
            lists = part["anchors"].iloc[at:at + len(block)]
            commons = part["common"].iloc[at:at + len(block)]
            known, common = (np.isin(anchor.view(np.int64), np.concatenate([np.zeros(0, np.int64), *x]))
                             for x in (lists, commons))
            start, count, anchor, text, common = (x[known] for x in (start, count, anchor, text, common))
            docs_here, keys_here = docs[at:at + len(block)], keys[at:at + len(block)]
            at += len(block)
            if not len(start):
                continue
            # contexts under a very common anchor are cut into their windows
            pieces = np.where(common, count, 1)
            begin = np.cumsum(pieces) - pieces
            run = np.repeat(np.arange(len(start)), pieces)
            offset = np.arange(len(run)) - begin[run]
            start, count = start[run] + offset, np.where(common, 1, count)[run]
            anchor, text, common = anchor[run], text[run], common[run]
            doc, key, end = docs_here[text], keys_here[text], start + count + window - 1
            place = start - first[text]
            powers = np.cumprod(np.full(int((end - start).max()), _FACTOR))
            content = np.zeros(len(start), np.uint64)
            for i, power in enumerate(powers):
                inside = start + i < end
                content[inside] += words[start[inside] + i] * power
            order = np.lexsort((place, key, doc, count, content))
            leads = np.r_[True, (np.diff(content[order]) != 0) | (np.diff(count[order]) != 0)]
            leader = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
            repeat = np.zeros(len(start), bool)
            repeat[order] = (doc[order] != doc[leader]) | (key[order] != key[leader]) | (place[order] != place[leader])
            flags = np.bitwise_or.reduceat(np.where(repeat, ((1 << count) - 1) << offset, 0), begin)

            joined = b" ".join(data.tobytes().split())
            offsets = np.r_[0, np.cumsum(ends - starts + 1)]
            told = np.sort(order[leads])
            texts = [xxhash.xxh3_128_hexdigest(joined[a:b]).encode() if c else joined[a:b] for c, a, b in
                     zip(common[told].tolist(), offsets[start[told]].tolist(), (offsets[end[told]] - 1).tolist())]
            repeated = begin[flags != 0]
            rows = np.r_[told, repeated]
            spread = np.r_[np.where(common, content, anchor)[told],
                           mixed(doc[repeated].astype(np.uint64) + place[repeated].astype(np.uint64))]
            yield pd.DataFrame({"shard": (mixed(spread) % np.uint64(shards)).astype(np.int32), "doc": doc[rows],
                                "text_key": key[rows], "start": place[rows].astype(np.int32),
                                "count": count[rows].astype(np.int32), "words": texts + [None] * len(repeated),
                                "flags": np.r_[np.zeros(len(told), np.int64), flags[flags != 0]]})


def repeats_in_shard(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """The windows of each context that start earlier elsewhere, as bits from its first window on."""
    flags = rows["flags"].to_numpy(np.int64, copy=True)
    told = rows["words"].notna().to_numpy()
    own = rows[told]
    if len(own):
        # documents in order, so that a document's rank and a word's place tell which window is earlier
        pairs = pd.MultiIndex.from_arrays([own["doc"], own["text_key"]])
        rank = np.empty(len(own), np.int64)
        rank[:] = pd.factorize(pairs, sort=True)[0]
        when = rank << 32 | own["start"].to_numpy()
        order = np.argsort(when)
        distinct: dict[bytes, int] = {}
        context = np.array([distinct.setdefault(w, len(distinct)) for w in own["words"].to_numpy()[order]])
        when, count = when[order], own["count"].to_numpy()[order]
        earliest = when[np.unique(context, return_index=True)[1]]
        symbols: dict[bytes, int] = {}
        sequences = [[symbols.setdefault(w, len(symbols) + 1) for w in c.split(b" ")] for c in distinct]
        lengths = np.array([len(s) + 1 for s in sequences])
        text = np.fromiter((s for sequence in sequences for s in (*sequence, 0)), np.int64, lengths.sum())
        begin = np.cumsum(lengths) - lengths
        place = np.arange(len(text)) - np.repeat(begin, lengths)
        first_seen = np.repeat(earliest, lengths) + place
        windows = np.flatnonzero(place < np.repeat(lengths - window, lengths))

        index = FmIndex(text, window)
        low, high = index.matches(windows, window)
        several = high > low
        ranges, which = np.unique(low[several], return_inverse=True)
        if len(ranges):
            ends = np.zeros(len(ranges), np.int64)
            ends[which] = high[several]
            by_suffix = np.r_[first_seen[index.suffixes], np.iinfo(np.int64).max]
            least = np.minimum.reduceat(by_suffix, np.stack([ranges, ends], 1).ravel())[::2]
            first_seen[windows[several]] = least[which]

        bits = np.zeros(len(own), np.int64)
        for i in range(int(count.max())):
            inside = i < count
            at = begin[context[inside]] + i
            bits[inside] |= (first_seen[at] < when[inside] + i).astype(np.int64) << i
        found = np.empty(len(own), np.int64)
        found[order] = bits
        flags[told] = found
    out = rows[["doc", "text_key", "start"]].assign(flags=flags)
    return out[out["flags"] != 0]


def cut(text: str | None, found: list[tuple[int, int]], window: int) -> tuple[str | None, int, int]:
    """``text`` without the words under flagged windows, its words before, and the words removed."""
    if text is None:
        return None, 0, 0
    data, starts, _, _, _ = word_spans([text.encode()])
    if not found:
        return text, len(starts), 0
    begins = np.zeros(len(starts) + 1, np.int64)
    for start, flags in found:
        for i in range(flags.bit_length()):
            if flags >> i & 1:
                begins[start + i] += 1
                begins[start + i + window] -= 1
    kept = np.cumsum(begins[:-1]) == 0
    # a removed word goes together with the white space behind it
    edges = np.r_[starts, len(data) - 1]
    change = np.flatnonzero(np.diff(np.r_[False, kept, False]))
    spans = zip(edges[change[0::2]].tolist(), edges[change[1::2]].tolist())
    raw = data.tobytes()
    whole = b"".join(raw[a:b] for a, b in spans)
    return whole.decode(), len(starts), int((~kept).sum())


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   words_col: str = "n_words", removed_col: str = "n_removed") -> DataFrame:
    """``docs`` without the words of passages that start earlier in the corpus.

    A word is removed if a window of ``window`` words covers it whose word
    sequence also starts in a document with a smaller id, or earlier in the same
    one; ``window`` may be 5 to 60.  Windows are judged on the input.  Words are runs of anything but ASCII
    white space.  Columns with a text's words and removed words are added.
    Null ids count as the largest.  Rows that share an id are told apart by a hash
    of their texts; rows that repeat both are judged as one document.  Null texts
    stay null.  Texts that repeat as a whole become empty, and their rows stay.
    """
    key, spot, wanted_spot, anchors, common, found_spot, hits, new = fresh(
        docs, "repeat_key", "repeat_spot", "wanted_spot", "anchors", "common", "found_spot", "found",
        "repeat_result")

    def meeting(doc_id: Column, text_key: Column) -> Column:
        """What joins go by: the id, or the text's hash, as rows without an id may be many."""
        return F.when(doc_id == _NO_ID, text_key).otherwise(doc_id)

    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    keyed = docs.withColumns({key: F.xxhash64(text_col), spot: meeting(doc, F.xxhash64(text_col))})

    marks = written(keyed.select(F.col(spot).alias("doc"), F.col(text_col).alias("text"))
                    .mapInPandas(lambda parts: anchors_of(parts, window), "doc long, anchor long"))
    # written first, so that the join deals out both sides and Spark can split a very common anchor
    repeated = written(marks.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
                       .select("anchor", "n", (F.col("n") > ANCHOR_CONTEXTS).alias("common")))
    # a context that is cut into windows counts once for each of them
    sent = F.sum(F.col("n") * F.when(F.col("common"), window - ANCHOR_WORDS + 1).otherwise(1))
    shards = (repeated.agg(sent).first()[0] or 0) // SHARD_CONTEXTS + 1
    wanted = (marks.join(repeated.drop("n"), "anchor").groupBy(F.col("doc").alias(wanted_spot))
              .agg(F.collect_set("anchor").alias(anchors), F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias(common)))

    # both joins of the texts deal them out alike, so that Spark shuffles them once
    near = keyed.join(wanted.hint("shuffle_hash"), F.col(spot) == F.col(wanted_spot), "left")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    contexts = near.select(doc.alias("doc"), F.col(key).alias("text_key"), F.col(text_col).alias("text"),
                           F.col(anchors).alias("anchors"), F.col(common).alias("common"),
                           F.struct(F.lit(0), *others).alias("rest")).mapInPandas(
        lambda parts: contexts_of(parts, window, shards),
        "shard int, doc long, text_key long, start int, count int, words binary, flags long")
    found = contexts.groupBy("shard").applyInPandas(
        lambda rows: repeats_in_shard(rows, window), "doc long, text_key long, start int, flags long")
    found = found.groupBy(meeting(F.col("doc"), F.col("text_key")).alias(found_spot)).agg(
        F.collect_list(F.struct("text_key", "start", "flags")).alias(hits))

    def rebuild(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lists in parts:
            rows = [cut(t, [] if f is None else [(r["start"], r["flags"]) for r in f], window)
                    for t, f in zip(texts, lists)]
            yield pd.DataFrame(rows, columns=["text", "words", "removed"])

    mine = F.filter(hits, lambda f: f["text_key"] == F.col(key))
    made = F.pandas_udf(rebuild, "text string, words long, removed long")(F.col(text_col), mine)
    joined = keyed.join(found.hint("shuffle_hash"), F.col(spot) == F.col(found_spot), "left").withColumn(new, made)
    kept = [F.col(new)["text"].alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns
            if c.lower() not in (words_col.lower(), removed_col.lower())]
    return joined.select(*kept, F.col(new)["words"].alias(words_col), F.col(new)["removed"].alias(removed_col))
