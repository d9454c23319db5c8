"""Words of many texts at once, as NumPy arrays.

Splitting and hashing work on the bytes of a whole block of texts, so the cost
per word stays a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

#: Texts are worked on in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 21
_RUN = 1 << 17

_random = np.random.default_rng(20)
_BYTE_KEYS = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.cumprod(np.full(_RUN + 1, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(_RUN + 1, pow(_BASE, -1, 1 << 64), np.uint64))

#: White space as the byte values of tab to carriage return and space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: White space and every other ASCII character that is no letter or digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def blocks(texts: Iterable[str | None], prepare=str) -> Iterator[list[bytes]]:
    """The prepared and encoded texts in lists of bounded size; null texts are empty."""
    block, size = [], 0
    for text in texts:
        block.append(b"" if text is None else prepare(text).encode())
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_spans(texts: list[bytes], separators: np.ndarray = WHITE_SPACE):
    """Bytes of the joined texts, each word's start and end in them, and each text's first word.

    The last array has one entry more than there are texts: the words of text
    ``i`` are ``first[i]`` up to ``first[i + 1]``.  The bytes of text ``i`` begin at
    ``at[i]``.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    between = separators[data]
    edges = np.flatnonzero(between[1:] != between[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    at = np.cumsum([1] + [len(t) + 1 for t in texts])
    return data, starts, ends, np.searchsorted(starts, at), at


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all others (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; starts and ends must ascend."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = starts[i] - 1
        j = int(np.searchsorted(ends, base + _RUN, side="right"))
        if j <= i:  # a span longer than a run
            out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
            i += 1
            continue
        part = data[base:ends[j - 1]]
        sums = np.cumsum(_BYTE_KEYS[part] * _POWERS[:len(part)])
        first, last = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[last - 1] - sums[first - 1]) * _INVERSES[first]
        i = j
    return mixed(out)
