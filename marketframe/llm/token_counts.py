"""Count the tokens of texts for a byte-level BPE tokenizer.

Byte-level BPE first cuts a text into pre-tokens and then merges each on its
own.  Most pre-tokens are vocabulary strings that encode as a single token.
Which strings do so is proved once, by encoding the whole vocabulary; those
pre-tokens are then counted directly, and only the others are merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Counts of merged pre-tokens are remembered up to this many, then forgotten at once.
REMEMBERED = 600_000


def special_tokens(definition: str) -> list[str]:
    """Strings that the tokenizer takes as one token wherever they stand in a text."""
    return [t["content"] for t in json.loads(definition).get("added_tokens", [])]


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that are one pre-token and encode as exactly one token."""
    tokenizer = Tokenizer.from_str(definition)
    special = set(special_tokens(definition))
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    strings = [s for s in dict.fromkeys(strings) if s not in special and PRE_TOKEN.fullmatch(s)
               and PRE_TOKEN.findall(s) == [s]]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1]


class PreTokenCounts(dict):
    """Tokens of each pre-token: 1 for whole tokens, merged and remembered for others."""

    def __init__(self, definition: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.tokenizer = whole, Tokenizer.from_str(definition)

    def __missing__(self, pre_token: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        if len(pre_token) < 100:
            self[pre_token] = n
        return n


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                 count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, as the tokenizer itself gives it.

    ``tokenizer_path`` is the JSON definition of a byte-level BPE tokenizer.  No
    tokens are added.  Its special strings inside a text count as one token, as
    they do by the tokenizer's default.  A null text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    # a vocabulary of fixed size: a few MB for each executor
    model = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def counts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, special = PreTokenCounts(*model.value), special_tokens(model.value[0])
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

        def count(text: str | None) -> int:
            pieces = cut.split(text or "")
            return len(pieces) - 1 + sum(sum(map(known.__getitem__, PRE_TOKEN.findall(p))) for p in pieces)

        for texts in parts:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return docs.withColumn(count_col, F.pandas_udf(counts, "long")(F.col(text_col)))
