"""Spelling variants against brute force, on random words made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketframe.llm import spelling

DOC = "text string, word string, n long, task string"


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_length, min_count):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= min_length and k >= min_count}
    near = {w: [x for x in n if is_near(w, x)] for w in n}
    best = {w: min(x, key=lambda y: (-n[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if n[x] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.fixture(scope="module")
def texts():
    """Words over few letters, so that many are near each other, with very frequent and very long ones."""
    rng = random.Random(8)
    texts = [None, "", "- 1 -", "Ärger ärger ÄRGER", "straße strasse", "日本語abcdeж", "x" * 3000, "x" * 2999 + " " + "x" * 2999]
    for _ in range(150):
        words = ["".join(rng.choices("abÉé", weights=[8, 4, 1, 2], k=rng.randint(1, 8))) for _ in range(rng.randint(0, 60))]
        texts.append(rng.choice([" ", "\n", "1"]).join(words + ["abbaabba"] * rng.randint(0, 20)))
    return texts


def test_variants_match_brute_force(spark, texts, monkeypatch):
    for size in (spelling.TASK_WORDS, 12):  # one task for each length, then many
        monkeypatch.setattr(spelling, "TASK_WORDS", size)
        docs = spark.createDataFrame([(t, "x", 1, "y") for t in texts], DOC).repartition(3)
        rows = spelling.spelling_variants(docs, min_length=3, min_count=1).collect()
        assert len(rows) == len({r.word for r in rows})
        assert {tuple(r) for r in rows} == expected(texts, 3, 1)


def test_chains_of_forms_are_followed_to_their_end(spark):
    chain = ["aaaaaaa", "baaaaaa", "bbaaaaa", "bbbaaaa", "bbbbaaa", "bbbbbaa"]
    docs = spark.createDataFrame([(" ".join([w] * 3 ** i),) for i, w in enumerate(chain)], "text string")
    rows = {r.word: r for r in spelling.spelling_variants(docs, min_count=1).collect()}
    assert {r.root for r in rows.values()} == {chain[-1]}
    assert [rows[w].form for w in chain] == chain[1:] + [None]


def test_no_texts_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOC)).collect() == []


def test_the_tree_search_reaches_every_near_word():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)})
    shorter = sorted({"".join(rng.choices("abcdefgh", k=5)) for _ in range(1500)})
    for queries in (words, shorter):
        found = sorted((queries[a], words[b]) for x, y in spelling.near_pairs(queries, words) for a, b in zip(x, y))
        by_gap = {}
        for w in words:
            for i in range(6):
                by_gap.setdefault(w[:i] + ("*" if queries is words else "") + w[i + 1:], set()).add(w)
        want = {(q, w) for q in queries for i in range(6) for w in by_gap.get(q[:i] + "*" + q[i + 1:] if queries is words else q, ())}
        assert found == sorted((q, w) for q, w in want if q != w)


def test_signatures_flip_one_bit_for_each_letter_more():
    marks = spelling._signatures(spelling.letter_counts(["abc", "abca", "abcaa", "abcaaa", "abcé", "abcéé"]))
    steps = [(0, 1), (1, 2), (2, 3), (0, 4), (4, 5)]
    assert all(np.bitwise_count(marks[a] ^ marks[b]) <= 1 for a, b in steps)
