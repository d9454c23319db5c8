"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from marketframe.llm import contamination, language_id, main_text, queries, repeated_passages, samples, simhash
from marketframe.llm import source_mixing, token_counts, toxicity, url_rules, vector_search

DOC = "doc_id long, text string, lang string, source string, anchors string, doc string"
LETTERS = "abcdefghij"


def sentence(rng, n):
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with shared passages, copies, periodic text, odd white space, nulls and repeated ids."""
    rng = random.Random(3)
    passages = [sentence(rng, n) for n in (19, 20, 25, 60)]
    rows = []
    for i in range(160):
        parts = [sentence(rng, rng.randint(0, 40))]
        for _ in range(rng.randint(0, 2)):
            parts += [rng.choice(passages), sentence(rng, rng.randint(0, 30))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(200, rows[5][1]), (201, rows[5][1].upper()), (202, None), (203, ""), (204, " \n "), (205, "a " * 70),
             (206, "a b " * 40), (207, "é\u00a0ß " * 30 + passages[3]), (208, sentence(rng, 30_000)), (None, rows[7][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, None, None if n % 7 == 0 else f"s{n % 3}", "x", "y")
                                  for n, (i, t) in enumerate(texts)], DOC).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_repeated_passages_match_brute_force(texts, docs, no_docs):
    seen, expected = set(), {}
    for i, text in sorted(texts, key=lambda r: (r[0] is None, r[0])):
        w = words(text)
        gone = set()
        for at in range(len(w) - 19):
            window = tuple(w[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(w), len(gone), [x for n, x in enumerate(w) if n not in gone])
    found = repeated_passages.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], words(r["text"])) for r in found} == expected
    assert len(found) == len(texts) and sum(n for _, n, _ in expected.values()) > 1000
    assert {r["text"] for r in found if r["doc_id"] == 202} == {None}
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_rows_that_repeat_id_and_text_are_judged_as_one_document(spark, docs):
    def result(frame):
        return Counter((r["doc_id"], r["text"], r["n_removed"]) for r in repeated_passages.remove_repeats(frame).collect())

    once = result(docs)
    assert result(docs.union(docs).coalesce(1)) == Counter({row: 2 * n for row, n in once.items()})
    text = " ".join(f"w{i}" for i in range(40))
    same = spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string").coalesce(1)
    assert result(same) == {(None, text, 0): 2}


def test_a_very_common_anchor_is_spread_over_the_shards(monkeypatch, texts, docs, no_docs):
    rng = random.Random(6)
    passage = sentence(rng, 24)
    rows = pd.DataFrame([(i, 0, f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}") for i in range(400)],
                        columns=["doc", "text_key", "text"])
    anchors = next(repeated_passages.anchors_of(iter([rows]), 20))["anchor"].value_counts()
    top = [anchors.index[:1].to_numpy()] * len(rows)
    sent = pd.concat(repeated_passages.contexts_of(iter([rows.assign(anchors=top, common=top)]), 20, 8))
    told = sent[sent["words"].notna()].groupby("shard").size()
    assert len(told) == 8 and told.max() < 0.25 * told.sum()
    monkeypatch.setattr(repeated_passages, "ANCHOR_CONTEXTS", 2)
    monkeypatch.setattr(repeated_passages, "SHARD_CONTEXTS", 20)
    test_repeated_passages_match_brute_force(texts, docs, no_docs)


def test_passages_of_texts_without_ids_are_found(spark):
    rng = random.Random(7)
    passage = sentence(rng, 30)
    rows = [(None, f"{sentence(rng, 25)} before{i} {passage} {i}") for i in range(50)] + [(3, passage), (None, None)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r["n_removed"] for r in found) == {30: 50, 0: 2}
    assert [r["text"] for r in found if r["doc_id"] == 3] == [passage]


def reference_fingerprint(text, n=3):
    w = (text or "").encode().lower().split()
    runs = [b" ".join(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if runs else 0


def components(prints, limit):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= limit:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in prints}


def test_simhash_groups_match_brute_force(texts, docs, no_docs):
    prints = {float("inf") if i is None else i: reference_fingerprint(t) for i, t in texts}
    for limit in (3, 9):  # the wider limit links texts that merely share passages
        expected = components(prints, limit)
        found = simhash.near_duplicates(docs, max_bits=limit).collect()
        assert {float("inf") if r[0] is None else r[0]: r["fingerprint"] % (1 << 64) for r in found} == prints
        assert {float("inf") if r[0] is None else r[0]: r["component_id"] for r in found} == expected
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(docs, max_bits=9).collect()]
    assert sorted(kept) == sorted(set(expected.values()))
    assert simhash.keep_one_of_each(docs.union(docs)).count() == len(set(components(prints, 3).values()))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_a_dense_family_of_fingerprints_is_spread_over_many_groups(spark, monkeypatch, texts, docs, no_docs):
    rng = random.Random(12)
    family = {0}
    while len(family) < 3000:  # all within four bits of zero, so many agree in any three of six blocks
        family.add(sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}))
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in family], "fingerprint long")
    once = {frozenset(r) for r in simhash.link_fingerprints(prints, 3).collect()}
    monkeypatch.setattr(simhash, "GROUP_ROWS", 100)
    starts = simhash.trie_starts(prints, 3).withColumn("bits", F.expr("fingerprint & agreed"))
    assert starts.groupBy("agreed", "bits").count().agg(F.max("count")).first()[0] <= 100
    spread = {frozenset(r) for r in simhash.link_fingerprints(prints, 3).collect()}

    def classes(links):
        root = {}

        def find(x):
            while root.setdefault(x, x) != x:
                x = root[x]
            return x

        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(y for y in root if find(y) == x) for x in root if find(x) == x}

    assert classes(once) == classes(spread) and len(once) > 1000
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    test_simhash_groups_match_brute_force(texts, docs, no_docs)


def test_benchmark_items_are_found_by_containment(spark, texts, docs, no_docs):
    rng = random.Random(9)
    long_item, short_item = sentence(rng, 50).split(), sentence(rng, 16).split()
    noise = sentence(rng, 5000)
    half = noise + " " + " ".join(long_item[:25]) + " " + noise
    changed = " ".join(long_item[:45]).upper() + ", " + noise
    added = spark.createDataFrame([(1000, f"{noise}\n{' '.join(short_item)}. {noise}", "", "", "", ""),
                                   (1001, half, "", "", "", ""), (1002, changed, "", "", "", "")], DOC)
    items = [(1, " ".join(long_item)), (2, " ".join(short_item)), (3, None), (4, ""), (5, texts[8][1]), (5, texts[8][1]), (6, "a b"),
             (7, "B, a b a"), (8, short_item[3]), (9, " ".join(short_item[5:8]))]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_items(docs.union(added), frame)

    def shingled(text, n=5):
        w = re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower(), re.ASCII)
        return {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()

    sets = {i: s for i, t in items if (s := shingled(t))}
    everything = [*texts, *((r["doc_id"], r["text"]) for r in added.collect())]
    expected = {(d, i) for d, t in everything for i, s in sets.items() if len(s & shingled(t, len(min(s)))) >= 0.8 * len(s)}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert found.count() == len(expected) and {(1000, 2), (1002, 1), (206, 6), (206, 7), (1000, 8), (1000, 9)} <= expected
    kept = contamination.drop_contaminated(docs.union(added), frame)
    # an item shorter than a shingle doesn't make a document leaked
    leaked = {d for d, i in expected if len(min(sets[i])) == 5}
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(d for d, t in everything if d not in leaked)
    common = spark.createDataFrame([(1, "a"), (2, "b c")], "item_id long, text string")
    assert contamination.drop_contaminated(docs, common).count() == len(texts)
    assert kept.columns == docs.columns
    assert contamination.drop_contaminated(no_docs, frame).count() == 0
    assert contamination.drop_contaminated(docs, frame.limit(0)).count() == len(texts)


def test_large_benchmarks_are_not_broadcast(monkeypatch, spark):
    items = spark.createDataFrame([(i, sentence(random.Random(i), 50)) for i in range(20)], "item_id long, text string")
    docs = items.withColumnRenamed("item_id", "doc_id")

    def found():
        frame = contamination.find_items(docs, items)
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        return sorted(map(tuple, frame.collect())), plan.count("strategy=broadcast")

    rows, broadcasts = found()
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", 20 * 50 * 5 * 10)
    assert len(rows) == 20 and found() == (rows, broadcasts - 1)


def test_sources_reach_their_weights_and_draws_repeat(spark, docs, no_docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                      F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source"))
    mixed = source_mixing.mix_sources(many, {"big": 1, "small": 3}, size=2)
    share = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert abs(share["small"] - 30_000) < 800 and abs(share["big"] - 10_000) < 500
    assert mixed.distinct().count() == mixed.count()
    assert sorted(mixed.collect()) == sorted(source_mixing.mix_sources(many.repartition(7), {"big": 1, "small": 3}, size=2).collect())
    counts = Counter(r[0] for r in mixed.where("source = 'small'").select("doc_id").collect())
    spread = [counts.get(i, 0) for i in range(0, 20_000, 10)]
    mean = sum(spread) / len(spread)
    assert abs(sum((x - mean) ** 2 for x in spread) / len(spread) / mean - 1) < 0.1  # Poisson: variance equals mean
    ids = [r["doc_id"] for r in mixed.limit(2000).collect()]
    assert 8000 < sum(ids) / len(ids) < 12_000
    assert {r[0] for r in source_mixing.mix_sources(docs, size=9).select("source").distinct().collect()} == {None, "s0", "s1", "s2"}
    assert source_mixing.mix_sources(no_docs).count() == 0
    assert source_mixing.mix_sources(docs, {}).count() == 0


def test_a_lone_document_is_copied_by_many_tasks(spark, monkeypatch):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") > 0, "big").otherwise("lone").alias("source"))
    mixed = source_mixing.mix_sources(many)
    rows = sorted(mixed.collect())
    assert abs(sum(r["source"] == "lone" for r in rows) - 3000) < 300 and len(set(rows)) == len(rows)
    assert "REPARTITION_BY_COL" in mixed._jdf.queryExecution().executedPlan().toString().split("Union")[-1]
    monkeypatch.setattr(source_mixing, "PIECES_AT_ONCE", 10 ** 6)  # all by one task
    assert sorted(source_mixing.mix_sources(many).collect()) == rows


def test_repeated_ids_count_once_in_samples(spark):
    rows = [(1, "x", "en", f"t{i}") for i in range(3000)] + [(i, "x", "en", "t") for i in range(2, 400)] + [(None, "x", "en", "t"), (5, "x", None, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").repartition(5)
    sample = samples.sample_ids(docs, "doc_id", "lang", 200)
    assert sample.count() == sample.distinct().count() == 200
    texts = samples.sampled_texts(docs, docs.where("doc_id < 9").select("doc_id"), "doc_id", "text")
    assert sorted(r["doc_id"] for r in texts.collect()) == list(range(1, 9))
    assert texts.where("doc_id = 1").collect() == samples.sampled_texts(docs.repartition(3), docs.select("doc_id"), "doc_id", "text").where("doc_id = 1").collect()


def test_url_rules(spark):
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    cases = {
        "http://a.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "https://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "https://x.org": ("x.org", "", None, "allow"),
        "x.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://?a://b.org/": ("", "", None, "allow"), "://org/a/b": ("org", "/a/b", "org/", "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate([*cases, "x.org/es/"])]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules).collect()
    assert len(found) == len(rows)
    assert {rows[r["page_id"]][1]: tuple(r)[1:] for r in found} == cases
    empty = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules.limit(0))
    assert {r["verdict"] for r in empty.collect()} == {"allow"}


def test_vector_search_matches_brute_force(spark):
    rng = random.Random(4)
    vectors = {i: [rng.randint(-3, 3) for _ in range(8)] for i in range(300)}
    rows = [*vectors.items(), (5, vectors[5]), (900, None), (None, vectors[6]), (901, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_scores(frame.where("vec_id % 20 = 0 or vec_id = 901"), frame, k=5).collect()
    expected = []
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_scores(frame.limit(0), frame).count() == 0


def test_main_text_of_pages(spark):
    page = """<html class="no-menu"><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <nav><a href="/">Home</a></nav><header>Site</header><div class="top-ad">Buy &amp; save a lot of money today</div>
      <div id=wrap><article><header><h1>A   title</h1></header><p>First &lt;b&gt; <b>bold</b>text,<br>next line.
      <p>Short.<ul><li>One<li>Two</ul><script>var x = "</p>";</script><!-- no --><p>Last &eacute;.</article>
      <section id="comments"><p>I read this and liked it a lot, thank you so much for it.</p></section></div>
      <footer>&copy; me</footer></body></html>"""
    text = "A title\nFirst <b> boldtext, next line.\nShort.\nOne\nTwo\nLast é."
    assert main_text.main_text(page) == text
    odd = {None: "", "": "", "plain  words": "plain words", "<p>cut <b": "cut", "<div>" * 5000 + "deep": "deep", "<script>x": ""}
    rows = [(i, h) for i, h in enumerate([page, *odd])]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert [r["text"] for r in found.orderBy("page_id").collect()] == [text, *odd.values()]


def paragraphs(count, length):
    return "".join(f"<p>{chr(97 + i) * length}</p>" for i in range(count))


@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_keeps_thin_parts_of_the_article(tag):
    title, thin, dense = "T" * 50, paragraphs(5, 100), paragraphs(5, 500)
    page = (f"<body><nav>Home</nav><{tag}><h1>{title}</h1><section>{thin}</section><section><div>{dense}</div></section>"
            f"<div class='share'>Share this</div></{tag}><div><a href='/'>More</a></div></body>")
    expected = [title, *(c * n for n in (100, 500) for c in "abcde")]
    assert main_text.main_text(page).split("\n") == expected
    plain = f"<body><div><h1>{title}</h1><div>{dense}</div></div><div><a href='/'>More</a></div></body>"
    assert main_text.main_text(plain).split("\n") == [title, *(c * 500 for c in "abcde")]


@pytest.mark.parametrize("article", ["article", "div"])
@pytest.mark.parametrize("start, end", [("<form id='page'>", "</form>"), ("<div class='layout has-sidebar'>", "</div>"),
                                        ("<form><div class='with-banner'><div class='no-menu'>", "</div></div></form>")])
def test_main_text_keeps_an_article_inside_a_wrapper_with_a_suspicious_name(start, end, article):
    page = (f"<body><p>We use cookies.</p>{start}<div class='sidebar'>Side</div><{article}>{paragraphs(4, 300)}"
            f"<div class='share'>Share this</div></{article}><div id='comments'>{paragraphs(9, 400)}</div>{end}</body>")
    assert [t for t in main_text.main_text(page).split("\n") if "cookies" not in t] == [c * 300 for c in "abcd"]


@pytest.mark.parametrize("article", ["article", "div"])
def test_main_text_keeps_what_only_looks_like_something_else(article):
    dense = paragraphs(4, 300)
    expected = [c * 300 for c in "abcd"]
    for icon in ("<svg-icon name='x'></svg-icon>", "<select-box></select-box>", "<svg viewBox='0 0 1 1'/>", "<svg/>", "<title-bar></title-bar>"):
        page = f"<body><{article}><p>Before {icon}after.</p>{dense}</{article}></body>"
        assert main_text.main_text(page).split("\n") == ["Before after.", *expected], icon
        assert main_text.main_text(f"<body>{icon}<{article}>{dense}</{article}></body>").split("\n") == expected, icon
    titles = "".join(f"<h2 id='{i}'>{i}</h2>" for i in ("market-share", "search-engines", "comments"))
    page = f"<body><{article}><div>{dense}{titles}</div><section id='related-work'>{paragraphs(2, 250)}</section></{article}></body>"
    assert main_text.main_text(page).split("\n") == [*expected, "market-share", "search-engines", "comments", "a" * 250, "b" * 250]
    for name in ("related-posts", "sidebar", "top-ad", "share_buttons"):
        page = f"<body><{article}>{dense}<div id='{name}'>{paragraphs(1, 200)}</div></{article}></body>"
        assert main_text.main_text(page).split("\n") == expected, name


@pytest.mark.parametrize("article", ["article", "div"])
def test_main_text_keeps_thin_paragraphs_beside_the_densest_part(article):
    page = (f"<body><{article}><div>{paragraphs(4, 600)}</div><div>{paragraphs(3, 60)}</div></{article}>"
            f"<div><a href='/'>{'Other page ' * 9}</a></div><div>Example Ltd</div></body>")
    assert main_text.main_text(page).split("\n") == [*(c * 600 for c in "abcd"), *(c * 60 for c in "abc")]


def test_token_counts_match_the_tokenizer(texts, docs, spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = token_counts.Tokenizer.from_file(path)
    more = ["<|endoftext|>x <|endoftext|>", "it's 'S  \n\n x\t", "²³ 12ab½", "\U0001f600\u200d\U0001f600 e\u0301", "\x00\x01"]
    rows = [*texts, *enumerate(more, 500)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_are_told_apart_on_held_out_texts(spark, folder, docs, no_docs):
    found = queries.document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) > 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)
    model = language_id.fit(["the cat", "der Hund"], ["en", "de"])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the")], "doc_id long, text string")
    assert [r["language"]["lang"] for r in language_id.predict_language(odd, model).orderBy("doc_id").collect()] == [
        "und", "und", "und", "en"]
    assert language_id.learn_languages(docs) is None and language_id.learn_languages(no_docs) is None
    assert {r["language"]["lang"] for r in language_id.predict_language(odd, None).collect()} == {"und"}


def test_toxic_texts_are_found_among_held_out_ones(spark):
    rng = random.Random(8)
    insults = ["fool", "clown", "trash"]  # made up for the test
    rows = []
    for i in range(1500):
        w = sentence(rng, rng.randint(5, 60)).split()
        for _ in range(3 * (i % 6 == 0)):
            w.insert(rng.randrange(len(w)), rng.choice(insults))
        rows.append((i, " ".join(w), int(i % 6 == 0)))
    frame = spark.createDataFrame([*rows, (9000, None, None), (9001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame.drop("toxic"), frame.where("doc_id < 1000").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(frame, model).collect()
    tested = [r for r in found if 1000 <= r["doc_id"] < 1500]
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in tested) > 0.97 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in found) and len(found) == 1502
    nothing = toxicity.learn_toxicity(frame, frame.select("doc_id", "toxic").limit(0))
    assert all(r["score"] < 0.01 for r in toxicity.score_toxicity(frame, nothing).collect())


def test_digests_of_kept_words(spark, folder):
    found = {r["doc_id"]: r for r in queries.repeated_passage_removal(spark, folder).collect()}
    untouched = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()
                 if found[r["doc_id"]]["n_removed"] == 0]
    assert len(untouched) > 100
    for i, text in untouched:
        assert found[i]["kept_sha256"] == hashlib.sha256(b" ".join(words(text))).hexdigest()


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, folder):
    import corpus_pipeline

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), defaultdict(set)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    toxic = {r[0] for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id").collect()}
    clean = {r[0] for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0").select("doc_id").collect()}
    assert len(toxic & kept["toxicity"]) < 0.1 * len(toxic) and len(clean & kept["toxicity"]) > 0.97 * len(clean)
    assert kept["repeated passages"] == kept["near duplicates"]
    assert len(kept["benchmark leaks"]) > 0.9 * len(kept["near duplicates"])
