"""Corpus jobs over a folder of Parquet tables, with the settings they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import contamination, language_id, main_text, repeated_passages, simhash
from marketframe.llm import source_mixing, token_counts, toxicity, url_rules, vector_search, whitening
from marketframe.llm.steps import table

#: Host, path and verdict of the URL rules.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
TOKEN_LIMIT = 512


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def on_grid(vector: str) -> Column:
    """A vector's components as multiples of 1/256, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by inner product on a grid of 1/256."""
    rows = table(spark, folder, "embeddings")
    vectors = rows.select("vec_id", F.when(whitening.usable(F.col("embedding")), on_grid("embedding")).alias("vector"))
    return vector_search.top_scores(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return (main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
            .select("page_id", "url", "text", "n_chars"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that every source has the same share, in random order."""
    return source_mixing.mix_sources(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed as repeats, and a digest of the kept ones."""
    docs = repeated_passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = held_out("doc_id", 4, 2)
    model = language_id.learn_languages(docs.where(~fold))
    found = language_id.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", fold.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they hold."""
    found = contamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "n_shared", "n_shingles", "containment")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    fold = held_out("doc_id", 5, 0)
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels").where(~fold))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    ``tokenizers`` is the folder of tokenizer files, by default ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, path)
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main components of all different ones, on a grid of 1/256.

    ``deviation`` is the squared distance from the mean times the squared number of
    vectors, null where a long can't hold it.
    """
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    grid = rows.where(whitening.usable(F.col("embedding"))).select("vec_id", on_grid("embedding").alias("vector"))
    fit = whitening.distinct_vectors(grid, "vector")
    model = whitening.fit_whitening(fit, "vector", k=4)
    total = F.lit([int(s) for s in model.total]).cast("array<long>")
    offsets = F.zip_with("vector", total, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    squares = F.aggregate(offsets, F.lit(0).cast("long"), lambda a, x: F.try_add(a, F.try_multiply(x, x)))
    explained = F.lit([float(e / model.trace) for e in model.eigenvalues]).cast("array<double>")
    projected = whitening.whiten(grid, model, "vector").withColumn("deviation", squares)
    return projected.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained")))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("col.whitened").alias("whitened"), F.col("col.explained").alias("explained"),
        F.lit(whitening.identity_error(fit, model, "vector")).alias("identity_error"))
