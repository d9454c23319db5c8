"""Find benchmark items inside documents and drop the documents that hold them.

A short item inside a long document has a tiny Jaccard similarity with it, so
whole-document sketches cannot find it.  The search asks for containment
instead: an item is sketched by its smallest shingle hashes, and a document is a
candidate if it has one of them.  Items are partitioned by size, and each size
class gets a sketch long enough that a document holding the wanted share of the
shingles cannot miss all of them.  Candidates are then confirmed by comparing
the shingles themselves.  Only DataFrame functions run, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.steps import fresh, stored

#: Tables up to this many rows of a few numbers (some 30 MB) are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
#: The same limit for tables whose rows can be large.
BROADCAST_BYTES = 30_000_000


def words(text: Column) -> Column:
    """Lower-case words; white space and ASCII punctuation separate them."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")


def shingles(tokens: Column, size: int, make) -> Column:
    """``make`` of every run of ``size`` words.  Fewer words give one shorter run, none give nothing."""
    last = F.greatest(F.size(tokens) - size + 1, F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: make(F.slice(tokens, i, size)))
    return F.when(F.size(tokens) > 0, runs)


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is stored and counted to be small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def small_items(items: DataFrame) -> DataFrame:
    """``items`` with their shingles, marked for broadcast if these take little room, and else for a shuffle."""
    tokens = F.flatten("shingles")
    # every word and array has a few bytes of its own besides the characters
    room = F.octet_length(F.array_join(tokens, "")) + 16 * F.size(tokens) + 32 * F.size("shingles")
    total = items.agg(F.sum(room.cast("long"))).first()[0] or 0
    return F.broadcast(items) if total <= BROADCAST_BYTES else items.hint("merge")


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """The smallest shingle hashes of each item, as many as its size class needs."""
    hashes = (items.select("item_id", "n_shingles", F.explode("shingles").alias("shingle"))
              .select("item_id", "n_shingles", F.xxhash64("shingle").alias("hash")).distinct())
    # sizes from 2^c to 2^(c+1)-1 form a class; a fitting document lacks at most this share of them
    largest = F.pow(F.lit(2), F.floor(F.log2(F.col("n_shingles"))) + 1) - 1
    length = F.floor(largest * (1 - containment) + 1e-9) + 1
    smallest = Window.partitionBy("item_id").orderBy("hash")
    return (hashes.withColumn("at", F.row_number().over(smallest)).where(F.col("at") <= length)
            .select("hash", "item_id", "n_shingles"))


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5,
               id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and an item of whose distinct shingles it holds the wanted share.

    Columns: doc_id, text_key (a hash of the text), item_id, n_shared,
    n_shingles and containment.  Null and empty texts match nothing.  Rows that
    repeat an id and text count once.  An item shorter than a shingle is found
    wherever its words stand in a row.
    """
    asked = stored(
        items.select(F.col(item_id_col).alias("item_id"), words(F.col(item_text_col)).alias("words"))
        .select("item_id", F.array_distinct(shingles(F.col("words"), shingle_words, lambda w: w)).alias("shingles"))
        .where(F.col("shingles").isNotNull()).distinct()
        .withColumns({"n_shingles": F.size("shingles"), "run_words": F.size(F.col("shingles")[0])}))
    sketches = stored(item_sketches(asked, containment))
    # items shorter than a shingle are one run of their own length
    lengths = sorted(r[0] for r in asked.select("run_words").distinct().collect()) or [shingle_words]

    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    tokens = texts.select("doc_id", "text_key", words(F.col("text")).alias("words"))
    hashed = tokens.select("doc_id", "text_key", F.size("words").alias("n_words"),
                           F.explode(F.concat(*[shingles(F.col("words"), n, F.xxhash64) for n in lengths])).alias("hash"))
    large_enough = F.col("n_words") >= F.col("n_shingles") * containment
    candidates = stored(hashed.join(small(sketches), "hash").where(large_enough)
                        .select("doc_id", "text_key", "item_id").distinct())

    wanted = small(candidates.withColumnRenamed("doc_id", "found_id").withColumnRenamed("text_key", "found_key"))
    same = texts["doc_id"].eqNullSafe(wanted["found_id"]) & (texts["text_key"] == wanted["found_key"])
    held = texts.join(wanted, same).select("doc_id", "text_key", "item_id", words(F.col("text")).alias("words"))
    own = shingles(F.col("words"), F.col("run_words"), lambda w: w)
    shared = held.join(small_items(asked), "item_id").select(
        "doc_id", "text_key", "item_id", F.size(F.array_intersect("shingles", own)).alias("n_shared"), "n_shingles")
    return (shared.where(F.col("n_shared") >= F.col("n_shingles") * containment - 1e-9)
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles")).distinct())


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds an item; all columns and other rows stay.

    Items of fewer words than a shingle don't count: a document that says "yes" somewhere
    has not leaked a benchmark.
    """
    long = items.where(F.size(words(F.col("text"))) >= shingle_words)
    found = stored(find_items(docs, long, containment, shingle_words, id_col, text_col)
                   .select("text_key").distinct())
    key, bad = fresh(docs, "text_key", "bad_key")
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    listed = small(found.withColumnRenamed("text_key", bad))
    return keyed.join(listed, F.col(key) == F.col(bad), "left_anti").drop(key)
