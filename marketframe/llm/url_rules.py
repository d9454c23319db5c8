"""Judge URLs by host and path rules.

Each URL is expanded into host-suffix and path-prefix expressions.  Their
digests meet the rules' in an equi-join on the first four bytes; the full
digest then confirms a match, and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL.  Both are empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def with_digest(df: DataFrame) -> DataFrame:
    """Add the digest of column ``rule`` and its first four bytes."""
    digest = F.sha2(F.col("rule"), 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every row's URL, with the rule that decided it.

    ``rules`` has columns host, path and verdict.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  The longest rule wins,
    of equally long ones that with the longer host.  If one rule has several
    verdicts, the last in alphabetical order holds (block before allow).  URLs
    without a rule get ``default`` and a null rule.  Every row of ``pages``
    gives one row: id, host, path, rule, verdict.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))

    known = (rules.groupBy(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"))
             .agg(F.max("verdict").alias("verdict"))
             .withColumn("rule", F.concat("rule_host", "rule_path")))
    # only expressions with as many labels and path characters as some rule has can match;
    # label counts and path lengths are bounded by what a URL can hold
    shapes = known.select(F.size(F.split("rule_host", r"\.")).alias("labels"),
                          F.length("rule_path").alias("chars")).distinct().collect()
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    def expression(n_labels: int, n_chars: int) -> Column:
        labels = F.split("host", r"\.")
        fits = (F.size(labels) >= n_labels) & (F.length("path") >= n_chars)
        suffix = F.substring_index(F.col("host"), ".", -n_labels)
        return F.when(fits, F.concat(suffix, F.substring("path", 1, n_chars)))

    expressions = F.array_compact(F.array(*[expression(s["labels"], s["chars"]) for s in shapes]))
    expanded = urls.select("host", "path").distinct().select(
        "host", "path", F.explode(expressions).alias("rule"))
    asked, listed = with_digest(expanded).drop("rule"), with_digest(known)
    matches = (asked.withColumnRenamed("digest", "asked_digest").join(listed, "short")
               .where(F.col("asked_digest") == F.col("digest")))
    strength = F.struct(F.length("rule"), F.length("rule_host"), F.col("rule"), F.col("verdict"))
    best = matches.groupBy("host", "path").agg(F.max(strength).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict"))
