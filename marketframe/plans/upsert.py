"""Incremental bars table: extraction runs merged as upserts on (ticker, date).

Storage layout under ``table``::

    data/<batch>/month=YYYY-MM/   full content of that trading month after a batch
    current/                      (part, version, folder): the folder that counts for each month
    applied_runs/                 (batch, extracted_at, rows, checksum): runs merged so far
    merged_files/                 (path, length, modificationTime): landed files merged so far

A batch rewrites only the months its rows touch (copy-on-write per month),
writes them to a fresh folder, and only then makes them current and records what it
merged.  A batch stopped before that leaves an unreferenced folder and nothing
else, so restarting simply applies it again.

The merge keeps, per key, the best row by (extraction run, volume rank, row
values): the same total order extraction uses, applied by the same hash
``distinct`` and per-ticker window.  Taking the best is commutative and
idempotent, so runs may come in any order and in batches of any size, and a
run applied twice changes nothing.  Each stored row keeps its raw-volume rank
so rows of one run split over several batches still tie-break exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.bars import best_versions, newest_bars, normalized_feed
from marketframe.schemas import BARS, names
from marketframe.sources import versions
from marketframe.sources.tables import landed_files, read_price_feed
from marketframe.sources.versions import read_log

APPLIED = "batch string, extracted_at timestamp_ntz, rows bigint, checksum decimal(38,0)"
FILES = "path string, length bigint, modificationTime timestamp"
_HIDDEN = ["_has_volume", "_raw_volume"]
#: Stored rows: the bars plus the raw-volume rank used to break ties.
STORED = T.StructType(BARS.fields + [T.StructField("_has_volume", T.BooleanType(), True),
                                     T.StructField("_raw_volume", T.DoubleType(), True)])


def applied_runs(spark: SparkSession, table: str) -> DataFrame:
    """Runs as they were when merged: extracted_at, rows and checksum."""
    return read_log(spark, f"{table}/applied_runs", APPLIED).drop("batch").distinct()


def run_contents(feed: DataFrame) -> DataFrame:
    """Each run's row count and a checksum that does not depend on row order."""
    checksum = F.sum(F.xxhash64(*feed.columns).cast("decimal(20,0)")).cast("decimal(38,0)")
    return feed.groupBy("extracted_at").agg(F.count("*").alias("rows"), checksum.alias("checksum"))


def _stored(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    if not paths:
        return None
    return spark.read.schema(STORED).parquet(*paths)


def read_months(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The bars in the given month folders."""
    return spark.read.schema(BARS).parquet(*folders) if folders else spark.createDataFrame([], BARS)


def read_bars_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged bars: one row per (ticker, trading day) ever landed."""
    return read_months(spark, list(versions.current(spark, table).values()))


def merge_rows(spark: SparkSession, normalized: DataFrame, table: str,
               runs: list | None = None, batch: str | None = None) -> int:
    """Merge normalised feed rows (``normalized_feed`` output) into the table.

    Returns the number of months rewritten.  ``runs`` (rows of ``run_contents``)
    are recorded as applied once the batch is committed.
    """
    batch = batch or uuid.uuid4().hex
    rows = normalized.where(F.col("date").isNotNull()).withColumn(
        "month", F.date_format("date", "yyyy-MM"))
    touched = [r["month"] for r in rows.select("month").distinct().collect()]
    if touched:
        paths = [path for month, path in versions.current(spark, table).items() if month in touched]
        incoming = rows.select(*[c for c in rows.columns])
        stored = _stored(spark, paths)
        if stored is not None:
            incoming = incoming.unionByName(
                stored.withColumns({
                    "_vol_rank": F.struct(F.col("_has_volume").alias("has"),
                                          F.col("_raw_volume").alias("v")),
                    "month": F.date_format("date", "yyyy-MM")}).drop(*_HIDDEN))
        merged = (best_versions(incoming.distinct(), keep=["_vol_rank"])
                  .withColumns({"_has_volume": F.col("_vol_rank.has"),
                                "_raw_volume": F.col("_vol_rank.v"),
                                "month": F.date_format("date", "yyyy-MM")})
                  .select(*names(BARS), *_HIDDEN, "month"))
        folder = f"{table}/data/{batch}-{uuid.uuid4().hex[:8]}"
        # ranges of (month, ticker) spread each month over as many tasks as its size needs
        (merged.repartitionByRange("month", "ticker").sortWithinPartitions("month", "ticker", "date")
         .write.mode("errorifexists").partitionBy("month").parquet(folder))
        versions.commit(spark, table, {month: f"{folder}/month={month}" for month in touched})
    if runs:
        spark.createDataFrame([(batch, *r) for r in runs], APPLIED).write.mode("append").parquet(
            f"{table}/applied_runs")
    return len(touched)


def upsert_feed_runs(spark: SparkSession, feed: DataFrame, table: str,
                     batch_runs: int | None = None, runs: list | None = None) -> DataFrame:
    """Apply extraction runs not yet merged, oldest first, ``batch_runs`` per
    batch (all in one batch by default), and return the merged table.

    A run that has changed since it was merged, for example by rows that landed
    later, is merged again.

    Pass ``runs`` to apply exactly those runs (again, if already applied).
    """
    contents = run_contents(feed)
    if runs is None:
        pending = contents.join(applied_runs(spark, table), ["extracted_at", "rows", "checksum"], "left_anti")
    else:
        pending = contents.where(F.col("extracted_at").isin(runs))
    runs = sorted((tuple(r) for r in pending.where("extracted_at is not null").collect()), key=lambda r: r[0])
    size = batch_runs or max(len(runs), 1)
    norm = normalized_feed(feed)
    for i in range(0, len(runs), size):
        chunk = runs[i:i + size]
        merge_rows(spark, norm.where(F.col("extracted_at").isin([r[0] for r in chunk])), table, chunk)
    return read_bars_table(spark, table)


def upsert_landed_files(spark: SparkSession, feed_path: str, table: str) -> DataFrame:
    """Merge the files of a landed feed that are new or changed since the last call; return the merged table.

    Only these files and the months that their rows touch are read.  A file merged
    again after a stop changes nothing.
    """
    files = landed_files(spark, feed_path)
    merged = read_log(spark, f"{table}/merged_files", FILES)
    pending = files.join(merged, ["path", "length", "modificationTime"], "left_anti").collect()
    if pending:
        rows = read_price_feed(spark, feed_path, [file.path for file in pending])
        runs = [tuple(r) for r in run_contents(rows).where("extracted_at is not null").collect()]
        merge_rows(spark, normalized_feed(rows), table, runs)
        spark.createDataFrame(pending, files.schema).select("path", "length", "modificationTime").coalesce(1).write.mode(
            "append").parquet(f"{table}/merged_files")
    return read_bars_table(spark, table)


def full_rebuild(feed: DataFrame) -> DataFrame:
    """What the merged table must equal: every key's newest-run row."""
    return newest_bars(feed)
