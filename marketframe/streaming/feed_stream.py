"""Streaming jobs over landed provider files.

Both jobs read the landing folder as a file stream with the declared feed
schema and keep their progress in a checkpoint folder, so a restarted query
neither skips nor repeats input files.  Each micro-batch is handled with
``foreachBatch``; the writes are idempotent, so a batch replayed after a
crash (same batch id, same files) leaves the same final result.

* ``stream_latest_bars`` merges each micro-batch into the incremental bars
  table of ``marketframe.plans.upsert`` (newest run wins per key).
* ``stream_run_quality`` keeps, per micro-batch, the count of each distinct
  landed row and the figures of the runs that the batch touched.  The
  report takes each run's newest figures, so it never reads the rows again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators.bars import normalized_feed
from marketframe.plans.upsert import merge_rows, read_bars_table
from marketframe.sources.versions import read_log

#: Layout of the quality log: ``rows/`` and ``figures/`` hold a folder per batch, ``batches/`` lists them.
ROWS = ("ticker string, company_name string, Date string, Open double, High double, Low double, "
        "Close double, Volume double, Dividends double, Stock_Splits double, "
        "extracted_at timestamp_ntz, copies bigint")
FIGURES = ("batch bigint, extracted_at timestamp_ntz, rows bigint, tickers bigint, null_close bigint, "
           "zero_close bigint, null_volume bigint, repeated_rows bigint")
BATCHES = "batch bigint, runs array<timestamp_ntz>, rows string, figures string"


def stream_path(path: str) -> str:
    """A file-stream path for a landing folder or a single landed file.

    The file source needs a folder or a glob; a single file becomes a glob
    that matches exactly that name.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(landing))


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Start a query whose micro-batches go to ``handler``; with ``available_now`` wait until all landed files are done."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_latest_bars(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the current bars table up to date as landed files arrive.

    With ``available_now`` the query processes everything landed so far and
    stops; otherwise it keeps running and the caller owns the query handle.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.sparkSession, normalized_feed(batch), table, batch=f"stream-{batch_id}")

    return run_stream(feed_stream(spark, landing, max_files_per_trigger), merge, checkpoint,
                available_now)


def current_bars(spark: SparkSession, table: str) -> DataFrame:
    return read_bars_table(spark, table)


def logged_batches(spark: SparkSession, log: str) -> dict[int, Row]:
    """The recorded micro-batches by id.  A batch recorded twice has equal folders, so either will do."""
    return {b["batch"]: b for b in read_log(spark, f"{log}/batches", BATCHES).collect()}


def log_run_quality(batch: DataFrame, batch_id: int, log: str) -> None:
    """Log a micro-batch: its distinct rows with their copies, and the new figures of its runs.

    Only earlier batches that hold rows of the same runs are read again.  The
    batch counts once it is listed; a stopped attempt leaves unlisted folders.
    """
    spark, attempt = batch.sparkSession, f"{batch_id}-{uuid.uuid4().hex[:8]}"
    cols, rows_path, figures_path = schemas.names(schemas.FEED), f"{log}/rows/{attempt}", f"{log}/figures/{attempt}"
    batch.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).write.parquet(rows_path)
    rows = spark.read.schema(ROWS).parquet(rows_path)
    runs = [r[0] for r in rows.select("extracted_at").distinct().collect()]
    earlier = [b["rows"] for i, b in logged_batches(spark, log).items()
               if i < batch_id and not set(runs).isdisjoint(b["runs"])]
    if earlier:
        run = F.col("extracted_at")
        touched = run.isin([r for r in runs if r]) | (run.isNull() & F.lit(None in runs))
        rows = (rows.unionByName(spark.read.schema(ROWS).parquet(*earlier).where(touched))
                .groupBy(*cols).agg(F.sum("copies").alias("copies")))
    _fold(rows).select(F.lit(batch_id).cast("long").alias("batch"), "*").write.parquet(figures_path)
    spark.createDataFrame([(batch_id, runs, rows_path, figures_path)], BATCHES).write.mode("append").parquet(
        f"{log}/batches")


def stream_run_quality(spark: SparkSession, landing: str, log: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the quality log up to date as landed files arrive."""
    def record(batch: DataFrame, batch_id: int) -> None:
        log_run_quality(batch, batch_id, log)

    return run_stream(feed_stream(spark, landing, max_files_per_trigger), record, checkpoint,
                available_now)


def _fold(rows: DataFrame) -> DataFrame:
    """Per-run figures from distinct rows carrying their ``copies``."""
    close, volume, n = F.col("Close"), F.col("Volume"), F.col("copies")
    return rows.groupBy("extracted_at").agg(
        F.sum(n).cast("long").alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.sum(F.when(close.isNull() | F.isnan(close), n).otherwise(0)).cast("long")
        .alias("null_close"),
        F.sum(F.when(close == 0, n).otherwise(0)).cast("long").alias("zero_close"),
        F.sum(F.when(volume.isNull() | F.isnan(volume), n).otherwise(0)).cast("long")
        .alias("null_volume"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"))


def run_quality(spark: SparkSession, log: str) -> DataFrame:
    """Per extraction run: rows, tickers, missing and zero closes, missing
    volumes and repeated rows, as of the newest batch that touched the run."""
    paths = [b["figures"] for b in logged_batches(spark, log).values()]
    figures = spark.read.schema(FIGURES).parquet(*paths) if paths else spark.createDataFrame([], FIGURES)
    newest = Window.partitionBy("extracted_at").orderBy(F.col("batch").desc())
    return figures.withColumn("_age", F.row_number().over(newest)).where("_age = 1").drop("batch", "_age")


def batch_run_quality(feed: DataFrame) -> DataFrame:
    """The same report computed in one batch pass over the whole feed."""
    cols = [f.name for f in schemas.FEED.fields]
    return _fold(feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))


#: Reference SQL (DuckDB): the per-run quality report over the whole feed.
STREAM_RUN_QUALITY_SQL = """
WITH distinct_rows AS (
  SELECT ticker, "Close", "Volume", extracted_at, count(*) AS copies
  FROM price_feed
  GROUP BY ticker, company_name, "Date", "Open", "High", "Low", "Close", "Volume", "Dividends",
           "Stock_Splits", extracted_at
)
SELECT extracted_at, sum(copies) AS rows, count(DISTINCT ticker) AS tickers,
  coalesce(sum(copies) FILTER (WHERE "Close" IS NULL OR (lower(CAST("Close" AS VARCHAR)) LIKE '%nan')), 0) AS null_close,
  coalesce(sum(copies) FILTER (WHERE "Close" = 0), 0) AS zero_close,
  coalesce(sum(copies) FILTER (WHERE "Volume" IS NULL OR (lower(CAST("Volume" AS VARCHAR)) LIKE '%nan')), 0) AS null_volume,
  sum(copies) - count(*) AS repeated_rows
FROM distinct_rows GROUP BY extracted_at"""
