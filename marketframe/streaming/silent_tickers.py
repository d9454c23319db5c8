"""Alerts about tickers that stopped delivering, kept up to date while runs stream in.

Each micro-batch adds which ticker came in which run.  A repeated batch adds the same
facts again, which changes nothing.  Then the alerts are derived anew and replace the
earlier ones as a whole, so late rows withdraw or correct an alert.  What is kept has one
small row for each ticker and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators.feed_history import run_index
from marketframe.sources import versions
from marketframe.streaming.feed_stream import feed_stream, run_stream

SEEN = "ticker string, extracted_at timestamp_ntz"
ALERTS = "ticker string, silent_since timestamp_ntz, missed_runs bigint, resumed_at timestamp_ntz"
#: A single missed run is no alert, as the next one fetches its days again.
MISSED_RUNS = 2


def silent_periods(seen: DataFrame) -> DataFrame:
    """Unbroken series of at least ``MISSED_RUNS`` runs without a ticker, from pairs of ticker and run.

    Runs before a ticker's first one don't count.  ``resumed_at`` is NULL while it is
    still silent.
    """
    runs = run_index(seen).select("idx", "run")
    held = seen.distinct().join(runs, F.col("extracted_at") == F.col("run")).select("ticker", "idx")
    following = F.lead("idx").over(Window.partitionBy("ticker").orderBy("idx"))
    end = runs.agg(F.max("idx") + 1).scalar()
    gaps = held.withColumn("next", following).withColumn("missed", F.coalesce("next", end) - F.col("idx") - 1).where(
        F.col("missed") >= MISSED_RUNS)
    start = runs.select((F.col("idx") - 1).alias("idx"), F.col("run").alias("silent_since"))
    back = runs.select(F.col("idx").alias("next"), F.col("run").alias("resumed_at"))
    return gaps.join(start, "idx").join(back, "next", "left").select(
        "ticker", "silent_since", F.col("missed").cast("long").alias("missed_runs"), "resumed_at")


def record_batch(batch: DataFrame, store: str) -> None:
    """Take in a micro-batch of the feed and bring the alerts up to date."""
    spark = batch.sparkSession
    batch.select("ticker", "extracted_at").where("extracted_at is not null").distinct().write.mode("append").parquet(f"{store}/seen")
    folder = versions.new_folder(store)
    silent_periods(spark.read.schema(SEEN).parquet(f"{store}/seen")).write.parquet(folder)
    versions.commit(spark, store, {"alerts": folder})


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    folder = versions.current(spark, store).get("alerts")
    return spark.read.schema(ALERTS).parquet(folder) if folder else spark.createDataFrame([], ALERTS)


def stream_silent_tickers(spark: SparkSession, landing: str, store: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Keep the alerts up to date as landed files arrive (see ``feed_stream.stream_latest_bars``)."""
    return run_stream(feed_stream(spark, landing, max_files_per_trigger), lambda batch, _: record_batch(batch, store),
                      checkpoint, available_now)
