"""The fact table ``stock_prices``, the dimension ``stock_metadata`` and the
append-only audit log ``etl_audit_log``.

Layout under a warehouse root::

    runs/run_id=<id>/attempt=<uuid>/stock_prices/      fact rows of one attempt
    runs/run_id=<id>/attempt=<uuid>/stock_metadata/    dimension of one attempt
    etl_audit_log/                                     one row per attempt

Every attempt writes to a folder of its own, so a failed or interrupted
attempt never touches the tables readers use.  The audit row of a successful
attempt names its folder; readers take the newest SUCCESS row.  Re-running a
run id writes a new attempt that supersedes the partial one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.rounding import mean_rounded, ticks
from marketframe.functions.sqltext import with_ctes
from marketframe.operators.bars import BARS_CTE
from marketframe.operators.indicators import FEATURES_CTE, run_stamp
from marketframe.operators.joins import with_attributes
from marketframe.operators.quality import by_days
from marketframe.schemas import ETL_AUDIT, STOCK_METADATA, STOCK_PRICES, names
from marketframe.sources.versions import read_log

PRICES_NOT_NULL = ("ticker", "company_name", "date", "close", "loaded_at")


def conform_prices(features: DataFrame, run_ts) -> DataFrame:
    """Project features onto the fact table's 25 columns.

    ``extracted_at``, ``country``, ``exchange`` and any extra column are
    dropped; an absent column becomes NULL and ``above_ma50`` is coerced to
    a nullable int.
    """
    present = set(features.columns)
    cols = []
    for field in STOCK_PRICES.fields:
        if field.name == "loaded_at":
            cols.append(run_stamp(run_ts).alias("loaded_at"))
        elif field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return features.select(*cols)


def build_stock_metadata(prices: DataFrame, universe: DataFrame, run_ts) -> DataFrame:
    """One row per (ticker, company_name) of the fact rows.

    Dates, counts and means come from the fact rows (so each ticker's first
    bar, dropped with the warm-up, is not counted); exchange, country and
    sector come from the universe, ``Unknown`` when absent.
    """
    agg = prices.groupBy("ticker", "company_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("close").alias("total_records"),
        mean_rounded(F.sum(ticks("close", 4)), F.count("close"), 4, 4, "half_even")
        .alias("avg_close"),
        mean_rounded(F.sum("volume"), F.count("volume"), 0, 0, "half_even").alias("avg_volume"),
    )
    dims = with_attributes(agg, universe)
    return dims.withColumn("loaded_at", run_stamp(run_ts)).select(*names(STOCK_METADATA))


def constraint_violations(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Seven checks of the fact and dimension constraints, one row each.

    NULLs in the five required fact columns, fact rows beyond the first per
    (ticker, date), and dimension rows beyond the first per ticker (a ticker
    with two company names).  Any violation is fatal.
    """
    per_ticker = by_days(prices, *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PRICES_NOT_NULL])
    fact = per_ticker.agg(
        *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("long").alias(f"null_{c}")
          for c in PRICES_NOT_NULL],
        F.coalesce(F.sum("_surplus"), F.lit(0)).cast("long").alias("duplicate_price_key"),
    )
    dim = (metadata.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                .alias("duplicate_metadata_ticker")))
    fact_checks = [f"null_{c}" for c in PRICES_NOT_NULL] + ["duplicate_price_key"]
    stacked = fact.unpivot([], fact_checks, "check_name", "violations").unionByName(
        dim.unpivot([], ["duplicate_metadata_ticker"], "check_name", "violations"))
    return stacked.withColumn("fatal", F.col("violations") > 0)


class LoadRefused(RuntimeError):
    """The candidate tables violate a constraint; nothing was published."""


def check_constraints(prices: DataFrame, metadata: DataFrame) -> None:
    bad = [r for r in constraint_violations(prices, metadata).collect() if r["fatal"]]
    if bad:
        detail = ", ".join(f"{r['check_name']}={r['violations']}" for r in bad)
        raise LoadRefused(f"load refused: constraint violations: {detail}")


def audit_path(root: str) -> str:
    return f"{root.rstrip('/')}/etl_audit_log"


def attempt_path(root: str, run_id: int) -> str:
    return f"{root.rstrip('/')}/runs/run_id={int(run_id)}/attempt={uuid.uuid4().hex}"


def write_run_tables(prices: DataFrame, metadata: DataFrame, location: str) -> int:
    """Write one attempt's fact and dimension tables; return fact rows written.

    The fact table is range-partitioned and sorted by (ticker, date), so each
    file holds a contiguous ticker range and Parquet min/max statistics let
    readers of a few tickers skip the rest.  The row count is observed during
    the write, not by a second pass.
    """
    obs = Observation("stock_prices_write")
    # observed above the sort: the range-partition sampling pass runs only
    # the plan below the exchange, so every row is counted once
    (prices.orderBy("ticker", "date").observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(f"{location}/stock_prices"))
    metadata.orderBy("ticker").write.mode("errorifexists").parquet(f"{location}/stock_metadata")
    return int(obs.get["rows"])


def reload_tables(prices: DataFrame, metadata: DataFrame, root: str, run_id: int) -> tuple[str, int]:
    """Write a run's full fact and dimension tables to a fresh attempt folder.

    Returns (folder, fact rows).  Nothing readers use changes until a
    SUCCESS audit row names the folder (``append_audit``); the audit log is
    kept across reloads.
    """
    location = attempt_path(root, run_id)
    return location, write_run_tables(prices, metadata, location)


def read_run_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    prices = spark.read.schema(STOCK_PRICES).parquet(f"{location}/stock_prices")
    metadata = spark.read.schema(STOCK_METADATA).parquet(f"{location}/stock_metadata")
    return prices, metadata


def verify_load(spark: SparkSession, location: str, rows_inserted: int) -> DataFrame:
    """Re-read the stored tables and compare counts with what was written."""
    prices, metadata = read_run_tables(spark, location)
    fact = prices.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("ticker").alias("tickers")).first()
    dim_rows = metadata.count()
    row = (int(rows_inserted), int(fact["rows"]), int(dim_rows), int(fact["tickers"]))
    matches = row[0] == row[1] and row[2] == row[3]
    return spark.createDataFrame(
        [(*row, matches)],
        "rows_inserted bigint, rows_verified bigint, metadata_rows bigint, tickers bigint, "
        "matches boolean")


#: An audit row as stored: with the attempt's folder and its number among the run's attempts.
AUDIT_STORED = T.StructType(ETL_AUDIT.fields + [
    T.StructField("location", T.StringType(), True), T.StructField("attempt", T.LongType(), True)])


def append_audit(spark: SparkSession, root: str, record: dict) -> DataFrame:
    """Append one audit row; return it (without the storage location)."""
    earlier = read_audit(spark, root).where(F.col("run_id") == record["run_id"]).agg(F.max("attempt")).first()[0]
    row = {n: record.get(n) for n in names(AUDIT_STORED)} | {"attempt": (earlier or 0) + 1}
    df = spark.createDataFrame([row], AUDIT_STORED)
    df.write.mode("append").parquet(audit_path(root))
    return df.select(*names(ETL_AUDIT))


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """All recorded attempts; empty before the first one."""
    return read_log(spark, audit_path(root), AUDIT_STORED)


def superseded_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored table files of stopped, failed and replaced attempts, with their length and time.

    Readers never see them, and nothing here deletes them.
    """
    location = current_location(spark, root)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/runs")
             .select("path", "length", "modificationTime"))
    return files.where(~F.contains("path", F.lit(f"{location}/"))) if location else files


def current_location(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest SUCCESS attempt, or None before the first one.

    Of attempts for the same run, the last one counts.
    """
    row = (read_audit(spark, root).where(F.col("status") == "SUCCESS")
           .orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc(), F.col("attempt").desc()).first())
    return row["location"] if row else None


def current_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The fact and dimension tables readers should use."""
    location = current_location(spark, root)
    if location is None:
        raise FileNotFoundError(f"no successful load under {root}")
    return read_run_tables(spark, location)


def now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


#: Reference SQL (DuckDB) for the default fact and dimension rows, after
#: ``BARS_CTE`` and ``FEATURES_CTE``.
PRICES_CTE = """
prices AS (
  SELECT f.ticker, f.company_name, f.date, f.open, f.high, f.low, f.close, f.volume,
    f.dividends, f.stock_splits, f.daily_return_pct, f.ma_7, f.ma_21, f.ma_50,
    f.volatility_21, f.rsi_14, f.price_range, f.price_range_pct, f.volume_change_pct,
    f.cumulative_return_pct, f.above_ma50, f.rsi_zone, f.signal, f.transformed_at,
    f.transformed_at AS loaded_at
  FROM features f
),
metadata AS (
  SELECT p.ticker, p.company_name,
    coalesce(u.exchange, 'Unknown') AS exchange, coalesce(u.country, 'Unknown') AS country,
    coalesce(u.sector, 'Unknown') AS sector,
    p.first_date, p.last_date, p.total_records, p.avg_close, p.avg_volume, p.loaded_at
  FROM (
    SELECT ticker, company_name, min(date) AS first_date, max(date) AS last_date,
      count(close) AS total_records,
      round_even(sum(CAST(round_even(close * 10000, 0) AS BIGINT)) / count(close), 0) / 10000 AS avg_close,
      CAST(round_even(sum(volume) / count(volume), 0) AS DOUBLE) AS avg_volume,
      max(loaded_at) AS loaded_at
    FROM prices GROUP BY ticker, company_name
  ) p LEFT JOIN instruments u ON u.ticker = p.ticker
),
ticker_metadata AS (
  SELECT * FROM metadata QUALIFY
    row_number() OVER (PARTITION BY ticker ORDER BY last_date DESC NULLS LAST, company_name DESC NULLS LAST) = 1
),
latest AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS latest_rn
    FROM prices p) WHERE latest_rn = 1
)"""


def _on_prices(query: str) -> str:
    return with_ctes(BARS_CTE, FEATURES_CTE, PRICES_CTE, query=query)


#: Reference SQL (DuckDB) of the default extraction, features and tables.
LOAD_STOCK_PRICES_SQL = _on_prices("SELECT * FROM prices")
BUILD_STOCK_METADATA_SQL = _on_prices("SELECT * FROM metadata")
VERIFY_LOAD_SQL = _on_prices("""
SELECT (SELECT count(*) FROM prices) AS rows_inserted, (SELECT count(*) FROM prices) AS rows_verified,
  (SELECT count(*) FROM metadata) AS metadata_rows,
  (SELECT count(DISTINCT ticker) FROM prices) AS tickers,
  (SELECT count(*) FROM metadata) = (SELECT count(DISTINCT ticker) FROM prices) AS matches""")
CONSTRAINT_VIOLATIONS_SQL = _on_prices("""
SELECT check_name, violations, violations > 0 AS fatal FROM (
  SELECT 'null_ticker' AS check_name, count(*) FILTER (WHERE ticker IS NULL) AS violations FROM prices
  UNION ALL SELECT 'null_company_name', count(*) FILTER (WHERE company_name IS NULL) FROM prices
  UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM prices
  UNION ALL SELECT 'null_close', count(*) FILTER (WHERE close IS NULL) FROM prices
  UNION ALL SELECT 'null_loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM prices
  UNION ALL SELECT 'duplicate_price_key', count(*) - count(DISTINCT (ticker, date)) FROM prices
  UNION ALL SELECT 'duplicate_metadata_ticker', count(*) - count(DISTINCT ticker) FROM metadata)""")
