"""Questions about the landed feed's history: late and revised bars, failed
fetches, run coverage and the runs still to load.

Extraction runs follow a daily schedule, so tables with one row per run or
per calendar day are bounded by the calendar and are broadcast; everything
keyed by ticker is aggregated with partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import sqltext as sq
from marketframe.functions.rounding import avg_rounded
from marketframe.operators.bars import (FEED_ROWS_CTE, normalized_feed, trading_day,
                                        winner_order)


def run_index(feed: DataFrame) -> DataFrame:
    """Distinct runs with their position in time (0 = oldest) and the
    previous run; one row per run."""
    order = Window.orderBy("run")  # one row per extraction run
    runs = feed.select(F.col("extracted_at").alias("run")).where(F.col("run").isNotNull()).distinct()
    return runs.select((F.row_number().over(order) - 1).alias("idx"), "run", F.lag("run").over(order).alias("prev_run"))


def expected_runs(runs: DataFrame) -> DataFrame:
    """For each calendar day from the first run's date on, the earliest run
    whose own calendar date is after it.  Run i (i >= 1) covers the days from
    run i-1's date up to the day before its own date; days before the first
    run's date expect the first run and are handled by the caller."""
    start = F.to_date("prev_run")
    end = F.date_sub(F.to_date("run"), 1)
    return (runs.where(F.col("prev_run").isNotNull() & (start <= end))
            .select(F.explode(F.sequence(start, end)).alias("date"),
                    F.col("run").alias("expected_at"), F.col("idx").alias("expected_idx")))


def _seconds(ts):
    """Seconds since 1970 of a timestamp without time zone."""
    return (F.unix_date(F.to_date(ts)) * 86400.0 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.date_part(F.lit("SECOND"), ts).cast("double"))


def refresh_lag(feed: DataFrame, audit: DataFrame) -> DataFrame:
    """Minutes from each extraction run to the end of the first load that covered it.

    A successful load covers all runs up to its ``source_through``.  The load that
    ends first counts, of equal ones the smaller run id.  A missing or impossible
    duration counts as 0.  Runs that no load covers have NULLs.  The sort holds one
    row for each run and each load.
    """
    secs = F.col("duration_secs")
    valid = secs.isNotNull() & ~F.isnan(secs) & (secs >= 0) & (secs < float("inf"))
    end = _seconds(F.col("run_timestamp")) + F.when(valid, secs).otherwise(0.0)
    loads = audit.where((F.col("status") == "SUCCESS") & F.col("source_through").isNotNull()).select(
        F.col("source_through").alias("at"), F.lit(0).alias("is_run"),
        F.struct(end.alias("end"), F.col("run_id").cast("long").alias("run_id"), "run_timestamp").alias("load"))
    runs = feed.select("extracted_at").distinct().select(
        F.col("extracted_at").alias("at"), F.lit(1).alias("is_run"), F.lit(None).cast(loads.schema["load"].dataType).alias("load"))
    later = Window.orderBy(F.col("at").desc_nulls_last(), "is_run").rowsBetween(Window.unboundedPreceding, 0)
    first = loads.union(runs).withColumn("first", F.when(F.col("at").isNotNull(), F.min("load").over(later)))
    return first.where("is_run = 1").select(
        F.col("at").alias("extracted_at"), "first.run_id", "first.run_timestamp",
        ((F.col("first.end") - _seconds(F.col("at"))) / 60).alias("lag_minutes"))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Bars whose first arrival came after the first run following their day.

    ``runs_late`` counts the runs in between: the difference of run positions.
    The run list and the day-to-run map have a row for each run and calendar day,
    so Spark broadcasts them; the per-key minimum is a partial aggregate.
    """
    keys = (feed.select("ticker", trading_day("Date").alias("date"), "extracted_at")
            .where(F.col("date").isNotNull())
            .groupBy("ticker", "date").agg(F.min("extracted_at").alias("first_seen_at")))
    runs = run_index(feed)
    calendar = expected_runs(runs)
    first_run = runs.where(F.col("idx") == 0).select("run").scalar()
    seen = runs.select(F.col("run").alias("first_seen_at"), F.col("idx").alias("first_idx"))
    early = F.col("date") < F.to_date(first_run)
    with_expected = keys.join(calendar, "date", "left").withColumns({
        "expected_at": F.when(early, first_run).otherwise(F.col("expected_at")),
        "expected_idx": F.when(early, F.lit(0)).otherwise(F.col("expected_idx"))})
    late = with_expected.where(F.col("expected_at").isNotNull()
                               & (F.col("first_seen_at") > F.col("expected_at")))
    return late.join(seen, "first_seen_at").select(
        "ticker", "date", "expected_at", "first_seen_at",
        (F.col("first_idx") - F.col("expected_idx")).cast("long").alias("runs_late"))


def price_revisions(feed: DataFrame) -> DataFrame:
    """Bars whose close or volume changed between their first and newest fetch.

    Each run's row for a key is chosen exactly as in extraction (largest
    volume, then the full row).  Plan: a hash ``distinct`` of the landed rows
    (repeats collapse map-side), one exchange on ticker and one sort by
    (date, run, best first); the per-run pick and the earliest and newest
    run per day are windows over that same sort.
    """
    n = normalized_feed(feed.distinct()).where(F.col("date").isNotNull())
    order = Window.partitionBy("ticker").orderBy("date", F.col("extracted_at").asc(),
                                                 *winner_order()[1:])
    prev = F.lag(F.struct("date", "extracted_at")).over(order)
    run_rows = n.withColumn("_p", prev).where(
        F.col("_p").isNull() | (F.col("_p.date") != F.col("date"))
        | (F.col("_p.extracted_at") != F.col("extracted_at")))
    day = Window.partitionBy("ticker", "date")
    runs = day.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing)
    per_key = run_rows.select(
        "ticker", "date", "extracted_at", "close", "volume",
        F.first("extracted_at").over(runs).alias("first_extracted_at"),
        F.first("close").over(runs).alias("first_close"),
        F.first("volume").over(runs).alias("first_volume"),
        F.last("extracted_at").over(runs).alias("_newest"),
        F.count(F.lit(1)).over(runs).alias("fetches"))
    newest = per_key.where(F.col("extracted_at") == F.col("_newest"))
    changed = (~F.col("first_close").eqNullSafe(F.col("close"))) | \
              (~F.col("first_volume").eqNullSafe(F.col("volume")))
    return (newest.where((F.col("fetches") >= 2) & changed)
            .select("ticker", "date", "first_extracted_at",
                    F.col("extracted_at").alias("last_extracted_at"), "first_close",
                    F.col("close").alias("last_close"), "first_volume",
                    F.col("volume").alias("last_volume"), "fetches"))


def fetch_failures(errors: DataFrame, feed: DataFrame) -> DataFrame:
    """Failed fetches per ticker, and the feed rows the ticker delivered."""
    summary = errors.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("extracted_at").alias("first_failed_at"),
        F.max("extracted_at").alias("last_failed_at"),
        F.array_sort(F.collect_set("error_kind")).alias("kinds"),
        F.sum("attempts").cast("long").alias("attempts"))
    delivered = feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("delivered_rows"))
    return (summary.join(delivered, "ticker", "left")
            .withColumn("delivered_rows", F.coalesce("delivered_rows", F.lit(0)).cast("long")))


def ingest_summary(feed: DataFrame, universe: DataFrame, run=None) -> DataFrame:
    """Which universe tickers delivered rows in one run (default: the newest)."""
    target = feed.agg(F.max("extracted_at")).scalar() if run is None else \
        F.lit(str(run)).cast("timestamp_ntz")
    counts = (feed.where(F.col("extracted_at") == target).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("rows")))
    tickers = universe.select("ticker")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return (tickers.join(counts, "ticker", "left")
            .select("ticker", F.when(rows > 0, "SUCCESS").otherwise("FAILED").alias("status"),
                    rows.alias("rows")))


class ExtractionFailed(RuntimeError):
    """No universe ticker delivered any bar."""


def require_some_success(summary: DataFrame) -> None:
    if summary.where(F.col("status") == "SUCCESS").isEmpty():
        raise ExtractionFailed("extraction failed: no ticker delivered bars")


def newest_good_source(audit: DataFrame):
    """Scalar: the newest ``source_through`` of a SUCCESS load (NULL if none)."""
    return audit.where(F.col("status") == "SUCCESS").agg(F.max("source_through")).scalar()


def catch_up_runs(feed: DataFrame, audit: DataFrame) -> DataFrame:
    """Extraction runs newer than everything a successful load covered."""
    w = newest_good_source(audit)
    pending = feed.where(w.isNull() | (F.col("extracted_at") > w))
    return pending.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.min(trading_day("Date")).alias("first_date"),
        F.max(trading_day("Date")).alias("last_date"))


def run_health(audit: DataFrame) -> DataFrame:
    """Refresh attempts, outcomes and durations per month of the audit log."""
    return (audit.groupBy(F.date_format("run_timestamp", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "SUCCESS").alias("successes"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        avg_rounded("duration_secs", 6, 1).alias("avg_duration_secs"),
        F.max("duration_secs").alias("max_duration_secs")))


def latest_good_load(audit: DataFrame) -> DataFrame:
    """The newest SUCCESS attempt (by time, then run id); none if no success."""
    return (audit.where(F.col("status") == "SUCCESS")
            .orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc()).limit(1)
            .select("run_id", "run_timestamp", "source_through", "rows_loaded"))


def trace_feed_rows(feed: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Per run and outcome, how many landed rows there are and of how many tickers.

    Each row has the first outcome that applies: ``repeated`` (another row of its run stands
    for it), ``superseded`` (a newer run holds its ticker and day), ``outside_lookback``,
    ``first_bar`` (warm-up), ``no_return`` (a missing or zero close) or ``kept`` in the features.
    Exact copies are counted before the shuffle, and all windows share one order.
    """
    rows = feed.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    rows = normalized_feed(rows, keep=["copies"])
    best_first = Window.partitionBy("ticker").orderBy("date", *winner_order())
    same_day = F.lag("date").over(best_first).eqNullSafe(F.col("date")) & (F.row_number().over(best_first) > 1)
    same_run = same_day & F.lag("extracted_at").over(best_first).eqNullSafe(F.col("extracted_at"))
    inside = F.coalesce((F.col("date") >= F.date_sub(F.lit(as_of), days)) & (F.col("date") < F.lit(as_of)), F.lit(False))
    rows = rows.withColumns({"same_day": same_day, "same_run": same_run})
    rows = rows.withColumn("bar", ~F.col("same_day") & inside)
    order = Window.partitionBy("ticker", "bar").orderBy("date")
    rows = rows.withColumns({"at": F.row_number().over(order), "growth": F.try_divide("close", F.lag("close").over(order))})
    outcome = (F.when(F.col("same_run"), "repeated").when(F.col("same_day"), "superseded").when(~F.col("bar"), "outside_lookback")
               .when(F.col("at") == 1, "first_bar").when(F.col("growth").isNull(), "no_return").otherwise("kept"))
    # of exact copies one has the row's outcome and the others are repeats
    counts = F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("rows")),
                     F.struct(F.lit("repeated").alias("outcome"), (F.col("copies") - 1).alias("rows")))
    parts = rows.select("extracted_at", "ticker", F.inline(counts)).where("rows > 0")
    return (parts.groupBy("extracted_at", "outcome", "ticker").agg(F.sum("rows").alias("rows"))
            .groupBy("extracted_at", "outcome").agg(F.sum("rows").alias("rows"), F.count("*").alias("tickers")))


# --- oracle SQL (DuckDB) ---------------------------------------------------

_KEYS = """
keys AS (
  SELECT ticker, TRY_CAST(substr("Date", 1, 10) AS DATE) AS date,
         min(extracted_at) AS first_seen_at
  FROM price_feed GROUP BY 1, 2
),
runs AS (SELECT DISTINCT extracted_at AS run FROM price_feed),
expected AS (
  SELECT k.*, (SELECT min(run) FROM runs WHERE CAST(run AS DATE) > k.date) AS expected_at
  FROM keys k
)"""

LATE_ARRIVALS_SQL = sq.with_ctes(_KEYS, query="""
SELECT ticker, date, expected_at, first_seen_at,
  (SELECT count(*) FROM runs WHERE run >= e.expected_at AND run < e.first_seen_at) AS runs_late
FROM expected e WHERE expected_at IS NOT NULL AND first_seen_at > expected_at""")

PRICE_REVISIONS_SQL = sq.with_ctes(FEED_ROWS_CTE, """
per_run AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY ticker, date, extracted_at
      ORDER BY has_vol DESC, vol DESC, company_name DESC, open DESC, high DESC, low DESC,
               close DESC, volume DESC, dividends DESC, stock_splits DESC) AS rn
    FROM feed_rows r WHERE date IS NOT NULL) WHERE rn = 1
),
per_key AS (
  SELECT ticker, date,
    arg_min({'c': close, 'v': volume}, extracted_at) AS f,
    arg_max({'c': close, 'v': volume}, extracted_at) AS l,
    min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
    count(*) AS fetches
  FROM per_run GROUP BY ticker, date
)""", query="""
SELECT ticker, date, first_extracted_at, last_extracted_at, f.c AS first_close,
       l.c AS last_close, f.v AS first_volume, l.v AS last_volume, fetches
FROM per_key
WHERE fetches >= 2 AND (f.c IS DISTINCT FROM l.c OR f.v IS DISTINCT FROM l.v)""")

FETCH_FAILURES_SQL = """
SELECT e.ticker, count(*) AS failures, min(e.extracted_at) AS first_failed_at,
  max(e.extracted_at) AS last_failed_at, list_sort(list(DISTINCT e.error_kind)) AS kinds,
  sum(e.attempts) AS attempts,
  coalesce((SELECT count(*) FROM price_feed p WHERE p.ticker = e.ticker), 0) AS delivered_rows
FROM fetch_errors e GROUP BY e.ticker"""

INGEST_SUMMARY_SQL = """
SELECT i.ticker, CASE WHEN count(p.ticker) > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       count(p.ticker) AS rows
FROM instruments i LEFT JOIN price_feed p
  ON p.ticker = i.ticker AND p.extracted_at = (SELECT max(extracted_at) FROM price_feed)
GROUP BY i.ticker"""

CATCH_UP_RUNS_SQL = """
WITH w AS (SELECT max(source_through) AS w FROM load_audit WHERE status = 'SUCCESS')
SELECT extracted_at, count(*) AS feed_rows, count(DISTINCT ticker) AS tickers,
       min(TRY_CAST(substr("Date", 1, 10) AS DATE)) AS first_date,
       max(TRY_CAST(substr("Date", 1, 10) AS DATE)) AS last_date
FROM price_feed, w WHERE w.w IS NULL OR extracted_at > w.w GROUP BY extracted_at"""

RUN_HEALTH_SQL = f"""
SELECT strftime(run_timestamp, '%Y-%m') AS month, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
  count(*) FILTER (WHERE status = 'FAILED') AS failures,
  {sq.mean_half_away('duration_secs', 6, 1)} AS avg_duration_secs,
  max(duration_secs) AS max_duration_secs
FROM load_audit GROUP BY month"""

LATEST_GOOD_LOAD_SQL = """
SELECT run_id, run_timestamp, source_through, rows_loaded FROM load_audit
WHERE status = 'SUCCESS' ORDER BY run_timestamp DESC, run_id DESC LIMIT 1"""
