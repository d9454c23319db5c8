"""The daily refresh: extract, transform, load and verify as one job.

Stages hand off through exports written under the run's attempt folder, so
each stage reads a stored table (lineage is cut at every stage boundary and
a lost executor only recomputes within the current stage).  The first
failing stage stops the job; one audit row records every attempt, and the
tables readers use change only when an attempt succeeds.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import quality
from marketframe.operators.bars import extract_raw_bars
from marketframe.operators.feed_history import ingest_summary, require_some_success
from marketframe.operators.indicators import compute_features
from marketframe.plans import warehouse as wh
from marketframe.sources.exports import read_export, write_bars_by_ticker, write_sorted


log = logging.getLogger(__name__)


@dataclass
class RefreshResult:
    """What a refresh attempt did; ``audit`` is the row it appended."""

    status: str
    audit: DataFrame
    location: str | None = None
    rows_inserted: int = 0
    warnings: dict = field(default_factory=dict)


class StageFailed(RuntimeError):
    def __init__(self, phase: str, cause: Exception):
        super().__init__(f"{phase} failed: {cause}")
        self.phase, self.cause = phase, cause


def extract_stage(feed: DataFrame, universe: DataFrame, exports: str, as_of=None,
                  days: int = 365, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Check the landed feed, write the combined and per-ticker bar exports,
    record which universe tickers delivered bars in the newest run (failing
    when none did) and return the combined export's path with that stored summary."""
    quality.require_input(feed, schemas.FEED_REQUIRED, "price_feed")
    path = f"{exports}/bars"
    write_sorted(extract_raw_bars(feed, as_of, days, by_range=True), path, fmt)
    # the per-ticker folders come from the stored export: the bars are
    # derived once, and the export is already clustered by ticker
    stored = read_export(feed.sparkSession, path, schemas.BARS, schemas.BARS_REQUIRED, fmt)
    write_bars_by_ticker(stored, f"{exports}/bars_by_ticker", fmt="csv", clustered=True)
    delivered = ingest_summary(feed, universe)
    delivered.write.mode("errorifexists").parquet(f"{exports}/ingest_summary")
    summary = feed.sparkSession.read.schema(delivered.schema).parquet(f"{exports}/ingest_summary")
    require_some_success(summary)
    return path, summary


def transform_stage(spark: SparkSession, bars_path: str, universe: DataFrame, run_ts,
                    exports: str, fmt: str = "parquet") -> tuple[str, dict]:
    """Read the bar export, warn on quality findings (keeping every row),
    derive the features and write the features export."""
    bars = read_export(spark, bars_path, schemas.BARS, schemas.BARS_REQUIRED, fmt, "bars")
    quality.require_input(bars, schemas.BARS_REQUIRED, "bars")
    # ranges of tickers serve both the windows and the sorted export
    feats = compute_features(bars.repartitionByRange("ticker"), universe, run_ts)
    path = f"{exports}/features"
    write_sorted(feats, path, fmt)
    stored = read_export(spark, path, schemas.FEATURES, schemas.FEATURES_REQUIRED, fmt,
                         "features")
    warnings = {**quality.bar_warnings(bars), "thin_series": quality.thin_series(stored).count()}
    for check, found in warnings.items():
        if found:
            log.warning("transform: %s: %d finding(s); all rows kept", check, found)
    return path, warnings


def load_stage(spark: SparkSession, features_path: str, universe: DataFrame, run_id: int,
               run_ts, root: str, fmt: str = "parquet") -> tuple[str, int, dict]:
    """Conform, check constraints, write the run's tables and verify them."""
    feats = read_export(spark, features_path, schemas.FEATURES, schemas.FEATURES_REQUIRED,
                        fmt, "features")
    quality.require_input(feats, schemas.FEATURES_REQUIRED, "features")
    prices = wh.conform_prices(feats, run_ts)
    metadata = wh.build_stock_metadata(prices, universe, run_ts)
    wh.check_constraints(prices, metadata)
    location, rows = wh.reload_tables(prices, metadata, root, run_id)
    verified = wh.verify_load(spark, location, rows).first().asDict()
    if not verified["matches"]:
        raise RuntimeError(f"verification failed: {verified}")
    return location, rows, verified


def new_exports(root: str, run_id: int | None = None) -> str:
    """A fresh exports folder for one attempt."""
    run = "" if run_id is None else f"run_id={int(run_id)}/"
    return f"{root.rstrip('/')}/exports/{run}attempt={uuid.uuid4().hex}"


def run_daily_refresh(spark: SparkSession, feed, universe, root: str,
                      run_id: int, run_ts: dt.datetime, as_of=None, days: int = 365,
                      fmt: str = "parquet") -> RefreshResult:
    """One refresh attempt; returns its outcome and the appended audit row.

    ``feed`` and ``universe`` are the landed tables, or functions that read them, so
    that a table which cannot be read fails the extract stage and is audited.
    ``failed_tickers`` are universe tickers without feed rows in the newest
    run; ``tickers`` are the distinct fact tickers (of the new tables on
    success, of the candidate features when a later stage failed).
    """
    started = time.monotonic()
    exports = new_exports(root, run_id)
    phase, location, rows, warnings = "extract", None, 0, {}
    summary = tickers = source_through = None
    try:
        if callable(feed):
            feed = feed()
        if callable(universe):
            universe = universe()
        bars_path, summary = extract_stage(feed, universe, exports, as_of, days, fmt)
        phase = "transform"
        features_path, warnings = transform_stage(spark, bars_path, universe, run_ts, exports,
                                                  fmt)
        tickers = _sorted_tickers(read_export(spark, features_path, schemas.FEATURES,
                                              schemas.FEATURES_REQUIRED, fmt))
        phase = "load"
        location, rows, verified = load_stage(spark, features_path, universe, run_id, run_ts,
                                              root, fmt)
        tickers = _sorted_tickers(wh.read_run_tables(spark, location)[0])
        status, notes, failed_phase = "SUCCESS", (
            f"Full reload. {verified['tickers']} tickers, {verified['rows_verified']} rows "
            f"verified. Warnings: {warnings}"), None
        rows = verified["rows_verified"]
        source_through = feed.agg(F.max("extracted_at")).first()[0]
    except Exception as exc:  # every failure is audited, then reported
        status, notes, failed_phase, rows, location = "FAILED", f"{phase} failed: {exc}", \
            phase, 0, None
    if summary is not None:
        failed = _failed_from(summary)
    elif isinstance(feed, DataFrame) and isinstance(universe, DataFrame):
        failed = _failed_tickers(feed, universe)
    else:
        failed = []
    record = {
        "run_id": int(run_id), "phase": "load", "run_timestamp": run_ts,
        "rows_loaded": int(rows), "tickers": tickers or [], "ticker_count": len(tickers or []), "status": status,
        "notes": notes, "duration_secs": round(time.monotonic() - started, 3),
        "failed_phase": failed_phase, "failed_tickers": failed, "location": location,
        "source_through": source_through if status == "SUCCESS" else None,
    }
    audit = wh.append_audit(spark, root, record)
    return RefreshResult(status, audit, location, int(rows), warnings)


def _sorted_tickers(df: DataFrame) -> list[str]:
    row = df.select("ticker").distinct().agg(F.array_sort(F.collect_list("ticker"))).first()
    return list(row[0] or [])


def _failed_tickers(feed: DataFrame, universe: DataFrame) -> list[str]:
    """Universe tickers without rows in the newest run, or [] when the feed
    itself is unusable."""
    try:
        return _failed_from(ingest_summary(feed, universe))
    except Exception:
        return []


def _failed_from(summary: DataFrame) -> list[str]:
    row = (summary.where(F.col("status") == "FAILED")
           .agg(F.array_sort(F.collect_list("ticker"))).first())
    return list(row[0] or [])
