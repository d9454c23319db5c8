"""Reports, merges and audits on a few made-up rows with results worked out by hand."""

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe import jobs, schemas
from marketframe.operators import feed_history
from marketframe.operators.indicators import compute_features
from marketframe.plans import dashboard, refresh, reports, upsert
from marketframe.plans import warehouse as wh
from marketframe.sources import provider
from marketframe.sources.exports import read_features_csv, write_features_csv
from marketframe.sources.tables import load_source
from tests.helpers import bars_frame, universe

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def metadata(spark):
    """Ticker A was renamed, so it has two dimension rows."""
    return spark.createDataFrame(
        [("A", "Old plc", "X", D(2025, 1, 3)), ("A", "New plc", "X", D(2025, 1, 9)), ("B", "B plc", "Y", D(2025, 1, 9))],
        "ticker string, company_name string, country string, last_date date").withColumn("exchange", F.lit("E"))


def test_signal_counts_count_each_day_once(spark, metadata):
    prices = spark.createDataFrame([("A", "Buy"), ("A", "Buy"), ("A", "Hold"), ("B", "Sell"), ("B", None)],
                                   "ticker string, signal string")
    assert [tuple(r) for r in reports.signal_counts(prices, metadata).collect()] == [
        ("A", "New plc", "X", "E", "Buy", 2), ("B", "B plc", "Y", "E", "Sell", 1)]


def test_top_moves_keep_ties(spark):
    returns = [("A", 1, 2.0), ("A", 2, -5.0), ("A", 3, 3.0), ("A", 6, -3.0), ("A", 7, 1.0), ("A", 8, None), ("B", 1, 0.0)]
    prices = spark.createDataFrame([(t, D(2025, 1, d), r, 1.0) for t, d, r in returns],
                                   "ticker string, date date, daily_return_pct double, volatility_21 double")
    found = [(r.ticker, r.date.day) for r in reports.top_moves(prices, k=2).collect()]
    assert found == [("A", 2), ("A", 3), ("A", 6), ("B", 1)]


def test_rsi_zones_are_counted_by_country(spark, metadata):
    """Country X has 3 Neutral days and one each in two other zones; a ticker without a zone or country counts nowhere."""
    zones = [("A", "Neutral-Low"), ("A", "Neutral-Low"), ("A", "Oversold"), ("A", "Neutral-High"), ("A", "Neutral-Low"), ("B", "Oversold"),
             ("B", None)]
    prices = spark.createDataFrame(zones, "ticker string, rsi_zone string")
    assert [tuple(r) for r in reports.country_rsi_zones(prices, metadata).collect()] == [
        ("X", "Neutral-Low", 3), ("X", "Neutral-High", 1), ("X", "Oversold", 1), ("Y", "Oversold", 1)]


def test_histogram_refuses_bins_finer_than_returns(spark):
    with pytest.raises(ValueError):
        dashboard.return_histogram(spark.range(0), 0.00015)


def test_rows_that_land_late_in_a_merged_run_are_merged_too(spark, small_source, scratch):
    feed = load_source(spark, small_source, "price_feed")
    early = feed.where(F.xxhash64("ticker") % 2 == 0)
    table = tempfile.mkdtemp(prefix="late-", dir=scratch) + "/bars"
    first = upsert.upsert_feed_runs(spark, early, table).count()
    merged = upsert.upsert_feed_runs(spark, feed, table)
    expected = upsert.full_rebuild(feed)
    assert first < merged.count() == expected.count()
    assert merged.select("ticker", "date", "close").exceptAll(expected.select("ticker", "date", "close")).isEmpty()
    batches = spark.read.parquet(f"{table}/current").select("version").distinct().count()
    upsert.upsert_feed_runs(spark, feed, table)  # nothing new: nothing is written
    assert spark.read.parquet(f"{table}/current").select("version").distinct().count() == batches
    # batches are numbered from the table itself, so a machine's clock plays no part
    assert spark.read.parquet(f"{table}/current").agg(F.max("version")).first()[0] == batches


def test_refresh_history_serves_later_jobs(spark, small_source, scratch):
    feed, listed = load_source(spark, small_source, "price_feed"), load_source(spark, small_source, "instruments")
    root = tempfile.mkdtemp(prefix="history-", dir=scratch)
    when = T(2025, 11, 13, 7)
    first = refresh.run_daily_refresh(spark, feed, listed, root, 8, when)
    again = refresh.run_daily_refresh(spark, feed, listed, root, 8, when)
    assert wh.current_location(spark, root) == again.location != first.location
    audit = wh.read_audit(spark, root)
    assert feed_history.catch_up_runs(feed, audit).isEmpty()


def test_refresh_lag_takes_the_load_that_ends_first(spark):
    runs = [T(2025, 3, d, 6) for d in (3, 4, 5)]
    feed = spark.createDataFrame([(r,) for r in runs + runs[:1]], "extracted_at timestamp_ntz")
    loads = [(1, runs[0], T(2025, 3, 3, 7), 30.0, "FAILED"), (2, runs[0], T(2025, 3, 3, 8), 90.0, "SUCCESS"),
             (3, runs[1], T(2025, 3, 4, 7), float("nan"), "SUCCESS"), (4, runs[1], T(2025, 3, 3, 8), 3600.0, "SUCCESS")]
    audit = spark.createDataFrame(
        loads, "run_id long, source_through timestamp_ntz, run_timestamp timestamp_ntz, duration_secs double, status string")
    found = sorted(map(tuple, feed_history.refresh_lag(feed, audit).collect()))
    assert found == [(runs[0], 2, T(2025, 3, 3, 8), 121.5), (runs[1], 4, T(2025, 3, 3, 8), -1260.0), (runs[2], None, None, None)]


def test_features_survive_their_csv_export(spark, scratch):
    listed = universe(spark, [("A", "A Corp", "NXE", "N", "S")])
    features = compute_features(bars_frame(spark, "A", [100.0 + i % 7 for i in range(60)]), listed, T(2025, 4, 1))
    path = tempfile.mkdtemp(prefix="features-", dir=scratch) + "/features"
    write_features_csv(features, path)
    assert read_features_csv(spark, path).collect() == features.select(*schemas.names(schemas.FEATURES)).orderBy("date").collect()


def test_provider_failures_keep_their_name_and_whole_message(spark, scratch):
    def quotes(ticker, name, start, end):  # a made-up quote service
        if ticker == "KEY":
            raise KeyError("x" * 900)
        frame = pd.DataFrame({"Date": [pd.Timestamp("2025-01-06", tz="UTC")], "Open": 1.0, "High": 1.0, "Low": 1.0,
                              "Close": 1.0, "Volume": 5.0})
        return frame.drop(columns="Close") if ticker == "NOCLOSE" else frame

    listed = universe(spark, [(t, t, "NXE", "N", "S") for t in ("OK", "KEY", "NOCLOSE")])
    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    for _ in range(2):  # a second try of the same run lands nothing twice
        provider.ingest_history(listed, quotes, "2025-01-06", "2025-01-07", T(2025, 1, 7, 6), f"{root}/feed", f"{root}/errors", 2)
    assert [(r.ticker, r.Close, r.Dividends) for r in spark.read.parquet(f"{root}/feed").collect()] == [("OK", 1.0, 0.0)]
    errors = {r.ticker: r for r in provider.failures_table(spark, f"{root}/errors").collect()}
    assert {t: r.error_kind for t, r in errors.items()} == {"KEY": "KeyError", "NOCLOSE": "MissingPrices"}
    assert len(errors["KEY"].message) > 900 and len(errors) == 2


def bar(ticker, day, close, fetched, dividends=0.0, splits=0.0):
    return (ticker, f"{ticker} Corp", D(2025, 1, day), close, close, close, close, 10, dividends, splits, T(2025, 1, fetched, 6))


def test_exported_features_read_back_unchanged(spark, small_source):
    features = jobs.Pipeline(spark, small_source).features().select(*schemas.names(schemas.FEATURES))
    assert sorted(map(repr, jobs.export_features(spark, small_source).collect())) == sorted(map(repr, features.collect()))
