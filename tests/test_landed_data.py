"""Jobs see data that lands within a session, and replace what they stored before."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketframe import jobs, schemas
from marketframe.plans import upsert
from marketframe.plans import warehouse as wh
from marketframe.session import job_root
from marketframe.sources import versions

ROW = "ticker string, company_name string, Date string, Open double, High double, Low double, Close double, " \
      "Volume double, Dividends double, Stock_Splits double, extracted_at timestamp_ntz"


def landed(ticker, day, run_day, name="A plc"):
    """A made-up bar of January 2025."""
    return (ticker, name, f"2025-01-{day:02d} 00:00:00+00:00", 1.0, 2.0, 1.0, 1.0 + day, 5.0, 0.0, 0.0,
            dt.datetime(2025, 1, run_day, 6))


@pytest.fixture()
def source(spark, scratch):
    """A folder whose feed is a folder of files, with a universe and no refresh so far."""
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    spark.createDataFrame([landed("AAA", d, 9) for d in range(6, 9)], ROW).write.parquet(f"{folder}/price_feed.parquet/run=1")
    spark.createDataFrame([("AAA", "A plc", "NXE", "N", "S"), ("BBB", "B plc", "NXE", "N", None)],
                          schemas.INSTRUMENTS).write.parquet(f"{folder}/instruments.parquet")
    spark.createDataFrame([], schemas.LOAD_AUDIT).write.parquet(f"{folder}/load_audit.parquet")
    return folder


def land(spark, source, rows):
    spark.createDataFrame(rows, ROW).write.mode("append").parquet(f"{source}/price_feed.parquet/run=1")


def test_rows_landed_in_a_subfolder_count_at_once(spark, source):
    assert jobs.dataset_summary(spark, source).first().rows == 3
    land(spark, source, [landed("AAA", d, 15) for d in range(9, 15)])
    assert jobs.dataset_summary(spark, source).first().rows == 9
    assert jobs.extract_raw_bars(spark, source).count() == 9


def test_an_audit_row_tells_everything_about_its_attempt(spark, source):
    land(spark, source, [landed("AAA", 9, 10)])
    good = jobs.run_daily_refresh(spark, source)
    assert good.columns == ["run_id", "phase", "run_timestamp", "rows_loaded", "tickers", "ticker_count", "status", "notes",
                            "duration_secs", "failed_phase", "failed_tickers", "source_through"]
    row = good.first()
    run = dt.datetime(2025, 1, 10, 6)
    assert (row.run_id, row.phase, row.run_timestamp, row.rows_loaded) == (1, "load", run, 3)
    assert (row.tickers, row.ticker_count, row.status, row.failed_phase) == (["AAA"], 1, "SUCCESS", None)
    assert (row.failed_tickers, row.source_through) == (["BBB"], run) and row.duration_secs > 0 and row.notes


def test_an_unreadable_universe_is_an_audited_failure(spark, source):
    elsewhere = tempfile.mkdtemp(prefix="no-universe-", dir=source)
    for name in ("price_feed", "load_audit"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{elsewhere}/{name}.parquet")
    row = jobs.run_daily_refresh(spark, elsewhere).first()
    assert (row.status, row.failed_phase, row.rows_loaded) == ("FAILED", "extract", 0)
    assert (row.tickers, row.ticker_count, row.failed_tickers, row.source_through) == ([], 0, [], None)
    assert "instruments" in row.notes
    root = job_root(spark, elsewhere, "run_daily_refresh")
    assert wh.read_audit(spark, root).count() == 1
    assert jobs.run_daily_refresh(spark, elsewhere).first().run_id == 2


def test_a_second_export_replaces_the_first(spark, source):
    odd = "A,\r\n\"plc\"\r"
    land(spark, source, [landed("CCC", d, 9, odd) for d in (6, 7, 8)])
    first = jobs.export_features(spark, source)
    assert sorted((r.ticker, r.company_name, r.date.day) for r in first.collect()) == [
        ("AAA", "A plc", 7), ("AAA", "A plc", 8), ("CCC", odd, 7), ("CCC", odd, 8)]
    land(spark, source, [landed("CCC", 9, 10, odd)])
    assert jobs.export_features(spark, source).count() == 5
    root = job_root(spark, source, "export_features")
    assert list(versions.current(spark, root)) == ["features"]
    old = versions.superseded_files(spark, root)
    assert set(old.select(F.regexp_extract("path", "[^/.]*$", 0)).distinct().toPandas().iloc[:, 0]) == {"csv"}


def test_a_sorted_export_derives_its_windows_once(spark, source):
    p = jobs.Pipeline(spark, source)
    for df in (p.bars(by_range=True), p.features(by_range=True)):
        plan = df.orderBy("ticker", "date")._jdf.queryExecution().executedPlan().toString()
        # the only range shuffle, which samples its input, lies below the windows
        assert plan.count("rangepartitioning") == 1
        assert plan.index("Window") < plan.index("rangepartitioning")


def test_upserts_read_only_new_files_and_merge_late_rows(spark, source, monkeypatch):
    read = []
    whole = upsert.read_price_feed
    monkeypatch.setattr(upsert, "read_price_feed", lambda spark, path, files: read.append(len(files)) or whole(spark, path, files))
    files = len(spark.read.parquet(f"{source}/price_feed.parquet").inputFiles())
    assert jobs.upsert_feed_runs(spark, source).count() == 3
    spark.createDataFrame([landed("BBB", 6, 9), landed("AAA", 7, 20), landed("AAA", 20, 21)], ROW).coalesce(1).write.mode(
        "append").parquet(f"{source}/price_feed.parquet/run=1")  # a late row of the old run, a revised bar and a new one
    rows = {(r.ticker, r.date.day): r.extracted_at.day for r in jobs.upsert_feed_runs(spark, source).collect()}
    assert rows == {("AAA", 6): 9, ("AAA", 7): 20, ("AAA", 8): 9, ("AAA", 20): 21, ("BBB", 6): 9}
    assert jobs.upsert_feed_runs(spark, source).count() == 5
    assert read == [files, 1]
