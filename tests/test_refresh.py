"""The daily refresh: success, refusal, failure auditing and re-runs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketframe import jobs
from marketframe.plans import refresh
from marketframe.plans import warehouse as wh
from marketframe.sources.tables import load_source

RUN_TS = dt.datetime(2025, 11, 13, 7, 0, 0)


@pytest.fixture()
def inputs(spark, small_source):
    return (load_source(spark, small_source, "price_feed"),
            load_source(spark, small_source, "instruments"))


def test_refresh_success_then_refused_load_keeps_tables(spark, scratch, inputs):
    feed, uni = inputs
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    ok = refresh.run_daily_refresh(spark, feed, uni, root, 1, RUN_TS)
    assert ok.status == "SUCCESS"
    audit = ok.audit.first()
    prices, meta = wh.current_tables(spark, root)
    assert audit.rows_loaded == prices.count() and meta.count() == prices.select("ticker").distinct().count()
    assert audit.tickers == sorted(r[0] for r in prices.select("ticker").distinct().collect())
    assert audit.failed_phase is None

    # a ticker carrying two company names makes the load fail its constraint
    renamed = feed.withColumn("company_name", F.when(
        (F.col("ticker") == audit.tickers[0]) & (F.substring("Date", 9, 2) == "05"),
        F.concat(F.col("company_name"), F.lit(" Ltd"))).otherwise(F.col("company_name")))
    bad = refresh.run_daily_refresh(spark, renamed, uni, root, 2, RUN_TS + dt.timedelta(days=1))
    row = bad.audit.first()
    assert (row.status, row.failed_phase, row.rows_loaded) == ("FAILED", "load", 0)
    assert "duplicate_metadata_ticker" in row.notes
    assert wh.current_location(spark, root) == ok.location
    assert wh.read_audit(spark, root).count() == 2


def test_missing_column_fails_extract_and_is_audited(spark, scratch, inputs):
    feed, uni = inputs
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    res = refresh.run_daily_refresh(spark, feed.drop("Close"), uni, root, 7, RUN_TS)
    row = res.audit.first()
    assert (row.status, row.failed_phase) == ("FAILED", "extract")
    assert "Close" in row.notes
    assert wh.current_location(spark, root) is None


def test_rerun_with_same_run_id_supersedes_partial_output(spark, scratch, inputs):
    feed, uni = inputs
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    first = refresh.run_daily_refresh(spark, feed, uni, root, 5, RUN_TS)
    second = refresh.run_daily_refresh(spark, feed, uni, root, 5, RUN_TS + dt.timedelta(minutes=5))
    assert first.location != second.location
    assert wh.current_location(spark, root) == second.location
    a, _ = wh.read_run_tables(spark, first.location)
    b, _ = wh.read_run_tables(spark, second.location)
    assert sorted(a.drop("loaded_at", "transformed_at").collect()) == \
        sorted(b.drop("loaded_at", "transformed_at").collect())


def test_verify_load_job(spark, small_source):
    row = jobs.verify_load(spark, small_source).first()
    assert row.matches and row.rows_inserted == row.rows_verified


def test_landed_file_missing_a_column_is_an_audited_extract_failure(spark, scratch, small_source):
    source = tempfile.mkdtemp(prefix="src-", dir=scratch)
    spark.read.parquet(f"{small_source}/price_feed.parquet").drop("Close").write.parquet(
        f"{source}/price_feed.parquet")
    for name in ("instruments", "load_audit", "fetch_errors"):
        spark.read.parquet(f"{small_source}/{name}.parquet").write.parquet(
            f"{source}/{name}.parquet")
    row = jobs.run_daily_refresh(spark, source).first()
    assert (row.status, row.failed_phase, row.rows_loaded) == ("FAILED", "extract", 0)
    assert "Close" in row.notes
    check = jobs.input_check(spark, source).first()
    assert check.missing_columns == ["Close"] and check.fatal


def test_the_feed_is_summarised_once(spark, scratch, inputs):
    feed, uni = inputs
    exports = tempfile.mkdtemp(prefix="ex-", dir=scratch)
    _, summary = refresh.extract_stage(feed, uni, exports)
    assert all("/ingest_summary/" in file for file in summary.inputFiles())
    assert sorted(summary.collect()) == sorted(refresh.ingest_summary(feed, uni).collect())
