"""Published dashboard datasets round-trip exactly."""

import datetime as dt
import tempfile

from marketframe import jobs
from marketframe.plans import dashboard, refresh
from marketframe.plans import warehouse as wh
from marketframe.sources.tables import load_source


def test_every_dataset_is_published_whole(spark, scratch, small_source):
    root = tempfile.mkdtemp(prefix="pub-", dir=scratch)
    feed = load_source(spark, small_source, "price_feed")
    uni = load_source(spark, small_source, "instruments")
    assert refresh.run_daily_refresh(spark, feed, uni, root, 1,
                                     dt.datetime(2025, 11, 13, 7)).status == "SUCCESS"
    prices, metadata = wh.current_tables(spark, root)
    summary = {r.dataset: r for r in dashboard.publish_dashboard_datasets(
        prices, metadata, f"{root}/dashboard").collect()}
    expected = dashboard.dashboard_datasets(prices, metadata)
    assert set(summary) == set(expected)
    for name, df in expected.items():
        stored = spark.read.parquet(summary[name].path)
        assert summary[name].rows == stored.count()
        assert sorted(stored.collect()) == sorted(df.collect()), name


def test_datasets_of_latest_rows_read_these_alone(spark, scratch, small_source):
    prices, metadata = jobs.Pipeline(spark, small_source).tables()
    root = tempfile.mkdtemp(prefix="latest-", dir=scratch)
    prices.write.parquet(f"{root}/prices")
    prices = spark.read.parquet(f"{root}/prices")
    dashboard.publish_dashboard_datasets(prices, metadata, f"{root}/out")
    latest = spark.read.parquet(f"{root}/out/latest_rows")
    assert latest.count() == prices.select("ticker").distinct().count()
    short = dashboard.dashboard_datasets(prices, metadata, latest)
    assert all("/latest_rows/" in file for file in short["portfolio_kpis"].inputFiles())
    for name, df in dashboard.dashboard_datasets(prices, metadata).items():
        assert sorted(df.collect()) == sorted(short[name].collect()), name
