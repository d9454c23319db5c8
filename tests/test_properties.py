"""Order, partitioning and ticker independence of the indicator pass."""

from pyspark.sql import functions as F

from marketframe import jobs
from marketframe.operators.bars import extract_raw_bars
from marketframe.operators.indicators import compute_features
from marketframe.sources.tables import load_source
from tests.helpers import RUN


def _rows(df):
    return sorted(df.collect())


def test_input_order_and_partitioning_do_not_matter(spark, small_source):
    feed = load_source(spark, small_source, "price_feed")
    uni = load_source(spark, small_source, "instruments")
    as_of = jobs.feed_defaults(feed).as_of
    base = compute_features(extract_raw_bars(feed, as_of), uni, RUN)
    shuffled = feed.repartition(7).orderBy(F.rand(seed=3))
    doubled = feed.unionByName(feed)  # exact repeats of every landed row
    for variant in (shuffled, doubled):
        assert _rows(compute_features(extract_raw_bars(variant, as_of), uni, RUN)) == _rows(base)


def test_tickers_do_not_affect_each_other(spark, small_source):
    feed = load_source(spark, small_source, "price_feed")
    uni = load_source(spark, small_source, "instruments")
    as_of = jobs.feed_defaults(feed).as_of
    everyone = compute_features(extract_raw_bars(feed, as_of), uni, RUN)
    one = feed.select("ticker").first()[0]
    alone = compute_features(extract_raw_bars(feed.where(F.col("ticker") == one), as_of), uni, RUN)
    assert _rows(alone) == _rows(everyone.where(F.col("ticker") == one))


def test_later_bars_leave_earlier_features_unchanged(spark, small_source):
    feed = load_source(spark, small_source, "price_feed")
    uni = load_source(spark, small_source, "instruments")
    as_of = jobs.feed_defaults(feed).as_of
    bars = extract_raw_bars(feed, as_of)
    cut = "2025-06-30"
    early = compute_features(bars.where(F.col("date") <= cut), uni, RUN)
    full = compute_features(bars, uni, RUN).where(F.col("date") <= cut)
    assert _rows(early) == _rows(full)
