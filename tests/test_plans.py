"""Plan shape: the indicator pass shuffles once and stays on the JVM."""

import datetime as dt

from marketframe import jobs
from marketframe.operators import bars, quality
from marketframe.operators.bars import newest_bars
from marketframe.operators.indicators import add_indicators
from marketframe.sources.tables import load_source
from tests.helpers import RUN, feed_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_share_one_exchange_and_use_no_python(spark, small_source):
    feed = load_source(spark, small_source, "price_feed")
    bars = newest_bars(feed)
    plan = _plan(add_indicators(bars))
    # one exchange for the (ticker, date) reduction, one for the ticker windows
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_repeats_collapse_before_the_first_shuffle(spark, small_source):
    plan = _plan(jobs.Pipeline(spark, small_source).bars())
    below_first_exchange = plan.split("Exchange hashpartitioning")[-1]
    assert "HashAggregate" in below_first_exchange  # the map-side (partial) step
    assert "SortAggregate" not in plan


def test_coverage_reads_two_columns(spark, small_source):
    defaults = jobs.Pipeline(spark, small_source).defaults
    assert defaults.as_of
    plan = jobs.ticker_coverage(spark, small_source)._jdf.queryExecution().sparkPlan()
    scans = plan.collectLeaves()
    assert [scans.apply(i).output().mkString(",").count("#") for i in range(scans.size())] == [2]
    assert "Window" not in plan.toString()


def test_universe_lookup_is_broadcast(spark, small_source):
    df = jobs.Pipeline(spark, small_source).features()
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastExchange" in _plan(df)


def test_lookback_reaches_the_parquet_scan(spark, small_source):
    plan = _plan(jobs.Pipeline(spark, small_source).bars())
    assert "GreaterThanOrEqual(Date," in plan and "LessThan(Date," in plan


def test_no_window_goes_over_the_long_means_again_for_every_row(spark, small_source):
    plan = _plan(add_indicators(newest_bars(load_source(spark, small_source, "price_feed"))))
    # a sliding frame of n rows costs n steps a row; running sums cost one
    assert "RowFrame, -20," in plan and "RowFrame, -49," not in plan


def test_days_are_read_without_a_date_pattern(spark, small_source):
    assert "gettimestamp" not in _plan(jobs.Pipeline(spark, small_source).bars()).lower()


def test_an_export_shuffles_the_landed_rows_once_unless_a_ticker_is_busy(spark, monkeypatch):
    later = RUN + dt.timedelta(days=1)
    # made-up rows: A comes twice and is corrected by a later run, B has a negative zero
    a = ("A", "A plc", "2025-01-06 00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, 5.0, RUN)
    feed = feed_rows(spark, [a, a, (*a[:6], 2.0, 5.0, later), ("B", "B plc", a[2], -0.0, 1.0, 1.0, 1.0, None, RUN)])
    once = newest_bars(feed, by_range=True)
    assert _plan(once).count("Exchange ") == 1
    monkeypatch.setattr(bars, "BUSY_TICKER_ROWS", 2)
    spread = newest_bars(feed, by_range=True)
    assert "HashAggregate" in _plan(spread).split("Exchange hashpartitioning")[-1]
    rows = [sorted(map(str, df.collect())) for df in (once, spread, newest_bars(feed))]
    assert rows[0] == rows[1] == rows[2] and "close=2.0" in rows[0][0] and "open=0.0" in rows[0][1]


def test_repeated_keys_are_counted_without_a_group_for_each_day(spark):
    days = [dt.date(1969, 12, 31), dt.date(1970, 1, 1), *[dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(128)]]
    keys = [("A", d) for d in days] + [("B", d) for d in days[:5]] + [("B", None), (None, days[0])]
    rows = spark.createDataFrame(keys + [("A", days[0]), ("A", days[9]), ("A", days[9]), ("B", None)], "ticker string, date date")
    counted = quality.by_days(rows)
    assert sum(r["_surplus"] for r in counted.collect()) == 4
    assert counted.count() == 10  # 137 different keys
