"""Hand-computed series: each case states its expected values directly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe import jobs
from marketframe.operators import quality
from marketframe.operators.bars import newest_bars, trading_day
from marketframe.operators.indicators import add_indicators, compute_features
from marketframe.operators.joins import with_attributes
from marketframe.plans import reports
from marketframe.plans import warehouse as wh
from tests.helpers import RUN, bars_frame, feed_rows, universe


def _features(spark, bars, uni=None):
    uni = uni if uni is not None else universe(spark, [])
    return compute_features(bars, uni, RUN).orderBy("date").collect()


def _first(rows, col):
    return next(r[col] for r in rows if r[col] is not None)


def test_rising_series(spark):
    rows = _features(spark, bars_frame(spark, "UP", [100.0 + i for i in range(60)]))
    assert len(rows) == 59
    assert (_first(rows, "ma_7"), _first(rows, "ma_21"), _first(rows, "ma_50")) == \
        (103.0, 110.0, 124.5)
    assert all(r.rsi_14 is None and r.rsi_zone is None for r in rows)
    signals = [r.signal for r in rows]
    assert signals == ["Insufficient Data"] * 19 + ["Buy"] * 40
    assert rows[-1].cumulative_return_pct == 59.0


def test_falling_series(spark):
    rows = _features(spark, bars_frame(spark, "DN", [200.0 - i for i in range(60)]))
    rsi = [r.rsi_14 for r in rows]  # rows start at bar 2
    assert rsi[:13] == [None] * 13 and set(rsi[13:]) == {0.0}
    assert all(r.rsi_zone is None for r in rows)
    assert sum(r.signal == "Sell" for r in rows) == 40
    assert rows[-1].cumulative_return_pct == -29.5


def test_flat_series(spark):
    rows = _features(spark, bars_frame(spark, "FL", [100.0] * 60))
    by_bar = {i + 2: r for i, r in enumerate(rows)}
    assert by_bar[21].volatility_21 is None and by_bar[22].volatility_21 == 0.0
    assert all(r.rsi_14 is None for r in rows)
    assert by_bar[20].signal == "Insufficient Data" and by_bar[21].signal == "Hold"
    assert by_bar[49].above_ma50 is None and by_bar[50].above_ma50 == 0


def test_zigzag_series(spark):
    rows = _features(spark, bars_frame(spark, "ZZ", [100.0 + (i % 2) for i in range(40)]))
    by_bar = {i + 2: r for i, r in enumerate(rows)}
    assert by_bar[14].rsi_14 is None
    assert {by_bar[b].rsi_14 for b in range(15, 41)} == {50.0}
    assert by_bar[15].rsi_zone == "Neutral-Low"


@pytest.mark.parametrize("moves,expected,zone", [
    ([3, -1, -1, -1, -1, -1, -1, -1, 0, 0, 0, 0, 0, 0], 30.0, "Oversold"),
    ([7, -1, -1, -1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0], 70.0, "Neutral-High"),
])
def test_rsi_zone_edges(spark, moves, expected, zone):
    closes = [100.0]
    for m in moves:
        closes.append(closes[-1] + m)
    last = _features(spark, bars_frame(spark, "ZE", closes))[-1]
    assert (last.rsi_14, last.rsi_zone) == (expected, zone)


def test_zero_volume(spark):
    bars = bars_frame(spark, "ZV", [10.0, 11.0, 12.0, 13.0], volumes=[100, 0, 0, 50])
    rows = add_indicators(bars).orderBy("date").collect()
    assert [r.volume_change_pct for r in rows] == [None, -100.0, None, None]


def test_zero_close(spark):
    bars = bars_frame(spark, "ZC", [10.0, 0.0, 5.0, 6.0])
    rows = add_indicators(bars).orderBy("date").collect()
    assert [r.daily_return_pct for r in rows] == [None, -100.0, None, 20.0]
    assert quality.invalid_closes(bars).collect()[0].invalid_rows == 1


def test_null_close(spark):
    rows = _features(spark, bars_frame(spark, "NC", [10.0, None, 12.0, 15.0]))
    assert [(r.close, r.daily_return_pct) for r in rows] == [(15.0, 25.0)]


def test_tied_moves_keep_all_ranks(spark):
    prices = compute_features(bars_frame(spark, "TM", [100.0, 110.0, 99.0, 108.9, 98.01]),
                              universe(spark, []), RUN)
    rows = reports.top_moves(prices, 3).collect()
    assert len(rows) == 4 and {abs(r.daily_return_pct) for r in rows} == {10.0}


def test_thin_series_flags_only_short_tickers(spark):
    bars = bars_frame(spark, "T50", [100.0 + i for i in range(50)]).unionByName(
        bars_frame(spark, "T51", [100.0 + i for i in range(51)]))
    feats = compute_features(bars, universe(spark, []), RUN)
    assert [(r.ticker, r.rows) for r in quality.thin_series(feats).collect()] == [("T50", 49)]
    assert feats.count() == 49 + 50


def test_null_threshold(spark):
    closes5 = [None if i < 5 else 1.0 for i in range(100)]
    closes6 = [None if i < 6 else 1.0 for i in range(100)]
    five = quality.null_profile(bars_frame(spark, "A", closes5), columns=["close"]).first()
    six = quality.null_profile(bars_frame(spark, "B", closes6), columns=["close"]).first()
    assert (five.null_pct, five.warning) == (5.0, False)
    assert (six.null_pct, six.warning) == (6.0, True)


def test_empty_null_profile(spark):
    empty = bars_frame(spark, "E", [1.0]).where("false")
    row = quality.null_profile(empty, columns=["close"]).first()
    assert row.null_pct is None and row.warning is False


def test_unknown_ticker_gets_null_then_unknown(spark):
    bars = bars_frame(spark, "ZZZ", [1.0, 2.0, 3.0])
    uni = universe(spark, [("AAA", "A", "NXE", "Norland", "Banking")])
    rows = _features(spark, bars, uni)
    assert all(r.country is None and r.exchange is None for r in rows)
    summary = with_attributes(spark.createDataFrame([("ZZZ",)], "ticker string"), uni).first()
    assert (summary.exchange, summary.country, summary.sector) == ("Unknown",) * 3


def test_stale_ticker_keeps_its_own_last_row(spark):
    uni = universe(spark, [("OLD", "Old", "NXE", "N", "S"), ("NEW", "New", "NXE", "N", "S")])
    bars = bars_frame(spark, "NEW", [10.0 + i for i in range(30)]).unionByName(
        bars_frame(spark, "OLD", [10.0 + i for i in range(25)]))
    prices = wh.conform_prices(compute_features(bars, uni, RUN), RUN)
    meta = wh.build_stock_metadata(prices, uni, RUN)
    snap = {r.ticker: r for r in reports.portfolio_snapshot(prices, meta).collect()}
    assert snap["OLD"].close == 34.0 and snap["NEW"].close == 39.0
    stale = quality.stale_tickers(bars).collect()
    assert [(r.ticker, r.days_behind) for r in stale] == [("OLD", 7)]


def test_signal_streak_and_change_points(spark):
    signals = ["Hold", "Hold", "Buy", "Buy", "Sell", "Sell", "Sell"]
    days = [dt.date(2025, 1, d) for d in range(1, 8)]
    prices = spark.createDataFrame([("S", d, s) for d, s in zip(days, signals)],
                                   "ticker string, date date, signal string")
    points = [(r.date.day, r.days_in_current_signal)
              for r in reports.signal_change_points(prices).collect()]
    assert points == [(7, 1), (5, 2), (3, 3)]
    streak = reports.current_signal_streak(prices).first()
    assert (streak.signal, streak.since_date.day, streak.days_in_current_signal) == ("Sell", 5, 3)


def test_single_row_streak(spark):
    prices = spark.createDataFrame([("S", dt.date(2025, 1, 1), "Buy")],
                                   "ticker string, date date, signal string")
    assert reports.current_signal_streak(prices).first().days_in_current_signal == 1


def test_local_midnight_keeps_exchange_day(spark):
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        day = spark.range(1).select(trading_day(F.lit("2025-06-09 00:00:00+05:30"))).first()[0]
        assert day == dt.date(2025, 6, 9)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_newest_fetch_wins_and_largest_volume_breaks_ties(spark):
    # made-up provider rows: the same bar in two runs, and a run with two versions
    r1, r2 = dt.datetime(2025, 1, 8, 6), dt.datetime(2025, 1, 9, 6)
    feed = feed_rows(spark, [
        ("AB", "AB Co", "2025-01-07 00:00:00-05:00", 1.0, 1.0, 1.0, 1.00004, 10.0, r1),
        ("AB", "AB Co", "2025-01-07 00:00:00-05:00", 1.0, 1.0, 1.0, 1.00006, 5.0, r2),
        ("AB", "AB Co", "2025-01-07 00:00:00-05:00", 1.0, 1.0, 1.0, 1.00016, 7.9, r2),
        ("AB", "AB Co", "2025-01-07 00:00:00-05:00", 1.0, 1.0, 1.0, float("nan"), None, r2),
    ])
    bar = newest_bars(feed).first()
    assert (bar.close, bar.volume, bar.extracted_at) == (1.0002, 7, r2)


def test_bar_warnings_agree_with_the_separate_checks(spark, small_source):
    bars = jobs.Pipeline(spark, small_source).bars()
    dup = bars.unionByName(bars.limit(3))
    got = quality.bar_warnings(dup)
    assert got["invalid_closes"] == sum(r.invalid_rows for r in quality.invalid_closes(dup).collect())
    assert got["null_columns"] == quality.null_profile(dup).where("warning").count()
    assert got["duplicate_keys"] == 3


def test_means_of_prices_whose_total_exceeds_a_long(spark):
    closes = [2e13 + i for i in range(60)]
    row = add_indicators(bars_frame(spark, "BIG", closes)).orderBy("date").collect()[-1]
    assert (row.ma_7, row.ma_21, row.ma_50) == pytest.approx((2e13 + 56, 2e13 + 49, 2e13 + 34.5), abs=0.01, rel=0)


def test_only_whole_iso_days_are_trading_days(spark):
    # made-up texts that a cast alone would take for a day
    texts = ["2025-1-07", "2025-01-7", "2025-01-1T", "2025-01-1 ", "12025-1-01", "2025-02-29", "2025-01", "", None]
    good = ["2025-01-07 00:00:00+05:30", "2024-02-29"]
    rows = spark.createDataFrame([(t,) for t in texts + good], "t string").select("t", trading_day("t")).collect()
    assert {t: day for t, day in rows if day is not None} == {good[0]: dt.date(2025, 1, 7), good[1]: dt.date(2024, 2, 29)}
