"""Hand-made feed histories: late, revised and split-affected bars."""

import datetime as dt

from marketframe.operators import feed_history, quality
from marketframe.operators.bars import newest_bars
from marketframe import schemas

R = [dt.datetime(2025, 1, d, 6, 0, 0) for d in (7, 8, 9, 10, 13)]  # runs, Tue..Mon


def _feed(spark, rows):
    """(ticker, day, close, volume, splits, run): made-up provider rows."""
    full = [(t, f"{t} plc", f"2025-01-{d:02d} 00:00:00-05:00", c, c, c, c, v, 0.0, s, run)
            for (t, d, c, v, s, run) in rows]
    return spark.createDataFrame(full, schemas.FEED)


def test_late_arrival_counts_runs_missed(spark):
    feed = _feed(spark, [
        ("AA", 6, 10.0, 100.0, 0.0, R[0]),   # on time: first run after Jan 6 is Jan 7
        ("AA", 7, 10.0, 100.0, 0.0, R[2]),   # expected Jan 8, first seen Jan 9: one run late
        ("AA", 8, 10.0, 100.0, 0.0, R[4]),   # expected Jan 9, seen Jan 13: runs 9 and 10 missed
        ("AA", 13, 10.0, 100.0, 0.0, R[4]),  # no run after Jan 13: never expected
    ] + [("ZZ", 3, 1.0, 1.0, 0.0, run) for run in R])  # every run lands something
    got = {(r.date.day, r.runs_late) for r in feed_history.late_arrivals(feed).collect()}
    assert got == {(7, 1), (8, 2)}


def test_price_revision_between_first_and_newest_fetch(spark):
    feed = _feed(spark, [
        ("AA", 6, 10.0, 100.0, 0.0, R[0]),
        ("AA", 6, 10.0, 150.0, 0.0, R[1]),   # volume raised later
        ("AA", 6, 9.5, 150.0, 0.0, R[2]),    # re-adjusted close
        ("BB", 6, 20.0, 10.0, 0.0, R[0]),
        ("BB", 6, 20.0, 10.0, 0.0, R[1]),    # fetched twice, unchanged
    ])
    rows = feed_history.price_revisions(feed).collect()
    assert [(r.ticker, r.first_close, r.last_close, r.first_volume, r.last_volume, r.fetches)
            for r in rows] == [("AA", 10.0, 9.5, 100, 150, 3)]


def test_split_basis_breaks_find_bars_never_readjusted(spark):
    feed = _feed(spark, [
        ("AA", 6, 100.0, 1.0, 0.0, R[0]),
        ("AA", 7, 101.0, 1.0, 0.0, R[1]),
        ("AA", 8, 51.0, 1.0, 2.0, R[2]),     # 2-for-1 split on Jan 8, first seen Jan 9
        ("AA", 7, 50.5, 1.0, 0.0, R[2]),     # Jan 7 re-fetched after the split: adjusted
        ("AA", 9, 51.5, 1.0, 0.0, R[3]),
    ])
    bars = newest_bars(feed)
    rows = quality.split_basis_breaks(feed, bars).collect()
    assert [(r.split_date.day, r.split_ratio, r.stale_bars, r.first_stale_date.day)
            for r in rows] == [(8, 2.0, 1, 6)]
