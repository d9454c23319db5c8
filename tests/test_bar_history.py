"""Versions of a bar over extraction runs."""

import datetime as dt

from marketframe import jobs, testing
from marketframe.operators.bar_history import BAR_HISTORY_SQL, bar_history, bars_as_of
from marketframe.operators.bars import newest_bars
from marketframe.sources.tables import load_source
from tests.helpers import feed_rows

RUNS = [dt.datetime(2025, 3, day, 6) for day in (3, 4, 5, 6, 7)]
DAY = "2025-02-28 00:00:00-05:00"


def bar(close, run, volume=10.0, day=DAY):
    return ("AAA", "A plc", day, 1.0, 1.0, 1.0, close, volume, run)


def test_versions_follow_the_runs(spark):
    feed = feed_rows(spark, [
        bar(5.0, RUNS[0]), bar(5.0, RUNS[0]),  # an exact repeat
        bar(5.0, RUNS[1]),                     # unchanged: the same version
        bar(None, RUNS[2]), bar(float("nan"), RUNS[3]),  # both read as no close
        bar(5.0, RUNS[4]), bar(6.0, RUNS[4], volume=5.0),  # returns; the larger volume wins its run
        bar(7.0, RUNS[1], day="2025-03-03 00:00:00-05:00"),
    ])
    got = [(r.date.day, r.close, r.valid_from, r.valid_to)
           for r in bar_history(feed).orderBy("date", "valid_from").collect()]
    assert got == [(28, 5.0, RUNS[0], RUNS[2]), (28, None, RUNS[2], RUNS[4]), (28, 5.0, RUNS[4], None),
                   (3, 7.0, RUNS[1], None)]
    assert bar_history(feed.limit(0)).count() == 0


def test_history_reproduces_the_bars_after_any_run(spark, small_source):
    feed = load_source(spark, small_source, "price_feed")
    history = jobs.bar_history(spark, small_source)
    runs = [r[0] for r in feed.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    for run in (runs[0], runs[len(runs) // 2], runs[-1]):
        known = newest_bars(feed.where(feed.extracted_at <= run)).drop("extracted_at")
        assert testing.compare(testing.spark_rows(bars_as_of(history, run)), testing.spark_rows(known)) == []


def test_history_matches_oracle_sql(spark, small_source):
    got = testing.spark_rows(jobs.bar_history(spark, small_source))
    want = testing.rows_of(testing.duckdb_query(small_source, BAR_HISTORY_SQL))
    assert testing.compare(got, want) == []
