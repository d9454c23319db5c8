"""Country indexes, sector peers, volatility regimes and the trace of landed rows on made-up data, against plain versions."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from marketframe import jobs
from marketframe.operators import feed_history
from marketframe.sources.tables import load_source
from tests.helpers import feed_rows, universe, weekdays

DAYS = weekdays(80)
RETURNS = "ticker string, date date, ret double"


def listed(spark, tickers):
    return universe(spark, [(t, t, "NXE", country, sector) for t, country, sector in tickers])


def test_every_landed_row_is_accounted_for(spark):
    def row(ticker, day, close, run, volume=5.0):
        return (ticker, "A plc", f"2025-01-{day:02d} 00:00:00+00:00", close, close, close, close, volume, dt.datetime(2025, 1, run, 6))
    rows = [row("A", 6, 1.0, 10), row("A", 7, 2.0, 10), row("A", 7, 2.0, 10), row("A", 7, 2.5, 10, 9.0), row("A", 7, 3.0, 11),
            row("A", 8, None, 11), row("A", 9, 2.0, 11), row("A", 10, 2.0, 11), row("B", 1, 1.0, 10), row("B", 9, 1.0, 11)]
    found = feed_history.trace_feed_rows(feed_rows(spark, rows), dt.date(2025, 1, 11), days=8)
    runs = {10: {"first_bar": (1, 1), "repeated": (2, 1), "superseded": (1, 1), "outside_lookback": (1, 1)},
            11: {"kept": (2, 1), "no_return": (2, 1), "first_bar": (1, 1)}}
    assert {(r.extracted_at.day, r.outcome): (r.rows, r.tickers) for r in found.collect()} == {
        (run, outcome): n for run, outcomes in runs.items() for outcome, n in outcomes.items()}


def test_traced_rows_add_up(spark, small_source):
    totals = {r[0]: r[1] for r in jobs.trace_feed_rows(spark, small_source).groupBy("outcome").sum("rows").collect()}
    assert sum(totals.values()) == load_source(spark, small_source, "price_feed").count()
    assert totals["kept"] == jobs.Pipeline(spark, small_source).features().count()
