"""First published signals against features derived from what had landed at each run."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from marketframe.operators import published
from marketframe.operators.bar_history import bar_history
from marketframe.operators.bars import newest_bars
from marketframe.operators.indicators import compute_features
from marketframe.operators.published import published_signals
from tests.helpers import feed_rows, universe, weekdays


def test_signals_are_those_of_the_first_run_that_held_the_day(spark):
    """Made-up bars over six runs, with late, revised and withdrawn closes."""
    rng, days, rows = random.Random(4), weekdays(45), []
    for ticker in ("AAA", "BBB"):
        for i, day in enumerate(days):
            first = rng.choice([i // 9, i // 9, min(i // 9 + 1, 5)])
            for run in {first, rng.choice([first, 5])}:
                close = rng.choice([None, 0.0] + [round(rng.uniform(9, 11), 2)] * 20)
                rows.append((ticker, "A plc", f"{day} 00:00:00+00:00", close, close, close, close, 1.0, dt.datetime(2025, 4, 1 + run, 6)))
    feed, listed = feed_rows(spark, rows).cache(), universe(spark, [])
    want, now = {}, {}
    for run in sorted({r[-1] for r in rows}):
        bars = newest_bars(feed.where(F.col("extracted_at") <= F.lit(str(run)).cast("timestamp_ntz")))
        now = {(r.ticker, r.date): r.signal for r in compute_features(bars, listed, run).collect()}
        for key, signal in now.items():
            want.setdefault(key, (run, signal))
    found = {(r.ticker, r.date): tuple(r)[2:] for r in published_signals(bar_history(feed)).collect()}
    assert found == {k: (*v, now.get(k)) for k, v in want.items()}
    assert any(v[1] != v[2] for v in found.values())


def test_a_series_is_derived_once_and_not_for_every_run(monkeypatch):
    derived, signals = [], published.signals
    monkeypatch.setattr(published, "signals", lambda closes: derived.append(len(closes)) or signals(closes))
    days = weekdays(60)
    found = published._replay(pd.DataFrame({"ticker": "AAA", "date": days, "close": [float(i + 1) for i in range(60)],
                                            "valid_from": pd.to_datetime(days)}))
    assert derived == [60]
    assert list(found["published_signal"]) == ["Insufficient Data"] * 19 + ["Buy"] * 40 == list(found["current_signal"])
