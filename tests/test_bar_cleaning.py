"""Exponential indicators, bad ticks and company names on made-up bars, against plain versions."""

import datetime as dt
import random
import statistics

import pytest

from marketframe import schemas
from marketframe.operators.bad_ticks import mark_bad_ticks
from marketframe.operators.company_names import name_changes, settle_names
from marketframe.operators.exponential import exponential_indicators
from tests.helpers import bars_frame, universe


def average(values, n, weight):
    out, last = [None] * min(len(values), n - 1), None
    for i in range(n - 1, len(values)):
        last = sum(values[:n]) / n if last is None else last + weight * (values[i] - last)
        out.append(last)
    return out


def test_exponential_indicators_match_their_recurrences(spark):
    rng = random.Random(6)
    series = {"LONG": [round(rng.uniform(9, 11), 2) for _ in range(90)], "UP": [float(i) for i in range(1, 40)], "SHORT": [1.0, 2.0]}
    bars = None
    for ticker, closes in series.items():
        frame = bars_frame(spark, ticker, closes[:20] + [None, 0.0] + closes[20:])  # both are skipped
        bars = frame if bars is None else bars.union(frame)
    rows = exponential_indicators(bars).orderBy("ticker", "date").collect()
    for ticker, closes in series.items():
        got = [r for r in rows if r.ticker == ticker]
        fast, slow = average(closes, 12, 2 / 13), average(closes, 26, 2 / 27)
        macd = [None if b is None else a - b for a, b in zip(fast, slow)]
        known = [m for m in macd if m is not None]
        signal = [None] * (len(macd) - len(known)) + average(known, 9, 0.2)
        changes = [b - a for a, b in zip(closes, closes[1:])]
        gain, loss = (average([max(0.0, s * c) for c in changes], 14, 1 / 14) for s in (1, -1))
        rsi = [None] + [None if not b else 100 - 100 / (1 + a / b) for a, b in zip(gain, loss)]
        for name, want in {"close": closes, "ema_12": fast, "ema_26": slow, "macd": macd, "macd_signal": signal,
                           "rsi_wilder_14": rsi}.items():
            values = [r[name] for r in got]
            assert [v is None for v in values] == [w is None for w in want], (ticker, name)
            assert [v for v in values if v is not None] == pytest.approx([w for w in want if w is not None], rel=1e-9, abs=1e-9)


def test_bad_ticks_match_a_plain_version(spark):
    rng = random.Random(9)
    closes = [rng.choice([None, 0.0, -1.0, 9000.0, 0.9] + [round(rng.uniform(85, 95), 2)] * 25) for _ in range(150)]
    bars = bars_frame(spark, "AAA", closes).union(bars_frame(spark, "NONE", [None, 0.0, None])).union(
        bars_frame(spark, "FLAT", [5.0] * 12 + [5.4, 5.6] + [5.0] * 3))
    rows = mark_bad_ticks(bars).orderBy("ticker", "date").collect()
    assert len(rows) == 150 + 3 + 17
    for i, (close, row) in enumerate(zip(closes, rows[:150])):
        near = [c for c in closes[:i] if c and c > 0][-10:] + [c for c in closes[i + 1:] if c and c > 0][:10]
        near += [close] if close and close > 0 else []
        middle = statistics.median(near)
        spread = statistics.median([abs(c - middle) for c in near])
        bad = close is not None and (close <= 0 or abs(close - middle) > max(10 * spread, 0.1 * middle))
        assert (row.bad, row.expected_close) == (bad, pytest.approx(middle)), i
    assert [r.close for r in rows if r.ticker == "FLAT" and r.bad] == [5.6]
    assert [(r.close, r.expected_close, r.deviation_pct) for r in rows if r.ticker == "NONE" and r.bad] == [(0.0, None, None)]


def test_each_ticker_gets_one_name(spark):
    def bar(ticker, day, name, run):
        return (ticker, name, dt.date(2025, 1, day), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, dt.datetime(2025, 1, run))
    bars = spark.createDataFrame([
        bar("LISTED", 1, "Old", 5), bar("LISTED", 2, "Listed ", 6), bar("LISTED", 3, "old", 6), bar("LISTED", 4, "Old", 6),
        bar("FREE", 1, "First", 5), bar("FREE", 2, "First", 5), bar("FREE", 3, "New", 6), bar("FREE", 4, "Émile", 6),
        bar("TIE", 1, "b", 6), bar("TIE", 2, "B", 6)], schemas.BARS)
    settled = settle_names(bars, universe(spark, [("LISTED", "Listed ", "NXE", "N", "S")]))
    assert settled.columns[:len(bars.columns)] == bars.columns and settled.count() == bars.count()
    assert {tuple(r) for r in settled.select("ticker", "company_name").distinct().collect()} == {
        ("LISTED", "Listed "), ("FREE", "New"), ("TIE", "B")}
    assert sorted((r.ticker, r.company_name, r.from_universe, r.other_names, r.bars_renamed)
                  for r in name_changes(settled).collect()) == [
        ("FREE", "New", False, ["First", "Émile"], 3), ("LISTED", "Listed ", True, ["Old", "old"], 3), ("TIE", "B", False, ["b"], 1)]
