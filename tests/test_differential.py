"""The indicator pass against the indicators' definitions, on seeded random walks."""

import datetime as dt
import itertools
import statistics
from fractions import Fraction

import numpy as np
import pytest

from marketframe import schemas
from marketframe.operators.bars import combine_bars, normalize_columns
from marketframe.operators.indicators import add_indicators
from tests.helpers import RUN, weekdays


def _walks(seed, tickers=4, n=120):
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(tickers):
        close = 50.0 + 10 * t
        for d in weekdays(n):
            close = max(0.5, close * (1 + rng.normal(0, 0.02)))
            c = round(close, 4)
            vol = int(rng.integers(0, 5)) * 1000
            rows.append((f"T{t}", f"T{t} plc", d, c, round(c * 1.01, 4), round(c * 0.99, 4), c,
                         vol, 0.0, 0.0, RUN))
    return rows


def _rounded(x, digits):
    """``x`` to the nearest step of ``digits`` decimals, as a float."""
    return None if x is None else float(round(x, digits))


def _expected(bars, at):
    """A bar's indicators by definition, over exact fractions of the prices up to it."""
    prices = [Fraction(str(b[6])) for b in bars[:at + 1]]
    moves = [100 * (new - old) / old for old, new in itertools.pairwise(prices)]
    stored = [Fraction(str(_rounded(m, 4))) for m in moves]
    row = {"daily_return_pct": _rounded(moves[-1] if moves else None, 4),
           "cumulative_return_pct": _rounded(100 * (prices[-1] - prices[0]) / prices[0], 4)}
    for days in (7, 21, 50):
        row[f"ma_{days}"] = _rounded(statistics.mean(prices[-days:]), 4) if at + 1 >= days else None
    row["volatility_21"] = _rounded(statistics.stdev(map(float, stored[-21:])), 4) if at >= 21 else None
    steps = [new - old for old, new in itertools.pairwise(prices[-15:])]
    up, down = sum(s for s in steps if s > 0), -sum(s for s in steps if s < 0)
    row["rsi_14"] = _rounded(100 * up / (up + down), 2) if at >= 14 and down else None
    before = bars[at - 1][7] if at else 0
    row["volume_change_pct"] = _rounded(Fraction(100 * (bars[at][7] - before), before), 2) if before else None
    return row


@pytest.mark.parametrize("seed", [1, 7])
def test_indicators_match_their_definitions(spark, seed):
    rows = _walks(seed)
    found = {(r.ticker, r.date): r for r in add_indicators(spark.createDataFrame(rows, schemas.BARS)).collect()}
    assert len(found) == len(rows)
    for ticker, bars in itertools.groupby(rows, key=lambda r: r[0]):
        bars = list(bars)
        for at, bar in enumerate(bars):
            for name, value in _expected(bars, at).items():
                got = found[ticker, bar[2]][name]
                assert (got is None) == (value is None), (ticker, at, name)
                # a deviation is a float root, which may fall on either side of a rounding step
                assert value is None or abs(got - value) <= (1.01e-4 if name == "volatility_21" else 1e-9), (ticker, at, name)


def test_normalize_columns_and_combine(spark):
    history = spark.createDataFrame(
        [("AB", "AB plc", dt.date(2025, 1, 6), 1.0, 1.0, 1.0, 1.0, 5, 0.0, 2.0, "x")],
        "ticker string, company_name string, Date date, Open double, High double, Low double, "
        "Close double, Volume long, Dividends double, `Stock Splits` double, extra string")
    bars = normalize_columns(history)
    assert bars.columns == ["ticker", "company_name", "date", "open", "high", "low", "close",
                            "volume", "dividends", "stock_splits"]
    both = combine_bars(bars, bars.drop("stock_splits"))
    assert both.count() == 2 and {r.stock_splits for r in both.collect()} == {2.0, None}
