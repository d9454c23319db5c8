"""Exponential indicators as charting tools show them: EMA, MACD and Wilder's RSI.

Each value depends on the one before it, which no window function can express.  Spark
deals the tickers to tasks; one ticker's series, bounded by the calendar, is worked on
at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDICATORS = ("ticker string, date date, close double, ema_12 double, ema_26 double, macd double, "
              "macd_signal double, rsi_wilder_14 double")


def smoothed(values: pd.Series, n: int, weight: float) -> pd.Series:
    """The mean of the first n values, then each value taken in with ``weight``.

    Missing before the nth value.  Leading missing values are skipped.
    """
    known = values.dropna()
    if len(known) < n:
        return pd.Series(index=values.index, dtype="float64")
    seeded = known.iloc[n - 1:].copy()
    seeded.iloc[0] = known.iloc[:n].mean()
    return seeded.ewm(alpha=weight, adjust=False).mean().reindex(values.index)


def _indicators(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.sort_values("date", ignore_index=True)
    close = bars["close"]
    change = close.diff()
    gain, loss = (smoothed(c.clip(lower=0), 14, 1 / 14) for c in (change, -change))
    macd = smoothed(close, 12, 2 / 13) - smoothed(close, 26, 2 / 27)
    return pd.DataFrame({
        "ticker": bars["ticker"], "date": bars["date"], "close": close, "ema_12": smoothed(close, 12, 2 / 13),
        "ema_26": smoothed(close, 26, 2 / 27), "macd": macd, "macd_signal": smoothed(macd, 9, 2 / 10),
        "rsi_wilder_14": (100 - 100 / (1 + gain / loss)).where(loss > 0)})


def exponential_indicators(bars: DataFrame) -> DataFrame:
    """One row for every bar with a positive close.

    The RSI is missing while there are no losses, and each value until its span is full.
    """
    found = bars.where(F.col("close") > 0).select("ticker", "date", "close").groupBy("ticker").applyInPandas(_indicators, INDICATORS)
    values = [c for c in found.columns if c not in ("ticker", "date", "close")]
    return found.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in values})
