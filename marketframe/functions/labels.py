"""Scalar indicator expressions: price range, trend flag, RSI zone, signal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.rounding import half_even

#: RSI zones, each a left-open, right-closed interval; 0 and NULL get no zone.
RSI_ZONES = (
    (0.0, 30.0, "Oversold"),
    (30.0, 50.0, "Neutral-Low"),
    (50.0, 70.0, "Neutral-High"),
    (70.0, 100.0, "Overbought"),
)

#: Signal labels.
BUY, SELL, HOLD, INSUFFICIENT = "Buy", "Sell", "Hold", "Insufficient Data"


def price_range(high: Column, low: Column) -> Column:
    return half_even(high - low, 4)


def price_range_pct(rounded_range: Column, close: Column) -> Column:
    """Range as a percentage of the close, from the already rounded range."""
    return half_even(F.try_divide(F.lit(100.0) * rounded_range, close), 4)


def above_ma50(close: Column, ma_50: Column) -> Column:
    """1 if the close is above its 50-bar mean, 0 if not, NULL without a mean."""
    return F.when(ma_50.isNotNull(), (close > ma_50).cast("int"))


def rsi_zone(rsi: Column) -> Column:
    expr = None
    for lo, hi, label in RSI_ZONES:
        cond = (rsi > F.lit(lo)) & (rsi <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def signal(ma_short: Column, ma_long: Column) -> Column:
    """A regime label: which of the two rounded means is higher."""
    return (F.when(ma_short.isNull() | ma_long.isNull(), F.lit(INSUFFICIENT))
            .when(ma_short > ma_long, F.lit(BUY))
            .when(ma_short < ma_long, F.lit(SELL))
            .otherwise(F.lit(HOLD)))
