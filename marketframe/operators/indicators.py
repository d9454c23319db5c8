"""Daily indicators per ticker.

All rolling columns share one window specification partitioned by ticker and
ordered by date, so Spark plans a single exchange and a single sort for the
whole indicator pass; no Python runs on the executors.  A ticker's series
holds at most one row per trading day, so a window partition is bounded by
the calendar, not by the size of the data.

Conventions: "last n" means the n bars ending at the current one, all of
them non-NULL, otherwise NULL (Spark would aggregate partial frames, so every
rolling value is guarded by a count).  Rounded values feed later steps, as
they are stored: rounded returns feed the volatility, rounded means the
signal and trend flag, the rounded range its percentage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import labels
from marketframe.functions.rounding import half_even, ticks
from marketframe.functions.sqltext import with_ctes
from marketframe.operators.bars import BARS_CTE
from marketframe.operators.joins import lookup_join
from marketframe.schemas import FEATURES, names

MA_WINDOWS = (7, 21, 50)
VOLATILITY_WINDOW = 21
RSI_PERIOD = 14


def by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def _last(n: int) -> Window:
    return by_ticker().rowsBetween(-(n - 1), 0)


def _full(col: Column, n: int) -> Column:
    return F.count(col).over(_last(n)) == n


def daily_return(close: str = "close") -> Column:
    """``100 * (close / previous close - 1)``, half even at 4 decimals."""
    prior = F.lag(close).over(by_ticker())
    return half_even(F.lit(100.0) * (F.try_divide(F.col(close), prior) - F.lit(1.0)), 4)


def running_closes(close_ticks: str = "_close_ticks") -> dict[str, Column]:
    """Number and exact sum of a ticker's closes so far, for ``moving_average``.

    The sum is a decimal, as a long history of large prices may exceed a long.
    """
    so_far = by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col(close_ticks).cast("decimal(19,0)")).over(so_far)
    return {"_closes": F.count(close_ticks).over(so_far), "_close_sum": F.coalesce(total, F.lit(0))}


def moving_average(n: int) -> Column:
    """Mean of the last n closes (from exact ticks), half even at 4 decimals.

    The difference of two running sums, so a long window costs no more than a short one.
    """
    def of_last(running: str) -> Column:
        return F.col(running) - F.coalesce(F.lag(running, n).over(by_ticker()), F.lit(0))

    mean_ticks = F.try_divide(of_last("_close_sum").cast("double"), F.lit(float(n)))
    return F.when(of_last("_closes") == n, F.rint(mean_ticks) / F.lit(1e4))


def volatility(n: int = VOLATILITY_WINDOW, returns: str = "daily_return_pct") -> Column:
    """Sample standard deviation of the last n rounded returns (not
    annualised), half even at 4 decimals."""
    ret = F.col(returns)
    return F.when(_full(ret, n), half_even(F.stddev_samp(ret).over(_last(n)), 4))


def close_change(close_ticks: str = "_close_ticks") -> Column:
    """Tick change from the previous close (NULL when either is NULL)."""
    return F.col(close_ticks) - F.lag(close_ticks).over(by_ticker())


def rsi(period: int = RSI_PERIOD, change: str = "_delta") -> Column:
    """``100 - 100 / (1 + gain / loss)`` from simple means of the last
    ``period`` close changes, half even at 2 decimals; NULL without losses."""
    d = F.col(change)
    gains = F.sum(F.greatest(d, F.lit(0))).over(_last(period))
    losses = F.sum(F.greatest(-d, F.lit(0))).over(_last(period))
    value = half_even(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.try_divide(gains, losses)), 2)
    return F.when(_full(d, period) & (losses > 0), value)


def volume_change(volume: str = "volume") -> Column:
    """``100 * (volume / previous volume - 1)``, half even at 2 decimals;
    NULL after a zero-volume bar."""
    prior = F.lag(volume).over(by_ticker())
    return half_even(F.lit(100.0) * (F.try_divide(F.col(volume), prior) - F.lit(1.0)), 2)


def cumulative_return(close: str = "close") -> Column:
    """Return since the ticker's first bar (even if that close is NULL),
    half even at 4 decimals."""
    first_close = F.first(close, ignorenulls=False).over(
        by_ticker().rowsBetween(Window.unboundedPreceding, 0))
    return half_even(F.lit(100.0) * (F.try_divide(F.col(close), first_close) - F.lit(1.0)), 4)


def add_indicators(bars: DataFrame, ma_windows=MA_WINDOWS, volatility_window=VOLATILITY_WINDOW,
                   rsi_period=RSI_PERIOD) -> DataFrame:
    """Append the 13 indicator columns to bars, per ticker in date order.

    Three layers of ``withColumns`` on one window specification; Spark
    evaluates them in a single sorted pass per ticker partition.
    """
    df = bars.withColumn("_close_ticks", ticks("close", 4))
    step1 = {
        "daily_return_pct": daily_return(),
        "_delta": close_change(),
        "volume_change_pct": volume_change(),
        "cumulative_return_pct": cumulative_return(),
        "price_range": labels.price_range(F.col("high"), F.col("low")),
        **running_closes(),
    }
    df = df.withColumns(step1)
    df = df.withColumns({
        **{f"ma_{n}": moving_average(n) for n in ma_windows},
        f"volatility_{volatility_window}": volatility(volatility_window),
        f"rsi_{rsi_period}": rsi(rsi_period),
        "price_range_pct": labels.price_range_pct(F.col("price_range"), F.col("close")),
    })
    long_ma, short_ma, mid_ma = (f"ma_{max(ma_windows)}", f"ma_{min(ma_windows)}",
                                 f"ma_{sorted(ma_windows)[1]}")
    df = df.withColumns({
        "above_ma50": labels.above_ma50(F.col("close"), F.col(long_ma)),
        "rsi_zone": labels.rsi_zone(F.col(f"rsi_{rsi_period}")),
        "signal": labels.signal(F.col(short_ma), F.col(mid_ma)),
    })
    return df.drop("_close_ticks", "_delta", "_closes", "_close_sum")


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop rows without a daily return: each ticker's first bar, and the bar
    after a missing or zero close.  Other warm-up NULLs stay."""
    return features.where(F.col("daily_return_pct").isNotNull())


def run_stamp(run_ts: dt.datetime | str | Column) -> Column:
    """A run time as a ``timestamp_ntz`` literal (or a Column as given)."""
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp_ntz")
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def add_market(features: DataFrame, universe: DataFrame) -> DataFrame:
    """Look up country and exchange; a ticker outside the universe gets NULL."""
    dim = universe.select("ticker", "country", "exchange")
    return lookup_join(features, dim, "ticker")


def compute_features(bars: DataFrame, universe: DataFrame,
                     run_ts: dt.datetime | str | Column) -> DataFrame:
    """Bars to the 27 feature columns: indicators, warm-up dropped, stamped
    with the run time and enriched with country and exchange."""
    feats = drop_warmup(add_indicators(bars)).withColumn("transformed_at", run_stamp(run_ts))
    return add_market(feats, universe).select(*names(FEATURES))


#: Reference SQL (DuckDB) for the default features, after ``BARS_CTE``; the
#: run time is the newest extraction run.
FEATURES_CTE = """
run_clock AS (
  SELECT max(extracted_at) AS run_ts FROM price_feed
),
ind1 AS (
  SELECT b.*,
    CAST(round_even(close * 10000, 0) AS BIGINT) AS ct,
    round_even(100 * (close / nullif(lag(close) OVER w, 0) - 1) * 10000, 0) / 10000 AS daily_return_pct,
    CAST(round_even(close * 10000, 0) AS BIGINT)
      - lag(CAST(round_even(close * 10000, 0) AS BIGINT)) OVER w AS delta,
    round_even(100 * (volume / nullif(lag(volume) OVER w, 0) - 1) * 100, 0) / 100 AS volume_change_pct,
    round_even(100 * (close / nullif(first_value(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1) * 10000, 0) / 10000 AS cumulative_return_pct,
    round_even((high - low) * 10000, 0) / 10000 AS price_range
  FROM bars b
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
ind2 AS (
  SELECT i.*,
    CASE WHEN count(ct) OVER w7 = 7 THEN round_even(sum(ct) OVER w7 / 7, 0) / 10000 END AS ma_7,
    CASE WHEN count(ct) OVER w21 = 21 THEN round_even(sum(ct) OVER w21 / 21, 0) / 10000 END AS ma_21,
    CASE WHEN count(ct) OVER w50 = 50 THEN round_even(sum(ct) OVER w50 / 50, 0) / 10000 END AS ma_50,
    CASE WHEN count(daily_return_pct) OVER w21 = 21
         THEN round_even(stddev_samp(daily_return_pct) OVER w21 * 10000, 0) / 10000 END AS volatility_21,
    CASE WHEN count(delta) OVER w14 = 14
          AND sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER w14 > 0
         THEN round_even((100 - 100 / (1 + sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER w14
                                        / sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER w14)) * 100, 0) / 100
    END AS rsi_14,
    round_even(100 * price_range / nullif(close, 0) * 10000, 0) / 10000 AS price_range_pct
  FROM ind1 i
  WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT i.ticker, i.company_name, i.date, i.open, i.high, i.low, i.close, i.volume,
    i.dividends, i.stock_splits, i.extracted_at, i.daily_return_pct, i.ma_7, i.ma_21, i.ma_50,
    i.volatility_21, i.rsi_14, i.price_range, i.price_range_pct, i.volume_change_pct,
    i.cumulative_return_pct,
    CASE WHEN i.ma_50 IS NULL THEN NULL WHEN i.close > i.ma_50 THEN 1 ELSE 0 END AS above_ma50,
    CASE WHEN i.rsi_14 > 0 AND i.rsi_14 <= 30 THEN 'Oversold'
         WHEN i.rsi_14 > 30 AND i.rsi_14 <= 50 THEN 'Neutral-Low'
         WHEN i.rsi_14 > 50 AND i.rsi_14 <= 70 THEN 'Neutral-High'
         WHEN i.rsi_14 > 70 AND i.rsi_14 <= 100 THEN 'Overbought' END AS rsi_zone,
    CASE WHEN i.ma_7 IS NULL OR i.ma_21 IS NULL THEN 'Insufficient Data'
         WHEN i.ma_7 > i.ma_21 THEN 'Buy' WHEN i.ma_7 < i.ma_21 THEN 'Sell'
         ELSE 'Hold' END AS signal,
    c.run_ts AS transformed_at, u.country, u.exchange
  FROM ind2 i CROSS JOIN run_clock c
  LEFT JOIN instruments u ON u.ticker = i.ticker
  WHERE i.daily_return_pct IS NOT NULL
)"""


#: Reference SQL (DuckDB) of the default features.
COMPUTE_FEATURES_SQL = with_ctes(BARS_CTE, FEATURES_CTE, query="SELECT * FROM features")
