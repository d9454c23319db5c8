"""Forecast each ticker's volatility over the next 30 days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days to forecast, returns that make up the recent volatility, and returns that a period needs to be judged.
HORIZON_DAYS, RECENT, JUDGED = 30, 21, 10
#: The standard deviation of normally distributed values over the median of their absolute values.
NORMAL = 1.4826
#: Shares of the recent volatility that are tried.
SHARES = [i / 10 for i in range(11)]


def volatility_at(returns: DataFrame, day: dt.date) -> DataFrame:
    """Per ticker, the volatility of its last ``RECENT`` returns up to a day, of all up to it and of those in the next 30 days.

    The usual one comes from the median return, so a few wrong or wild days don't move it.
    Tickers with fewer than ``RECENT`` returns up to the day are left out.
    """
    known, end = F.col("date") <= F.lit(day), F.lit(day + dt.timedelta(days=HORIZON_DAYS))
    newest = Window.partitionBy("ticker", known).orderBy(F.desc("date"))
    rows = returns.withColumns({"known": known, "age": F.row_number().over(newest)})
    later = ~F.col("known") & (F.col("date") <= end)
    return rows.groupBy("ticker").agg(
        F.stddev_samp(F.when(F.col("known") & (F.col("age") <= RECENT), F.col("ret"))).alias("recent"),
        (NORMAL * F.median(F.when(F.col("known"), F.abs("ret")))).alias("usual"), F.count_if("known").alias("held"),
        F.stddev_samp(F.when(later, F.col("ret"))).alias("actual"), F.count_if(later).alias("judged")).where(
        F.col("held") >= RECENT)


def _forecast(share: float):
    return share * F.col("recent") + (1 - share) * F.col("usual")


def best_share(returns: DataFrame, day: dt.date) -> float:
    """The share of the recent volatility that would have forecast the 30 days up to ``day`` best, over all tickers.

    Uses no return after that day.  Without any ticker to judge by, both count alike.
    """
    past = volatility_at(returns.where(F.col("date") <= F.lit(day)), day - dt.timedelta(days=HORIZON_DAYS))
    errors = past.where(F.col("judged") >= JUDGED).agg(*[
        F.percentile_approx(F.abs(_forecast(s) - F.col("actual")), 0.5).alias(str(i)) for i, s in enumerate(SHARES)]).first()
    return 0.5 if errors[0] is None else min(zip(errors, SHARES))[1]


def forecast_volatility(returns: DataFrame) -> DataFrame:
    """Per ticker a forecast for the 30 days after the newest date, and one made 30 days earlier to judge it by.

    A forecast blends a ticker's recent volatility with its usual one, in the shares that
    worked best one period before.  ``naive`` is the recent volatility alone.  Everything
    is in percent.
    """
    percent = returns.withColumn("ret", 100 * F.col("ret"))
    newest = percent.agg(F.max("date")).first()[0] or dt.date(1970, 1, 31)
    cutoff = newest - dt.timedelta(days=HORIZON_DAYS)
    test = volatility_at(percent, cutoff).where(F.col("judged") >= JUDGED).select(
        "ticker", _forecast(best_share(percent, cutoff)).alias("test_forecast"), F.col("recent").alias("naive"), "actual")
    following = volatility_at(percent, newest).select("ticker", _forecast(best_share(percent, newest)).alias("next_forecast"))
    return test.join(following, "ticker").select("ticker", "next_forecast", "test_forecast", "naive", "actual")
