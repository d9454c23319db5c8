"""Reports over the stored fact table ``prices`` and dimension ``metadata``.

"Latest" means each ticker's own most recent row (``latest_per_ticker``),
never the rows of the global last date.  Report aggregates round half away
from zero on the exact decimal value; orderings break ties by ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.labels import BUY, SELL
from marketframe.functions.rounding import avg_rounded, ratio_rounded, ticks, value_rounded
from marketframe.operators.bars import BARS_CTE
from marketframe.operators.indicators import FEATURES_CTE
from marketframe.operators.joins import latest_per_ticker, with_metadata, with_trading_days
from marketframe.functions import sqltext as sq
from marketframe.plans.warehouse import PRICES_CTE


def _latest_with(prices: DataFrame, metadata: DataFrame, fact_cols, dim_cols) -> DataFrame:
    latest = latest_per_ticker(prices.select("ticker", "date", *fact_cols))
    return with_metadata(latest, metadata, dim_cols)


def portfolio_snapshot(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Latest price, performance, volatility, RSI and signal with the market;
    best cumulative return first."""
    df = _latest_with(prices, metadata,
                      ["close", "cumulative_return_pct", "volatility_21", "rsi_14", "signal"],
                      ["company_name", "exchange", "country"])
    return (df.select("ticker", "company_name", "exchange", "country", "close",
                      "cumulative_return_pct", "volatility_21", "rsi_14", "signal")
            .orderBy(F.col("cumulative_return_pct").desc_nulls_last(), "ticker"))


def _performers(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    df = _latest_with(prices, metadata, ["cumulative_return_pct"],
                      ["company_name", "country", "exchange"])
    return df.select("ticker", "company_name", "country", "exchange", "cumulative_return_pct")


def best_performers(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """All tickers by latest cumulative return, highest first (no cut)."""
    return _performers(prices, metadata).orderBy(
        F.col("cumulative_return_pct").desc_nulls_last(), "ticker")


def worst_performers(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """All tickers by latest cumulative return, lowest first (no cut)."""
    return _performers(prices, metadata).orderBy(
        F.col("cumulative_return_pct").asc_nulls_first(), "ticker")


def current_rsi(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    df = _latest_with(prices, metadata, ["rsi_14", "rsi_zone", "signal"],
                      ["company_name", "exchange", "country"])
    return (df.select("ticker", "company_name", "exchange", "country", "rsi_14", "rsi_zone",
                      "signal")
            .orderBy(F.col("rsi_14").desc_nulls_last(), "ticker"))


def volatility_ranking(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    df = _latest_with(prices, metadata, ["volatility_21"], ["company_name", "country", "sector"])
    return (df.select("ticker", "company_name", "country", "sector", "volatility_21")
            .orderBy(F.col("volatility_21").desc_nulls_last(), "ticker"))


def _country_latest(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    return _latest_with(prices, metadata, ["cumulative_return_pct", "volatility_21", "signal"],
                        ["country"])


def country_returns(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Unweighted mean, min and max of latest cumulative returns per country,
    rounded half away from zero to 2 decimals."""
    r = "cumulative_return_pct"
    return _country_latest(prices, metadata).groupBy("country").agg(
        avg_rounded(r, 4, 2).alias("avg_return_pct"),
        value_rounded(F.min(r), 4, 2).alias("min_return_pct"),
        value_rounded(F.max(r), 4, 2).alias("max_return_pct"),
    )


def country_volatility(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    v = "volatility_21"
    return _country_latest(prices, metadata).groupBy("country").agg(
        avg_rounded(v, 4, 4).alias("avg_volatility"),
        value_rounded(F.min(v), 4, 4).alias("min_volatility"),
        value_rounded(F.max(v), 4, 4).alias("max_volatility"),
    )


def country_rsi_zones(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Ticker-days per RSI zone per country over the whole history."""
    rows = with_metadata(prices.where(F.col("rsi_zone").isNotNull())
                         .select("ticker", "rsi_zone"), metadata, ["country"])
    return (rows.groupBy("country", "rsi_zone").agg(F.count(F.lit(1)).alias("day_count"))
            .orderBy("country", F.col("day_count").desc(), "rsi_zone"))


def monthly_country_returns(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Mean daily return per country and calendar month over ticker-days."""
    rows = with_metadata(prices.select("ticker", "date", "daily_return_pct"), metadata,
                         ["country"])
    return (rows.groupBy("country", F.date_format("date", "yyyy-MM").alias("month"))
            .agg(avg_rounded("daily_return_pct", 4, 4).alias("avg_daily_return"))
            .orderBy("country", "month"))


def signal_counts(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Buy and Sell days per ticker."""
    rows = with_metadata(prices.where(F.col("signal").isin(BUY, SELL)).select("ticker", "signal"),
                         metadata, ["company_name", "country", "exchange"])
    return (rows.groupBy("ticker", "company_name", "country", "exchange", "signal")
            .agg(F.count(F.lit(1)).alias("signal_count"))
            .orderBy("ticker", "signal"))


def percent_over_average() -> Column:
    """How far column ``close`` lies above ``avg_close``, in percent at 2 decimals."""
    c, a = ticks("close", 4), ticks("avg_close", 4)
    return ratio_rounded(F.lit(10000) * (c - a), a, 2)


def price_vs_average(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Latest close against the stored (rounded) historical average close."""
    latest = latest_per_ticker(with_trading_days(prices.select("ticker", "date", "close")))
    df = with_metadata(latest, metadata, ["company_name", "country", "avg_close"])
    return (df.select("ticker", "company_name", "country", F.col("close").alias("latest_close"),
                      F.col("avg_close").alias("historical_avg_close"),
                      percent_over_average().alias("pct_vs_avg"), F.col("trading_days").cast("long"))
            .orderBy(F.col("pct_vs_avg").desc_nulls_last(), "ticker"))


def top_moves(prices: DataFrame, k: int = 3) -> DataFrame:
    """Each ticker's k largest moves by absolute return; ties share a rank,
    so a ticker can give more than k rows.  Spark evaluates the rank filter
    as a per-partition group limit before the full sort."""
    w = Window.partitionBy("ticker").orderBy(F.abs("daily_return_pct").desc())
    ranked = (prices.where(F.col("daily_return_pct").isNotNull())
              .select("ticker", "date", "daily_return_pct", "volatility_21")
              .withColumn("_rank", F.rank().over(w)))
    return (ranked.where(F.col("_rank") <= k).orderBy("ticker", "_rank", "date")
            .drop("_rank"))


def _with_changes(prices: DataFrame) -> DataFrame:
    """Mark each row whose signal differs from the previous row's signal."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("signal").over(w)
    first = F.row_number().over(w) == 1
    return prices.select("ticker", "date", "signal").withColumn(
        "_change", ~first & ~F.col("signal").eqNullSafe(prev))


def signal_change_points(prices: DataFrame) -> DataFrame:
    """Each ticker's signal changes plus its last row, numbered from the
    newest (1) backwards."""
    last = F.max("date").over(Window.partitionBy("ticker"))
    marked = _with_changes(prices).withColumn("_last", F.col("date") == last)
    kept = marked.where(F.col("_change") | F.col("_last"))
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return (kept.select("ticker", "signal", "date",
                        F.row_number().over(w).cast("long").alias("days_in_current_signal"))
            .orderBy("ticker", "days_in_current_signal"))


def current_signal_streak(prices: DataFrame) -> DataFrame:
    """Each ticker's current signal, the date its run began and the run's
    length in bars, both ends included."""
    w = Window.partitionBy("ticker").orderBy("date")
    runs = _with_changes(prices).withColumn(
        "_run", F.sum(F.col("_change").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
    current = runs.withColumn("_last_run", F.max("_run").over(Window.partitionBy("ticker")))
    return (current.where(F.col("_run") == F.col("_last_run"))
            .groupBy("ticker")
            .agg(F.max_by("signal", "date").alias("signal"),
                 F.min("date").alias("since_date"),
                 F.count(F.lit(1)).alias("days_in_current_signal")))


def feature_summary(features: DataFrame) -> DataFrame:
    """Per ticker: days, mean return, volatility and RSI, final cumulative
    return and Buy and Sell days; half-even at 2 decimals on exact values."""
    cum = "cumulative_return_pct"
    return features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trading_days"),
        avg_rounded("daily_return_pct", 4, 2, "half_even").alias("avg_daily_return"),
        avg_rounded("volatility_21", 4, 2, "half_even").alias("avg_volatility"),
        avg_rounded("rsi_14", 2, 2, "half_even").alias("avg_rsi"),
        value_rounded(F.max_by(cum, F.when(F.col(cum).isNotNull(), F.col("date"))), 4, 2,
                      "half_even").alias("cumulative_return"),
        F.count_if(F.col("signal") == BUY).alias("buy_signals"),
        F.count_if(F.col("signal") == SELL).alias("sell_signals"),
    )


def signal_distribution(prices: DataFrame) -> DataFrame:
    return (prices.groupBy("signal").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), "signal"))


def rsi_zone_distribution(prices: DataFrame) -> DataFrame:
    return (prices.where(F.col("rsi_zone").isNotNull()).groupBy("rsi_zone")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("rows").desc(), "rsi_zone"))


PREVIEW_COLUMNS = ("ticker", "date", "close", "daily_return_pct", "ma_7", "ma_21", "rsi_14",
                   "volatility_21", "signal", "rsi_zone")


def preview(df: DataFrame, n: int = 5, columns=PREVIEW_COLUMNS) -> DataFrame:
    """The first n rows in ticker and date order (a bounded top-n)."""
    return df.select(*columns).orderBy("ticker", "date").limit(n)


def approx_return_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each ticker's returns.

    ``percentile_approx`` keeps a mergeable sketch per group (bounded memory,
    partial aggregation); its rank error is at most n / accuracy.
    """
    r = F.col("daily_return_pct")
    q = F.percentile_approx(r, [0.05, 0.5, 0.95], accuracy)
    return (prices.where(r.isNotNull()).groupBy("ticker")
            .agg(F.count(r).alias("returns"), q.alias("_q"))
            .select("ticker", "returns", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def latest_rows(prices: DataFrame) -> DataFrame:
    return latest_per_ticker(prices)


def latest_signal_distribution(prices: DataFrame) -> DataFrame:
    """Tickers by their current signal."""
    latest = latest_per_ticker(prices.select("ticker", "date", "signal"))
    return (latest.groupBy("signal").agg(F.count(F.lit(1)).alias("tickers"))
            .orderBy(F.col("tickers").desc(), "signal"))


# --- oracle SQL (DuckDB) ---------------------------------------------------
# Each constant is a full query over the views price_feed and instruments.



def _sql(query: str) -> str:
    return sq.with_ctes(BARS_CTE, FEATURES_CTE, PRICES_CTE, query=query)


PORTFOLIO_SNAPSHOT_SQL = _sql("""
SELECT l.ticker, m.company_name, m.exchange, m.country, l.close, l.cumulative_return_pct,
       l.volatility_21, l.rsi_14, l.signal
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker
ORDER BY l.cumulative_return_pct DESC NULLS LAST, l.ticker""")

BEST_PERFORMERS_SQL = _sql("""
SELECT l.ticker, m.company_name, m.country, m.exchange, l.cumulative_return_pct
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker
ORDER BY l.cumulative_return_pct DESC NULLS LAST, l.ticker""")

WORST_PERFORMERS_SQL = _sql("""
SELECT l.ticker, m.company_name, m.country, m.exchange, l.cumulative_return_pct
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker
ORDER BY l.cumulative_return_pct ASC NULLS FIRST, l.ticker""")

CURRENT_RSI_SQL = _sql("""
SELECT l.ticker, m.company_name, m.exchange, m.country, l.rsi_14, l.rsi_zone, l.signal
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker
ORDER BY l.rsi_14 DESC NULLS LAST, l.ticker""")

VOLATILITY_RANKING_SQL = _sql("""
SELECT l.ticker, m.company_name, m.country, m.sector, l.volatility_21
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker
ORDER BY l.volatility_21 DESC NULLS LAST, l.ticker""")

COUNTRY_RETURNS_SQL = _sql(f"""
SELECT m.country,
  {sq.mean_half_away('l.cumulative_return_pct', 4, 2)} AS avg_return_pct,
  {sq.round_half_away('min(l.cumulative_return_pct)', 4, 2)} AS min_return_pct,
  {sq.round_half_away('max(l.cumulative_return_pct)', 4, 2)} AS max_return_pct
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker GROUP BY m.country""")

COUNTRY_VOLATILITY_SQL = _sql(f"""
SELECT m.country,
  {sq.mean_half_away('l.volatility_21', 4, 4)} AS avg_volatility,
  min(l.volatility_21) AS min_volatility, max(l.volatility_21) AS max_volatility
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker GROUP BY m.country""")

MONTHLY_COUNTRY_RETURNS_SQL = _sql(f"""
SELECT m.country, strftime(p.date, '%Y-%m') AS month,
  {sq.mean_half_away('p.daily_return_pct', 4, 4)} AS avg_daily_return
FROM prices p JOIN ticker_metadata m ON m.ticker = p.ticker
GROUP BY m.country, month ORDER BY m.country, month""")


PRICE_VS_AVERAGE_SQL = _sql("""
SELECT l.ticker, m.company_name, m.country, l.close AS latest_close,
  m.avg_close AS historical_avg_close,
  CASE WHEN m.avg_close <> 0 THEN
    sign(10000 * (CAST(round_even(l.close * 10000, 0) AS BIGINT) - CAST(round_even(m.avg_close * 10000, 0) AS BIGINT)) * sign(m.avg_close))
    * CAST((2 * abs(10000 * (CAST(round_even(l.close * 10000, 0) AS BIGINT) - CAST(round_even(m.avg_close * 10000, 0) AS BIGINT)))
        + abs(CAST(round_even(m.avg_close * 10000, 0) AS BIGINT)))
       // (2 * abs(CAST(round_even(m.avg_close * 10000, 0) AS BIGINT))) AS DOUBLE) / 100.0 END AS pct_vs_avg,
  (SELECT count(*) FROM prices q WHERE q.ticker = l.ticker) AS trading_days
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker
ORDER BY pct_vs_avg DESC NULLS LAST, l.ticker""")


SIGNAL_CHANGE_POINTS_SQL = _sql("""
SELECT ticker, signal, date,
       row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS days_in_current_signal
FROM (
  SELECT ticker, signal, date,
         lag(signal) OVER (PARTITION BY ticker ORDER BY date) AS prev,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
         max(date) OVER (PARTITION BY ticker) AS last_date
  FROM prices)
WHERE (rn > 1 AND signal IS DISTINCT FROM prev) OR date = last_date
ORDER BY ticker, days_in_current_signal""")

CURRENT_SIGNAL_STREAK_SQL = _sql("""
SELECT l.ticker, l.signal,
  coalesce((SELECT min(p.date) FROM prices p WHERE p.ticker = l.ticker AND p.date >
     coalesce((SELECT max(q.date) FROM prices q WHERE q.ticker = l.ticker
               AND q.signal IS DISTINCT FROM l.signal), DATE '0001-01-01')), l.date) AS since_date,
  (SELECT count(*) FROM prices p WHERE p.ticker = l.ticker AND p.date >
     coalesce((SELECT max(q.date) FROM prices q WHERE q.ticker = l.ticker
               AND q.signal IS DISTINCT FROM l.signal), DATE '0001-01-01')) AS days_in_current_signal
FROM latest l""")

LATEST_PER_TICKER_SQL = _sql("""
SELECT ticker, company_name, date, open, high, low, close, volume, dividends, stock_splits,
  daily_return_pct, ma_7, ma_21, ma_50, volatility_21, rsi_14, price_range, price_range_pct,
  volume_change_pct, cumulative_return_pct, above_ma50, rsi_zone, signal, transformed_at,
  loaded_at FROM latest""")

LATEST_SIGNAL_DISTRIBUTION_SQL = _sql("""
SELECT signal, count(*) AS tickers FROM latest GROUP BY signal ORDER BY tickers DESC, signal""")

SIGNAL_DISTRIBUTION_SQL = _sql("""
SELECT signal, count(*) AS rows FROM prices GROUP BY signal ORDER BY rows DESC, signal""")

RSI_ZONE_DISTRIBUTION_SQL = _sql("""
SELECT rsi_zone, count(*) AS rows FROM prices WHERE rsi_zone IS NOT NULL
GROUP BY rsi_zone ORDER BY rows DESC, rsi_zone""")


FEATURE_SUMMARY_SQL = _sql(f"""
SELECT ticker, count(*) AS trading_days,
  {sq.mean_half_even('daily_return_pct', 4, 2)} AS avg_daily_return,
  {sq.mean_half_even('volatility_21', 4, 2)} AS avg_volatility,
  {sq.mean_half_even('rsi_14', 2, 2)} AS avg_rsi,
  round_even(CAST(round_even(arg_max(cumulative_return_pct, CASE WHEN cumulative_return_pct
    IS NOT NULL THEN date END) * 10000, 0) AS BIGINT) / 100.0, 0) / 100 AS cumulative_return,
  count(*) FILTER (WHERE signal = 'Buy') AS buy_signals,
  count(*) FILTER (WHERE signal = 'Sell') AS sell_signals
FROM features GROUP BY ticker""")

PREVIEW_FEATURES_SQL = _sql("""
SELECT ticker, date, close, daily_return_pct, ma_7, ma_21, rsi_14, volatility_21, signal,
       rsi_zone FROM features ORDER BY ticker, date LIMIT 5""")


def sector_returns(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per sector of the dimension ('Unknown' included): tickers and the
    unweighted mean latest cumulative return (2 decimals) and volatility
    (4 decimals), half away from zero on exact values."""
    rows = _latest_with(prices, metadata, ["cumulative_return_pct", "volatility_21"], ["sector"])
    return rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        avg_rounded("cumulative_return_pct", 4, 2).alias("avg_return_pct"),
        avg_rounded("volatility_21", 4, 4).alias("avg_volatility"))


SECTOR_RETURNS_SQL = _sql(f"""
SELECT m.sector, count(*) AS tickers,
  {sq.mean_half_away('l.cumulative_return_pct', 4, 2)} AS avg_return_pct,
  {sq.mean_half_away('l.volatility_21', 4, 4)} AS avg_volatility
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker GROUP BY m.sector""")
