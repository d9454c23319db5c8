"""Datasets behind the three dashboard pages: portfolio overview, per-stock
detail and cross-market comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from marketframe.functions import sqltext as sq
from marketframe.functions.labels import BUY, SELL
from marketframe.functions.rounding import avg_rounded, mean_rounded, ticks
from marketframe.operators.bars import BARS_CTE
from marketframe.operators.indicators import FEATURES_CTE
from marketframe.operators.joins import latest_per_ticker, one_row_per_ticker, with_metadata
from marketframe.plans import reports
from marketframe.plans.warehouse import PRICES_CTE


def _chosen(prices: DataFrame, tickers) -> DataFrame:
    return prices if tickers is None else prices.where(F.col("ticker").isin(list(tickers)))


def portfolio_kpis(prices: DataFrame) -> DataFrame:
    """One row: tickers currently signalling Buy, and the mean latest
    volatility (half away from zero at 4 decimals, exact)."""
    latest = latest_per_ticker(prices.select("ticker", "date", "signal", "volatility_21"))
    return latest.agg(F.count_if(F.col("signal") == BUY).alias("current_buy_signals"),
                      avg_rounded("volatility_21", 4, 4).alias("average_volatility"))


def ticker_kpis(prices: DataFrame, tickers=None) -> DataFrame:
    """Latest close, cumulative return, volatility and signal per ticker, with
    its all-history mean daily return.  The per-ticker sums ride on the same
    window partition as the latest-row pick, so there is one shuffle."""
    part = Window.partitionBy("ticker")
    t = ticks("daily_return_pct", 4)
    df = (_chosen(prices, tickers)
          .select("ticker", "date", "close", "cumulative_return_pct", "volatility_21", "signal",
                  "daily_return_pct")
          .withColumns({"_s": F.sum(t).over(part), "_n": F.count(t).over(part)}))
    latest = latest_per_ticker(df)
    return latest.select(
        "ticker", F.col("close").alias("latest_close"),
        F.col("cumulative_return_pct").alias("latest_cumulative_return_pct"),
        F.col("volatility_21").alias("latest_volatility_21"),
        F.col("signal").alias("latest_signal"),
        mean_rounded(F.col("_s"), F.col("_n"), 4, 4).alias("avg_daily_return"))


def ticker_trends(prices: DataFrame, tickers=None) -> DataFrame:
    """Dated series for the price, moving-average, RSI and volatility charts."""
    return (_chosen(prices, tickers)
            .select("ticker", "date", "close", "ma_7", "ma_21", "ma_50", "rsi_14",
                    "volatility_21").orderBy("ticker", "date"))


def return_histogram(prices: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Daily returns per ticker in left-closed bins ``[b, b + w)``.

    The bin index is an exact floor division of tick counts, so a return on a
    bin edge always lands in the bin it starts.
    """
    w = int(round(bin_width * 10_000))
    if w <= 0 or abs(w - bin_width * 10_000) > 1e-6:
        raise ValueError("bin_width must be a positive multiple of 0.0001")
    r = ticks("daily_return_pct", 4)
    idx = F.call_function("div", r - F.pmod(r, F.lit(w)), F.lit(w))
    return (prices.where(F.col("daily_return_pct").isNotNull())
            .groupBy("ticker", (idx * F.lit(w) / F.lit(1e4)).alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("day_count")))


def market_leaders(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """The best-performing and the most volatile ticker by their latest rows.

    NULLs never win and ties go to the smallest ticker (then the smallest
    name, should a ticker carry two); each pick is a top-1, a bounded
    per-partition sort.
    """
    latest = latest_per_ticker(prices.select("ticker", "date", "cumulative_return_pct",
                                             "volatility_21"))

    named = with_metadata(latest, metadata, ["company_name"])

    def leader(metric: str, col: str) -> DataFrame:
        return (named.where(F.col(col).isNotNull())
                .orderBy(F.col(col).desc(), F.col("ticker").asc(), F.col("company_name").asc())
                .limit(1)
                .select(F.lit(metric).alias("metric"), "ticker", "company_name",
                        F.col(col).alias("value")))

    return leader("best_performer", "cumulative_return_pct").unionByName(
        leader("most_volatile", "volatility_21"))


def ticker_scorecard(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Valuation, trend and streak figures in one row per ticker.

    All figures come from one pass over each ticker's rows in date order; the
    dimension is joined once, to the finished rows.
    """
    dated = Window.partitionBy("ticker").orderBy("date")
    days = prices.select("ticker", "date", "close", "signal", "daily_return_pct").withColumns(
        {"_day": F.row_number().over(dated), "_before": F.lag("signal").over(dated)})
    began = (F.col("_day") == 1) | ~F.col("signal").eqNullSafe(F.col("_before"))
    figures = days.groupBy("ticker").agg(
        F.max_by("close", "date").alias("close"),
        F.count(F.lit(1)).alias("trading_days"),
        avg_rounded("daily_return_pct", 4, 4).alias("avg_daily_return"),
        F.max_by("signal", "date").alias("signal"),
        F.max(F.when(began, F.col("date"))).alias("since_date"),
        F.max(F.when(began, F.col("_day"))).alias("_since_day"))
    dim = one_row_per_ticker(metadata).select("ticker", "company_name", "country", "avg_close")
    streak = F.col("trading_days") - F.col("_since_day") + 1
    return figures.join(dim, "ticker", "left").select(
        "ticker", "company_name", "country", F.col("close").alias("latest_close"),
        reports.percent_over_average().alias("pct_vs_avg"), "trading_days", "avg_daily_return",
        "signal", "since_date", streak.alias("days_in_current_signal"))


def country_scorecard(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Cross-market figures per country from each ticker's latest row."""
    latest = latest_per_ticker(prices.select("ticker", "date", "cumulative_return_pct",
                                             "volatility_21", "signal"))
    rows = with_metadata(latest, metadata, ["country"])
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("tickers"),
        avg_rounded("cumulative_return_pct", 4, 2).alias("avg_return_pct"),
        avg_rounded("volatility_21", 4, 4).alias("avg_volatility"),
        F.count_if(F.col("signal") == BUY).alias("buy_tickers"),
        F.count_if(F.col("signal") == SELL).alias("sell_tickers"))


#: What the datasets about latest rows need of them.
LATEST_COLUMNS = ("ticker", "date", "close", "cumulative_return_pct", "volatility_21", "rsi_14", "rsi_zone", "signal")


def dashboard_datasets(prices: DataFrame, metadata: DataFrame, latest: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every dataset of the three pages, by name.

    ``latest`` may hold each ticker's latest row, stored.  Datasets about these rows
    alone then read it instead of the whole history.
    """
    latest = prices if latest is None else latest
    return {
        # overview page
        "portfolio_kpis": portfolio_kpis(latest),
        "latest_signal_distribution": reports.latest_signal_distribution(latest),
        "current_rsi": reports.current_rsi(latest, metadata),
        "portfolio_snapshot": reports.portfolio_snapshot(latest, metadata),
        "signal_distribution": reports.signal_distribution(prices),
        # per-stock page
        "ticker_kpis": ticker_kpis(prices),
        "ticker_trends": ticker_trends(prices),
        "return_histogram": return_histogram(prices),
        "feature_summary": reports.feature_summary(prices),
        # cross-market page
        "market_leaders": market_leaders(latest, metadata),
        "country_returns": reports.country_returns(latest, metadata),
        "country_volatility": reports.country_volatility(latest, metadata),
        "monthly_country_returns": reports.monthly_country_returns(prices, metadata),
        "country_rsi_zones": reports.country_rsi_zones(prices, metadata),
        "price_vs_average": reports.price_vs_average(prices, metadata),
        "country_scorecard": country_scorecard(latest, metadata),
    }


def publish_dashboard_datasets(prices: DataFrame, metadata: DataFrame, location: str,
                               mode: str = "errorifexists") -> DataFrame:
    """Write every dashboard dataset under ``location/<name>`` and return one
    row per dataset with its row count (observed during the write).

    Pass the stored tables: each dataset then scans only the fact columns it
    needs from files sorted by (ticker, date), which is cheaper than caching
    all 25 columns of a large fact table.  The latest row of each ticker, which
    half of the datasets are about, is looked up once and kept in ``latest_rows``.
    """
    spark = prices.sparkSession
    rows = latest_per_ticker(prices.select(*LATEST_COLUMNS))
    rows.write.mode(mode).parquet(f"{location}/latest_rows")
    latest = spark.read.schema(rows.schema).parquet(f"{location}/latest_rows")
    out = []
    for name, df in dashboard_datasets(prices, metadata, latest).items():
        obs = Observation(f"publish_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(
            f"{location}/{name}")
        out.append((name, f"{location}/{name}", int(obs.get["rows"])))
    return spark.createDataFrame(out, "dataset string, path string, rows bigint")


# --- oracle SQL (DuckDB) ---------------------------------------------------

def _sql(query: str) -> str:
    return sq.with_ctes(BARS_CTE, FEATURES_CTE, PRICES_CTE, query=query)


PORTFOLIO_KPIS_SQL = _sql(f"""
SELECT count(*) FILTER (WHERE signal = 'Buy') AS current_buy_signals,
       {sq.mean_half_away('volatility_21', 4, 4)} AS average_volatility FROM latest""")

_KPIS = f"""
SELECT l.ticker, l.close AS latest_close, l.cumulative_return_pct AS latest_cumulative_return_pct,
  l.volatility_21 AS latest_volatility_21, l.signal AS latest_signal, a.avg_daily_return
FROM latest l JOIN (SELECT ticker, {sq.mean_half_away('daily_return_pct', 4, 4)} AS avg_daily_return
                    FROM prices GROUP BY ticker) a ON a.ticker = l.ticker"""

TICKER_KPIS_SQL = _sql(_KPIS)

TICKER_TRENDS_SQL = _sql("""
SELECT ticker, date, close, ma_7, ma_21, ma_50, rsi_14, volatility_21 FROM prices
ORDER BY ticker, date""")

RETURN_HISTOGRAM_SQL = _sql("""
SELECT ticker, floor(daily_return_pct / 0.5) * 0.5 AS bin_start, count(*) AS day_count
FROM prices WHERE daily_return_pct IS NOT NULL GROUP BY ALL""")

MARKET_LEADERS_SQL = _sql("""
SELECT * FROM (SELECT 'best_performer' AS metric, l.ticker, m.company_name,
                      l.cumulative_return_pct AS value
               FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker
               WHERE l.cumulative_return_pct IS NOT NULL
               ORDER BY value DESC, l.ticker, m.company_name LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'most_volatile' AS metric, l.ticker, m.company_name,
                      l.volatility_21 AS value
               FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker
               WHERE l.volatility_21 IS NOT NULL
               ORDER BY value DESC, l.ticker, m.company_name LIMIT 1)""")

COUNTRY_SCORECARD_SQL = _sql(f"""
SELECT m.country, count(*) AS tickers,
  {sq.mean_half_away('l.cumulative_return_pct', 4, 2)} AS avg_return_pct,
  {sq.mean_half_away('l.volatility_21', 4, 4)} AS avg_volatility,
  count(*) FILTER (WHERE l.signal = 'Buy') AS buy_tickers,
  count(*) FILTER (WHERE l.signal = 'Sell') AS sell_tickers
FROM latest l JOIN ticker_metadata m ON m.ticker = l.ticker GROUP BY m.country""")


def _strip_order(query: str) -> str:
    head, _, _ = query.rpartition("ORDER BY")
    return head if head else query


def _body(full: str) -> str:
    """The final SELECT of a composed oracle query, without its ORDER BY."""
    return _strip_order(full[full.rindex("\nSELECT"):])


TICKER_SCORECARD_SQL = _sql(f"""
SELECT t.ticker, v.company_name, v.country, v.latest_close, v.pct_vs_avg, v.trading_days,
       k.avg_daily_return, s.signal, s.since_date, s.days_in_current_signal
FROM (SELECT DISTINCT ticker FROM prices) t
LEFT JOIN ({_body(reports.PRICE_VS_AVERAGE_SQL)}) v ON v.ticker = t.ticker
LEFT JOIN ({_KPIS}) k ON k.ticker = t.ticker
LEFT JOIN ({_body(reports.CURRENT_SIGNAL_STREAK_SQL)}) s ON s.ticker = t.ticker""")
