"""From landed provider rows to one normalised daily bar per ticker and day.

The feed holds one row per bar per extraction run, with re-fetches, retried
fetches appended twice and late rows.  ``newest_bars`` reduces it with one
aggregate keyed by ``(ticker, date)``: its partial (map-side) step collapses
repeated copies before the shuffle, and because the key includes the day a
ticker with a very large number of rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.rounding import half_even, nan_to_null
from marketframe.schemas import BARS


def trading_day(date_text: Column | str = "Date") -> Column:
    """The trading day of a provider bar time ``YYYY-MM-DD 00:00:00+HH:MM``.

    The bar time is local midnight at the exchange, so the day is the date
    part of the text; converting through UTC would move Asian bars a day back.
    A cast is much faster than a date pattern but also takes texts like ``2025-1-7``,
    so only those count whose digits and dashes stand where they should.
    """
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    dashes = (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.when(dashes & F.substring(c, 10, 1).between("0", "9"), F.substring(c, 1, 10).try_cast("date"))


def normalized_feed(feed: DataFrame, keep=()) -> DataFrame:
    """Normalise each landed row into bar columns plus its fetch ordering.

    Prices round half to even at four decimals and NaN becomes NULL; a NULL
    or NaN volume becomes 0 and the volume is truncated to a whole long.
    ``_vol_rank`` orders rows of one run by raw Volume, NULL and NaN lowest.
    ``keep`` names further columns to carry along.
    """
    volume = nan_to_null("Volume")
    return feed.select(
        "ticker",
        "company_name",
        trading_day("Date").alias("date"),
        half_even(nan_to_null("Open"), 4).alias("open"),
        half_even(nan_to_null("High"), 4).alias("high"),
        half_even(nan_to_null("Low"), 4).alias("low"),
        half_even(nan_to_null("Close"), 4).alias("close"),
        F.coalesce(volume, F.lit(0.0)).cast("long").alias("volume"),
        nan_to_null("Dividends").alias("dividends"),
        nan_to_null("Stock_Splits").alias("stock_splits"),
        "extracted_at",
        F.struct(volume.isNotNull().alias("has"), F.coalesce(volume, F.lit(0.0)).alias("v"))
        .alias("_vol_rank"),
        *keep,
    )


_VALUE_COLS = ["company_name", "open", "high", "low", "close", "volume", "dividends",
               "stock_splits"]


def winner_order() -> list[Column]:
    """Total order on the rows of one key, as sort keys with the best row
    first: newest run, then largest Volume (NULL and NaN lowest), then the
    remaining values, so the winner is the same whatever the order or
    partitioning of the input.  A NULL value ranks below any other."""
    return [F.col(c).desc_nulls_last() for c in ["extracted_at", "_vol_rank", *_VALUE_COLS]]


def best_versions(normalized: DataFrame, keep=()) -> DataFrame:
    """Keep each (ticker, date)'s best row of ``normalized_feed`` output, in
    ``winner_order``; ``keep`` names extra columns to carry along.

    A per-ticker window sorted by (date, best first).  Its sort also serves
    every later window ordered by date, so the indicators add no sort.
    """
    best_first = Window.partitionBy("ticker").orderBy(F.col("date"), *winner_order())
    ranked = normalized.withColumn("_prev_day", F.lag("date").over(best_first))
    first = ranked.where(F.col("_prev_day").isNull() | (F.col("_prev_day") != F.col("date")))
    return first.select("ticker", "company_name", "date", *_VALUE_COLS[1:], "extracted_at",
                        *keep)


#: Landed rows of one ticker that a task can well sort; daily fetches of a year of bars stay far below.
BUSY_TICKER_ROWS = 1_000_000


def has_busy_ticker(feed: DataFrame) -> bool:
    """Whether some ticker has so many landed rows that its copies must go before it is dealt to one task."""
    rows = feed.groupBy("ticker").count().agg(F.max("count")).first()[0]
    return (rows or 0) > BUSY_TICKER_ROWS


def newest_bars(feed: DataFrame, as_of: dt.date | None = None, days: int = 365,
                by_range: bool = False) -> DataFrame:
    """One bar per (ticker, date) from landed rows: the newest fetch wins.

    Exact repeats are dropped first with a hash aggregate on the landed row:
    its map-side step collapses large groups of copies before any shuffle,
    and its whole-row key spreads a busy ticker over many tasks.  The rows
    are normalised after that shuffle, in parallel.  What remains per
    ticker is at most a few versions per trading day, so the per-ticker
    window that keeps each day's best version is bounded by the calendar.

    With ``as_of`` only days in ``[as_of - days, as_of)`` are kept.  Rows
    with no parseable day are not bars and are left out.  ``by_range`` deals the
    tickers to tasks by ranges, for results that are written in their order.  The
    window drops exact repeats too, so the rows are then shuffled only once,
    unless a ticker has very many of them.
    """
    if not by_range:
        rows = feed.distinct()
    elif has_busy_ticker(feed):
        rows = feed.distinct().repartitionByRange("ticker")
    else:
        # adding zero turns -0.0 into 0.0, as grouping by the values does
        doubles = [name for name, kind in feed.dtypes if kind == "double"]
        rows = feed.repartitionByRange("ticker").withColumns({c: F.col(c) + F.lit(0.0) for c in doubles})
    normalized = normalized_feed(rows).where(F.col("date").isNotNull())
    if as_of is not None:
        normalized = lookback(normalized, as_of, days)
    return best_versions(normalized)


def normalize_columns(history: DataFrame, listed=None) -> DataFrame:
    """Provider-style history to bar column names: lower case, spaces as
    ``_``, ``ticker`` and ``company_name`` first, keeping only the listed
    columns that exist (``stock_splits`` included when supplied)."""
    listed = listed or [f.name for f in BARS.fields]
    renamed = history.toDF(*[c.strip().lower().replace(" ", "_") for c in history.columns])
    keep = [c for c in listed if c in renamed.columns]
    return renamed.select(*keep)


def combine_bars(*frames: DataFrame) -> DataFrame:
    """Union bar sets by column name, keeping duplicates; a column missing
    from a set reads NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def default_as_of(feed: DataFrame) -> dt.date:
    """The day after the newest trading day in the feed."""
    newest = feed.agg(F.max(trading_day("Date")).alias("d")).first()["d"]
    if newest is None:
        raise ValueError("the feed holds no parseable trading day")
    return newest + dt.timedelta(days=1)


def lookback(bars: DataFrame, as_of: dt.date | str, days: int = 365) -> DataFrame:
    """Keep bars with ``as_of - days <= date < as_of``.

    Applied before the indicators so the warm-up and the cumulative base
    follow the window; display filters belong after them.
    """
    end = F.lit(as_of).cast("date")
    return bars.where((F.col("date") >= F.date_sub(end, days)) & (F.col("date") < end))


def landed_day_range(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Keep landed rows whose trading day d has ``start <= d < end``, as a
    range on the ``Date`` text that Parquet can use to skip row groups.

    Exact: a day parses only from zero-padded ISO text, so every row with a
    day has text starting with that day, and comparing the text with the
    ISO bounds orders it like the day itself.
    """
    return feed.where((F.col("Date") >= F.lit(start.isoformat()))
                      & (F.col("Date") < F.lit(end.isoformat())))


def extract_raw_bars(feed: DataFrame, as_of: dt.date | str | None = None,
                     days: int = 365, by_range: bool = False) -> DataFrame:
    """Landed rows to normalised daily bars within a lookback window.

    The window is applied to the landed rows before the reduction, as a text
    range pushed into the Parquet scan.  That is exact (see ``landed_day_range``),
    so the parsed days need no second comparison.
    """
    if as_of is None:
        as_of = default_as_of(feed)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    pre = landed_day_range(feed, as_of - dt.timedelta(days=days), as_of)
    return newest_bars(pre, by_range=by_range)


#: Oracle SQL (DuckDB): landed rows normalised, over the view ``price_feed``.
#: NaN is detected through its text form: DuckDB can fold ``isnan`` to false
#: from Parquet min/max statistics, which leave NaN out.
FEED_ROWS_CTE = """
feed_rows AS (
  SELECT ticker, company_name,
         TRY_CAST(substr("Date", 1, 10) AS DATE) AS date,
         round_even(CASE WHEN (lower(CAST("Open" AS VARCHAR)) LIKE '%nan') THEN NULL ELSE "Open" END * 10000, 0) / 10000 AS open,
         round_even(CASE WHEN (lower(CAST("High" AS VARCHAR)) LIKE '%nan') THEN NULL ELSE "High" END * 10000, 0) / 10000 AS high,
         round_even(CASE WHEN (lower(CAST("Low" AS VARCHAR)) LIKE '%nan') THEN NULL ELSE "Low" END * 10000, 0) / 10000 AS low,
         round_even(CASE WHEN (lower(CAST("Close" AS VARCHAR)) LIKE '%nan') THEN NULL ELSE "Close" END * 10000, 0) / 10000 AS close,
         CAST(trunc(coalesce(CASE WHEN (lower(CAST("Volume" AS VARCHAR)) LIKE '%nan') THEN NULL ELSE "Volume" END, 0)) AS BIGINT) AS volume,
         CASE WHEN (lower(CAST("Dividends" AS VARCHAR)) LIKE '%nan') THEN NULL ELSE "Dividends" END AS dividends,
         CASE WHEN (lower(CAST("Stock_Splits" AS VARCHAR)) LIKE '%nan') THEN NULL ELSE "Stock_Splits" END AS stock_splits,
         extracted_at,
         CASE WHEN "Volume" IS NULL OR (lower(CAST("Volume" AS VARCHAR)) LIKE '%nan') THEN 0 ELSE 1 END AS has_vol,
         CASE WHEN "Volume" IS NULL OR (lower(CAST("Volume" AS VARCHAR)) LIKE '%nan') THEN 0 ELSE "Volume" END AS vol
  FROM price_feed
)"""

#: Oracle SQL (DuckDB): the lookback bars, after ``FEED_ROWS_CTE``.
LOOKBACK_BARS_CTE = """
feed_window AS (
  SELECT max(date) + 1 AS as_of FROM feed_rows
),
ranked_rows AS (
  SELECT r.*, row_number() OVER (PARTITION BY ticker, date
           ORDER BY extracted_at DESC, has_vol DESC, vol DESC, company_name DESC, open DESC,
                    high DESC, low DESC, close DESC, volume DESC, dividends DESC,
                    stock_splits DESC) AS rn
  FROM feed_rows r, feed_window w
  WHERE r.date >= w.as_of - 365 AND r.date < w.as_of
),
bars AS (
  SELECT ticker, company_name, date, open, high, low, close, volume, dividends, stock_splits,
         extracted_at
  FROM ranked_rows WHERE rn = 1
)"""


#: Oracle SQL (DuckDB): every key's newest-run row, no lookback, after
#: ``FEED_ROWS_CTE``.
ALL_BARS_CTE = """
all_ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY ticker, date
           ORDER BY extracted_at DESC, has_vol DESC, vol DESC, company_name DESC, open DESC,
                    high DESC, low DESC, close DESC, volume DESC, dividends DESC,
                    stock_splits DESC) AS rn
  FROM feed_rows r WHERE r.date IS NOT NULL
),
all_bars AS (
  SELECT ticker, company_name, date, open, high, low, close, volume, dividends, stock_splits,
         extracted_at
  FROM all_ranked WHERE rn = 1
)"""

#: The default bars, oracle SQL (DuckDB) CTEs.
BARS_CTE = FEED_ROWS_CTE.rstrip() + "," + LOOKBACK_BARS_CTE

#: Oracle SQL (DuckDB) of the default extraction.
EXTRACT_RAW_BARS_SQL = "WITH " + BARS_CTE.strip("\n") + "\nSELECT * FROM bars"

#: Oracle SQL (DuckDB) of the merged bars table (every key ever landed).
ALL_BARS_SQL = "WITH " + FEED_ROWS_CTE.strip("\n") + "," + ALL_BARS_CTE.strip("\n") + \
    "\nSELECT * FROM all_bars"
