"""Data-quality checks.  Each returns its findings as a DataFrame; the
pipeline decides what is fatal.  None of them removes rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions import sqltext as sq
from marketframe.functions.rounding import ratio_half_even
from marketframe.operators.bars import BARS_CTE, trading_day
from marketframe.operators.indicators import FEATURES_CTE
from marketframe.schemas import FEED_REQUIRED


class InputError(RuntimeError):
    """Required columns are missing or there are no rows."""


def missing_columns(columns, required=FEED_REQUIRED) -> list[str]:
    """Required names absent from ``columns`` (case-insensitive), sorted."""
    present = {c.lower() for c in columns}
    return sorted(c for c in required if c.lower() not in present)


def input_check(spark: SparkSession, df: DataFrame, required=FEED_REQUIRED) -> DataFrame:
    """One row: the required columns that are missing, the row count, and
    whether either makes the input unusable.  Only missing required columns
    or an empty table are fatal; optional and extra columns never are."""
    missing = missing_columns(df.columns, required)
    rows = df.count()
    return spark.createDataFrame(
        [(missing, rows, bool(missing) or rows == 0)],
        "missing_columns array<string>, row_count bigint, fatal boolean")


def require_input(df: DataFrame, required, what: str = "input") -> None:
    """Raise ``InputError`` when required columns are missing or no row exists."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise InputError(f"{what} lacks required columns: {', '.join(missing)}")
    if df.isEmpty():
        raise InputError(f"{what} has no rows")


def invalid_closes(bars: DataFrame) -> DataFrame:
    """Tickers with bars whose close is zero or negative (NULLs not counted)."""
    return (bars.where(F.col("close") <= 0).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("invalid_rows")))


def null_profile(df: DataFrame, threshold: float = 5.0, columns=None) -> DataFrame:
    """NULLs per column in one pass, with a warning above ``threshold`` percent.

    The percentage is rounded half to even at 2 decimals from the exact
    ratio, and compared after rounding.  With no rows it is NULL.
    """
    cols = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                      for i, c in enumerate(cols)])
    stacked = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("p")).select("_rows", "p.*")
    pct = ratio_half_even(F.lit(10000) * F.col("null_count"),
                          F.when(F.col("_rows") > 0, F.col("_rows"))) / F.lit(100.0)
    return stacked.select(
        "column_name", F.col("null_count").cast("long"), pct.alias("null_pct"),
        F.coalesce(pct > F.lit(float(threshold)), F.lit(False)).alias("warning"))


FEED_COLUMNS = ("ticker", "company_name", "Date", "Open", "High", "Low", "Close", "Volume",
                "Dividends", "Stock_Splits", "extracted_at")


def duplicate_keys(feed: DataFrame) -> DataFrame:
    """Keys (ticker, trading day, run) delivered more than once in one run.

    ``copies`` counts the rows, ``surplus`` the rows beyond the first and
    ``versions`` the distinct rows among them (Spark's grouping treats NULL
    as equal to NULL and NaN as equal to NaN).  Two partial aggregates:
    exact repeats collapse map-side before any shuffle.
    """
    per_version = (feed.withColumn("date", trading_day("Date"))
                   .groupBy("ticker", "date", "extracted_at", *[c for c in FEED_COLUMNS
                                                                 if c not in ("ticker",
                                                                              "extracted_at")])
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_version.groupBy("ticker", "date", "extracted_at")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1)
            .select("ticker", "date", "extracted_at", "copies",
                    (F.col("copies") - 1).alias("surplus"), "versions"))


def _pct_half_even(part: int, whole: int) -> float:
    """``100 * part / whole`` rounded half to even at 2 decimals, exactly."""
    q, r = divmod(10000 * int(part), int(whole))
    if 2 * r > whole or (2 * r == whole and q % 2):
        q += 1
    return q / 100


def by_days(rows: DataFrame, *sums) -> DataFrame:
    """``sums`` for every 64 days of a ticker, with ``_surplus``: rows beyond the first of each (ticker, date).

    Each day sets its bit in a long, so that the days are counted without a group for each of them.
    """
    day = F.unix_date("date")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day.bitwiseAND(F.lit(63)))
    # rows without a date share one key
    keys = F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(1))
    return rows.groupBy("ticker", F.shiftright(day, 6).alias("_days")).agg(
        (F.count(F.lit(1)) - keys).alias("_surplus"), *sums)


def bar_warnings(bars: DataFrame, threshold: float = 5.0) -> dict[str, int]:
    """The warning-level checks on bars in one pass: bars with a close of
    zero or below, columns over ``threshold`` percent NULL, and surplus rows
    of repeated (ticker, date) keys.  Partial counts per ticker first, so the
    final single row only sums them."""
    cols = list(bars.columns)
    per_ticker = by_days(
        bars, F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("close") <= 0).alias("_bad"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null{i}") for i, c in enumerate(cols)])
    row = per_ticker.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_bad"), F.lit(0)).alias("invalid"),
        F.coalesce(F.sum("_surplus"), F.lit(0)).alias("surplus"),
        *[F.coalesce(F.sum(f"_null{i}"), F.lit(0)).alias(f"null{i}")
          for i in range(len(cols))]).first()
    rows = row["rows"]
    over = sum(1 for i in range(len(cols))
               if rows and _pct_half_even(row[f"null{i}"], rows) > threshold)
    return {"invalid_closes": int(row["invalid"]), "null_columns": over,
            "duplicate_keys": int(row["surplus"])}


def thin_series(features: DataFrame, min_rows: int = 50) -> DataFrame:
    """Tickers with fewer than ``min_rows`` feature rows; they stay in the data."""
    return (features.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") < min_rows))


def ticker_coverage(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"),
                                      F.min("date").alias("first_date"),
                                      F.max("date").alias("last_date"))


def dataset_summary(bars: DataFrame) -> DataFrame:
    """One row: bars, distinct tickers, date range and the sorted ticker list.

    Per-ticker partial counts first, so the final single row only gathers one
    entry per ticker (the list is as long as the universe, not the data).
    """
    per_ticker = ticker_coverage(bars)
    return per_ticker.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count("ticker").alias("tickers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.array_sort(F.collect_list("ticker")).alias("ticker_list"))


def stale_tickers(bars: DataFrame) -> DataFrame:
    """Tickers whose newest bar is older than the newest bar overall."""
    per_ticker = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    newest = bars.agg(F.max("date")).scalar()
    return (per_ticker.where(F.col("last_date") < newest)
            .select("ticker", "last_date",
                    F.datediff(newest, F.col("last_date")).alias("days_behind")))


def _universe_keys(universe: DataFrame, cols=("ticker",)) -> DataFrame:
    """Universe columns for a lookup; Spark broadcasts them when small."""
    return universe.select(*cols)


def unknown_tickers(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Tickers with bars but no universe entry of exactly the same string."""
    return ticker_coverage(bars).withColumnRenamed("rows", "bars").join(
        _universe_keys(universe), "ticker", "left_anti")


def _trim_fold(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def company_name_mismatches(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Tickers whose universe name differs from a name stamped on their bars.

    ``cosmetic`` is true when every difference vanishes after trimming white
    space and ignoring case.  Names are reduced to distinct (ticker, name)
    pairs before the per-ticker list is built.
    """
    names = (bars.select("ticker", "company_name").distinct().groupBy("ticker")
             .agg(F.array_sort(F.collect_list("company_name")).alias("feed_names")))
    dim = _universe_keys(universe, ("ticker", F.col("company_name").alias("universe_name")))
    joined = names.join(dim, "ticker", "inner")
    u = F.col("universe_name")
    return (joined.where(F.exists("feed_names", lambda n: ~n.eqNullSafe(u)))
            .select("ticker", "universe_name", "feed_names",
                    F.forall("feed_names", lambda n: _trim_fold(n) == _trim_fold(u))
                    .alias("cosmetic")))


# --- oracle SQL (DuckDB) ---------------------------------------------------

def _on_bars(query: str) -> str:
    return sq.with_ctes(BARS_CTE, query=query)


def _on_features(query: str) -> str:
    return sq.with_ctes(BARS_CTE, FEATURES_CTE, query=query)


_REQUIRED_VALUES = ", ".join(f"('{c}')" for c in FEED_REQUIRED)

INPUT_CHECK_SQL = f"""
WITH required(name) AS (VALUES {_REQUIRED_VALUES}),
present AS (SELECT lower(column_name) AS c FROM information_schema.columns
            WHERE table_name = 'price_feed'),
missing AS (SELECT coalesce(list_sort(list(name)), []) AS m FROM required
            WHERE lower(name) NOT IN (SELECT c FROM present)),
total AS (SELECT count(*) AS n FROM price_feed)
SELECT m AS missing_columns, n AS row_count, (len(m) > 0 OR n = 0) AS fatal
FROM missing, total"""

INVALID_CLOSES_SQL = _on_bars("""
SELECT ticker, count(*) AS invalid_rows FROM bars WHERE close <= 0 GROUP BY ticker""")

_BAR_COLUMNS = ("ticker", "company_name", "date", "open", "high", "low", "close", "volume",
                "dividends", "stock_splits", "extracted_at")

NULL_PROFILE_SQL = _on_bars(
    "SELECT column_name, null_count,\n"
    "  CASE WHEN n > 0 THEN round_even(10000.0 * null_count / n, 0) / 100 END AS null_pct,\n"
    "  coalesce(CASE WHEN n > 0 THEN round_even(10000.0 * null_count / n, 0) / 100 END > 5,"
    " false) AS warning\nFROM (\n" + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) AS n FROM bars" for c in _BAR_COLUMNS) + ")")

DUPLICATE_KEYS_SQL = """
WITH versions AS (
  SELECT ticker, TRY_CAST(substr("Date", 1, 10) AS DATE) AS date, extracted_at, count(*) AS n
  FROM price_feed
  GROUP BY ticker, company_name, "Date", "Open", "High", "Low", "Close", "Volume", "Dividends",
           "Stock_Splits", extracted_at
)
SELECT ticker, date, extracted_at, sum(n) AS copies, sum(n) - 1 AS surplus,
       count(*) AS versions
FROM versions GROUP BY ticker, date, extracted_at HAVING sum(n) > 1"""

THIN_SERIES_SQL = _on_features("""
SELECT ticker, count(*) AS rows FROM features GROUP BY ticker HAVING count(*) < 50""")

TICKER_COVERAGE_SQL = _on_bars("""
SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM bars GROUP BY ticker""")

DATASET_SUMMARY_SQL = _on_bars("""
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, min(date) AS first_date,
       max(date) AS last_date, list_sort(list(DISTINCT ticker)) AS ticker_list FROM bars""")

STALE_TICKERS_SQL = _on_bars("""
SELECT ticker, max(date) AS last_date,
       CAST(date_diff('day', max(date), (SELECT max(date) FROM bars)) AS INTEGER) AS days_behind
FROM bars GROUP BY ticker HAVING max(date) < (SELECT max(date) FROM bars)""")

UNKNOWN_TICKERS_SQL = _on_bars("""
SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
FROM bars WHERE ticker NOT IN (SELECT ticker FROM instruments) GROUP BY ticker""")

COMPANY_NAME_MISMATCHES_SQL = _on_bars(r"""
SELECT b.ticker, i.company_name AS universe_name,
  list_sort(list(DISTINCT b.company_name)) AS feed_names,
  bool_and(lower(regexp_replace(b.company_name, '^\s+|\s+$', '', 'g'))
           = lower(regexp_replace(i.company_name, '^\s+|\s+$', '', 'g'))) AS cosmetic
FROM bars b JOIN instruments i ON i.ticker = b.ticker
GROUP BY b.ticker, i.company_name
HAVING bool_or(b.company_name IS DISTINCT FROM i.company_name)""")


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Bars carrying a cash dividend or a split, the days on which providers
    re-adjust earlier prices; one row per (ticker, date)."""
    div, split = F.col("dividends"), F.col("stock_splits")
    return (bars.where((div != 0) | (split != 0))
            .select("ticker", "date", "close", "dividends", "stock_splits",
                    F.when((div != 0) & (split != 0), "dividend+split")
                    .when(split != 0, "split").otherwise("dividend").alias("action")))


def exchange_coverage(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Per exchange: listings in the universe, listings with bars, and the
    newest bar among them.  Both sides are reduced to one row per ticker
    before the join."""
    latest = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    listed = universe.select("ticker", "exchange")
    return (listed.join(latest, "ticker", "left").groupBy("exchange")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count("last_date").alias("listings_with_bars"),
                 F.max("last_date").alias("newest_bar")))


CORPORATE_ACTIONS_SQL = _on_bars("""
SELECT ticker, date, close, dividends, stock_splits,
  CASE WHEN dividends <> 0 AND stock_splits <> 0 THEN 'dividend+split'
       WHEN stock_splits <> 0 THEN 'split' ELSE 'dividend' END AS action
FROM bars WHERE dividends <> 0 OR stock_splits <> 0""")

EXCHANGE_COVERAGE_SQL = _on_bars("""
SELECT i.exchange, count(*) AS listings, count(l.last_date) AS listings_with_bars,
       max(l.last_date) AS newest_bar
FROM instruments i
LEFT JOIN (SELECT ticker, max(date) AS last_date FROM bars GROUP BY ticker) l
  ON l.ticker = i.ticker
GROUP BY i.exchange""")


def split_basis_breaks(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars still on the price basis from before a split.

    Providers adjust history for the splits known at fetch time.  A split
    at day s first arrives in run R; a bar dated before s whose newest
    fetch is older than R was never re-adjusted, so its prices sit on the
    old basis and returns jump at the split.  One row per split with such
    bars.  Splits are rare, so the join of bars to a ticker's splits pairs
    each bar with only a handful of events.
    """
    events = (feed.where(F.col("Stock_Splits").isNotNull() & ~F.isnan("Stock_Splits")
                         & (F.col("Stock_Splits") != 0))
              .groupBy("ticker", trading_day("Date").alias("split_date"))
              .agg(F.min("extracted_at").alias("split_seen_at"),
                   F.max_by("Stock_Splits", "extracted_at").alias("split_ratio")))
    stale = (bars.select("ticker", "date", "extracted_at").join(events, "ticker")
             .where((F.col("date") < F.col("split_date"))
                    & (F.col("extracted_at") < F.col("split_seen_at"))))
    return stale.groupBy("ticker", "split_date", "split_ratio", "split_seen_at").agg(
        F.count(F.lit(1)).alias("stale_bars"), F.min("date").alias("first_stale_date"),
        F.max("date").alias("last_stale_date"))


SPLIT_BASIS_BREAKS_SQL = _on_bars("""
SELECT b.ticker, e.split_date, e.split_ratio, e.split_seen_at, count(*) AS stale_bars,
       min(b.date) AS first_stale_date, max(b.date) AS last_stale_date
FROM bars b JOIN (
  SELECT ticker, TRY_CAST(substr("Date", 1, 10) AS DATE) AS split_date,
         min(extracted_at) AS split_seen_at, arg_max("Stock_Splits", extracted_at) AS split_ratio
  FROM price_feed
  WHERE "Stock_Splits" IS NOT NULL AND NOT (lower(CAST("Stock_Splits" AS VARCHAR)) LIKE '%nan')
    AND "Stock_Splits" <> 0
  GROUP BY 1, 2) e ON e.ticker = b.ticker
WHERE b.date < e.split_date AND b.extracted_at < e.split_seen_at
GROUP BY b.ticker, e.split_date, e.split_ratio, e.split_seen_at""")
