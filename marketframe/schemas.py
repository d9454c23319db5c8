"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Provider rows as the extraction job lands them: one row per bar per run.
FEED = _struct(
    ("ticker", S), ("company_name", S), ("Date", S), ("Open", D), ("High", D),
    ("Low", D), ("Close", D), ("Volume", D), ("Dividends", D), ("Stock_Splits", D),
    ("extracted_at", TS),
)
FEED_REQUIRED = ("ticker", "company_name", "Date", "Open", "High", "Low", "Close", "Volume")
FEED_OPTIONAL = ("Dividends", "Stock_Splits", "extracted_at")

#: The universe: one row per listing.
INSTRUMENTS = _struct(("ticker", S), ("company_name", S), ("exchange", S),
                      ("country", S), ("sector", S))

FETCH_ERRORS = _struct(("error_id", L), ("extracted_at", TS), ("ticker", S),
                       ("error_kind", S), ("message", S), ("attempts", I))

LOAD_AUDIT = _struct(
    ("run_id", L), ("phase", S), ("run_timestamp", TS), ("rows_loaded", L),
    ("ticker_count", L), ("status", S), ("notes", S), ("duration_secs", D),
    ("failed_phase", S), ("failed_tickers", T.ArrayType(S)), ("source_through", TS),
)

#: Normalised daily bars: one row per (ticker, date).
BARS = _struct(
    ("ticker", S), ("company_name", S), ("date", DT), ("open", D), ("high", D),
    ("low", D), ("close", D), ("volume", L), ("dividends", D), ("stock_splits", D),
    ("extracted_at", TS),
)
BARS_REQUIRED = ("ticker", "company_name", "date", "open", "high", "low", "close", "volume")

INDICATOR_FIELDS = (
    ("daily_return_pct", D), ("ma_7", D), ("ma_21", D), ("ma_50", D),
    ("volatility_21", D), ("rsi_14", D), ("price_range", D), ("price_range_pct", D),
    ("volume_change_pct", D), ("cumulative_return_pct", D), ("above_ma50", I),
    ("rsi_zone", S), ("signal", S),
)

#: Bars plus indicators, run stamp and market attributes.
FEATURES = _struct(*[(f.name, f.dataType) for f in BARS.fields], *INDICATOR_FIELDS,
                   ("transformed_at", TS), ("country", S), ("exchange", S))
FEATURES_REQUIRED = BARS_REQUIRED + ("daily_return_pct", "ma_7", "ma_21", "ma_50",
                                     "volatility_21", "rsi_14")

#: The fact table ``stock_prices``: 25 columns, key (ticker, date).
STOCK_PRICES = _struct(
    *[(f.name, f.dataType) for f in BARS.fields if f.name != "extracted_at"],
    *INDICATOR_FIELDS, ("transformed_at", TS), ("loaded_at", TS),
)

#: The dimension table ``stock_metadata``: one row per ticker.
STOCK_METADATA = _struct(
    ("ticker", S), ("company_name", S), ("exchange", S), ("country", S), ("sector", S),
    ("first_date", DT), ("last_date", DT), ("total_records", L), ("avg_close", D),
    ("avg_volume", D), ("loaded_at", TS),
)

#: One row per refresh attempt.
ETL_AUDIT = _struct(
    ("run_id", L), ("phase", S), ("run_timestamp", TS), ("rows_loaded", L),
    ("tickers", T.ArrayType(S)), ("ticker_count", L), ("status", S), ("notes", S),
    ("duration_secs", D), ("failed_phase", S), ("failed_tickers", T.ArrayType(S)),
    ("source_through", TS),
)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
