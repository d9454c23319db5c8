"""Stored features that follow the bars table change by change.

The store remembers from which version of each month's bars its rows were derived.
An update compares these months with their present versions.  It derives a row anew
only if one of the bars that its indicators look back on has changed, and writes only
the months that hold such rows.  One log entry then makes rows and memory current
together, so an update that stopped is simply done again.

A version of the bars that the store still refers to must not be cleaned up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.rounding import half_even
from marketframe.operators.indicators import MA_WINDOWS, add_indicators, add_market, run_stamp
from marketframe.plans.upsert import read_months
from marketframe.sources import versions

#: A row looks back on so many bars before its own.
REACH = max(MA_WINDOWS) - 1
#: Bars are read from this many months before the first change; tickers with fewer than ``REACH`` bars there are read whole.
NEAR_MONTHS = 4
STORED = schemas._struct(*[(f.name, f.dataType) for f in schemas.FEATURES.fields if f.name not in ("country", "exchange")])
FIRST = schemas._struct(("ticker", schemas.S), ("first_date", schemas.DT), ("first_close", schemas.D))


def _month(date) -> str:
    return F.date_format(date, "yyyy-MM")


def read_features(spark: SparkSession, store: str, universe: DataFrame) -> DataFrame:
    """The stored features with each ticker's present country and exchange."""
    return add_market(_stored(spark, versions.current(spark, store)), universe).select(*schemas.names(schemas.FEATURES))


def _stored(spark: SparkSession, parts: dict[str, str], months=None) -> DataFrame:
    folders = [f for part, f in parts.items() if f and part.startswith("features/") and (months is None or part[9:] in months)]
    return spark.read.schema(STORED).parquet(*folders) if folders else spark.createDataFrame([], STORED)


def _first_bars(spark: SparkSession, parts: dict[str, str], changed: DataFrame) -> DataFrame:
    """Every ticker's first bar, and whether the changes replaced it."""
    known = spark.read.schema(FIRST).parquet(parts["first"]) if "first" in parts else spark.createDataFrame([], FIRST)
    both = known.withColumn("known", F.lit(True)).union(changed.select("ticker", "date", "close", F.lit(False)))
    # of two versions of one bar the changed one counts
    first = F.min_by(F.struct("first_close", "known"), F.struct("first_date", "known")).alias("bar")
    old = F.max(F.when(F.col("known"), F.struct("first_close"))).alias("old")
    return both.groupBy("ticker").agg(F.min("first_date").alias("first_date"), first, old).select(
        "ticker", "first_date", F.col("bar.first_close").alias("first_close"),
        (~F.col("bar.known") & ~F.col("old.first_close").eqNullSafe(F.col("bar.first_close"))).alias("replaced"))


def update_features(spark: SparkSession, bars_table: str, store: str, universe: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Bring the stored features up to the bars table (see ``marketframe.plans.upsert``); return them.

    The result equals ``compute_features`` over all its bars, except that
    ``transformed_at`` is when a row was last derived.
    """
    bars, parts = versions.current(spark, bars_table), versions.current(spark, store)
    known = {part[5:]: folder for part, folder in parts.items() if part.startswith("bars/")}
    months = [m for m in bars if bars[m] != known.get(m)]
    if months:
        # every bar of a month that the store has never seen is new; only the others are compared
        fresh, seen = [m for m in months if m not in known], [m for m in months if m in known]
        folder = versions.new_folder(store)
        (read_months(spark, [bars[m] for m in seen]).subtract(read_months(spark, [known[m] for m in seen]))
         .write.parquet(f"{folder}/changed"))
        revised = spark.read.schema(schemas.BARS).parquet(f"{folder}/changed")
        changed = revised.unionByName(read_months(spark, [bars[m] for m in fresh]))
        _first_bars(spark, parts, changed).write.parquet(f"{folder}/first")
        first = spark.read.parquet(f"{folder}/first")
        _derive(spark, bars, fresh, revised, changed, first, run_ts).write.parquet(f"{folder}/derived")
        derived = spark.read.parquet(f"{folder}/derived")
        touched = [r[0] for r in derived.select(_month("date")).distinct().collect()]
        kept = _stored(spark, parts, touched).join(derived.select("ticker", "date"), ["ticker", "date"], "left_anti")
        rows = kept.unionByName(derived.where("daily_return_pct is not null")).withColumn("month", _month("date"))
        (rows.repartitionByRange("month", "ticker").sortWithinPartitions("month", "ticker", "date")
         .write.partitionBy("month").parquet(f"{folder}/features"))
        filled = {r[0] for r in rows.select("month").distinct().collect()}
        versions.commit(spark, store, {
            "first": f"{folder}/first", **{f"bars/{m}": bars[m] for m in months},
            **{f"features/{m}": f"{folder}/features/month={m}" if m in filled else "" for m in touched}})
    return read_features(spark, store, universe)


def _derive(spark: SparkSession, bars: dict[str, str], fresh: list[str], revised: DataFrame, changed: DataFrame,
            first: DataFrame, run_ts) -> DataFrame:
    """The rows that depend on changed bars, those without a return included.

    Changed bars are all those of the ``fresh`` months and the ``revised`` ones of the others.
    """
    since = changed.groupBy("ticker").agg(F.min("date").alias("since"))
    start = since.agg(F.date_format(F.add_months(F.min("since"), -NEAR_MONTHS), "yyyy-MM")).first()[0] or ""
    near = read_months(spark, [f for m, f in bars.items() if m >= start])
    older = read_months(spark, [f for m, f in bars.items() if m < start])
    asked = first.join(since, "ticker")
    # too few bars before the change, or a new base for all cumulative returns
    held = near.join(since, "ticker").groupBy("ticker").agg(F.count_if(F.col("date") < F.col("since")).alias("held"))
    whole = asked.join(held, "ticker", "left").where(
        (F.col("first_date") < F.lit(f"{start}-01").cast("date")) & (F.col("replaced") | (F.coalesce("held", F.lit(0)) < REACH)))
    rows = read_months(spark, [f for m, f in bars.items() if m >= start and m not in fresh])
    if start:
        rows = rows.unionByName(older.join(whole.select("ticker"), "ticker", "left_semi"))
    marks = revised.select("ticker", "date", F.lit(True).alias("changed"))
    added = read_months(spark, [bars[m] for m in fresh]).withColumn("changed", F.lit(True))
    rows = rows.join(marks, ["ticker", "date"], "left").unionByName(added).join(asked.drop("since"), "ticker")
    reach = Window.partitionBy("ticker").orderBy("date").rowsBetween(-REACH, 0)
    rows = add_indicators(rows.withColumn("dirty", F.col("replaced") | F.coalesce(F.max("changed").over(reach), F.lit(False))))
    cumulative = half_even(F.lit(100.0) * (F.try_divide("close", "first_close") - F.lit(1.0)), 4)
    return rows.where("dirty").withColumns({"cumulative_return_pct": cumulative, "transformed_at": run_stamp(run_ts)}).select(
        *schemas.names(STORED))
