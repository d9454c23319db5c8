"""Give every ticker one company name on all its bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def settle_names(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars with one ``company_name`` for each ticker; the name they came with is kept as ``landed_name``.

    It is the universe's name, and ``from_universe`` says so.  For tickers without one it
    is the name on the ticker's newest fetch, there the most frequent one, then the first
    in binary order.  No bar is dropped.
    """
    listed = universe.groupBy("ticker").agg(F.min("company_name").alias("listed_name"))
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("extracted_at"), F.desc("n"), "company_name")
    stamped = (bars.where("company_name is not null").groupBy("ticker", "extracted_at", "company_name").agg(F.count("*").alias("n"))
               .withColumn("at", F.row_number().over(newest_first)).where("at = 1").select("ticker", F.col("company_name").alias("own_name")))
    named = bars.withColumnRenamed("company_name", "landed_name").join(stamped, "ticker", "left").join(listed, "ticker", "left")
    settled = named.withColumns({"company_name": F.coalesce("listed_name", "own_name"), "from_universe": F.col("listed_name").isNotNull()})
    return settled.select(*bars.columns, "landed_name", "from_universe")


def name_changes(settled: DataFrame) -> DataFrame:
    """One row per ticker of ``settle_names``: its name, the other names on its bars and how many bars had one."""
    other = F.when(~F.col("landed_name").eqNullSafe(F.col("company_name")), F.col("landed_name"))
    return settled.groupBy("ticker").agg(
        F.max("company_name").alias("company_name"), F.bool_or("from_universe").alias("from_universe"),
        F.array_sort(F.collect_set(other)).alias("other_names"), F.count(other).alias("bars_renamed"))
