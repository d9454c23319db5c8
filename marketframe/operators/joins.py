"""Joins against the universe and the per-ticker dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join a dimension read from storage onto facts.

    No broadcast hint: Spark broadcasts the dimension only when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
    execution re-checks the real size at run time).  Beyond it the join is a
    sort-merge join, and because facts coming out of the per-ticker windows
    are already hash-partitioned by ticker, only the dimension is shuffled.
    """
    return facts.join(dim, key, how)


def with_attributes(summary: DataFrame, universe: DataFrame,
                    columns=("exchange", "country", "sector"),
                    default: str = "Unknown") -> DataFrame:
    """Look up market attributes; a missing ticker or NULL value reads
    ``default``."""
    dim = universe.select("ticker", *[F.col(c).alias(f"_u_{c}") for c in columns])
    joined = lookup_join(summary, dim, "ticker")
    return joined.withColumns(
        {c: F.coalesce(F.col(f"_u_{c}"), F.lit(default)) for c in columns}
    ).drop(*[f"_u_{c}" for c in columns])


def latest_per_ticker(prices: DataFrame) -> DataFrame:
    """Each ticker's own most recent row (its largest date), not the rows of
    the global last date, so tickers whose data stops early keep theirs.

    A per-ticker ``row_number`` over the date; Spark plans it as a grouped
    window limit, so only one row per ticker survives the window sort.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return (prices.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def with_trading_days(prices: DataFrame, name: str = "trading_days") -> DataFrame:
    """Attach each ticker's number of rows."""
    return prices.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy("ticker")))


def one_row_per_ticker(metadata: DataFrame) -> DataFrame:
    """The dimension reduced to each ticker's newest name.

    A ticker whose company was renamed has one dimension row per name; the row
    with the latest bar stands for the ticker (the last name in alphabetical
    order if several end on that day).
    """
    w = Window.partitionBy("ticker").orderBy(F.col("last_date").desc_nulls_last(), F.col("company_name").desc_nulls_last())
    return metadata.withColumn("_name_rank", F.row_number().over(w)).where("_name_rank = 1").drop("_name_rank")


def with_metadata(prices: DataFrame, metadata: DataFrame, columns) -> DataFrame:
    """Inner join of fact rows to their ticker's dimension columns; the number of
    fact rows never grows.

    Both sides are per-ticker derived tables; adaptive execution turns the
    join into a broadcast when the dimension's runtime size is small.
    """
    dim = one_row_per_ticker(metadata).select("ticker", *[F.col(c).alias(c) for c in columns])
    return prices.join(dim, "ticker", "inner")
