"""Every version of each bar, with the extraction runs it was valid for.

Any past report can be reproduced from it: ``bars_as_of`` gives the bars as they
were known after a given run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.bars import FEED_ROWS_CTE, normalized_feed, winner_order

_VALUES = ["company_name", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def bar_history(feed: DataFrame) -> DataFrame:
    """One row per version of a (ticker, date), from its first run to the next version's.

    Each run's best row is chosen as for the current bars.  Neighbouring runs with
    equal values (NULL equals NULL) are one version, and values that return after
    a change are a new one.  ``valid_to`` is NULL for the current version.

    All steps are windows over one sort per ticker, whose rows are bounded by
    the calendar once exact repeats are dropped.
    """
    rows = normalized_feed(feed.distinct()).where(F.col("date").isNotNull())
    _, *best_first = winner_order()
    by_run = Window.partitionBy("ticker").orderBy("date", "extracted_at", *best_first)
    in_order = Window.partitionBy("ticker").orderBy("date", "extracted_at")

    fetched = F.struct("date", "extracted_at")
    fetches = rows.withColumn("_before", F.lag(fetched).over(by_run)).where(~F.col("_before").eqNullSafe(fetched))
    values = F.struct("date", *_VALUES)
    versions = (fetches.withColumn("_before", F.lag(values).over(in_order))
                .where(~F.col("_before").eqNullSafe(values)))
    following = F.lead(fetched).over(in_order)
    return (versions.withColumn("_next", following)
            .select("ticker", "company_name", "date", *_VALUES[1:], F.col("extracted_at").alias("valid_from"),
                    F.when(F.col("_next.date") == F.col("date"), F.col("_next.extracted_at")).alias("valid_to")))


def bars_as_of(history: DataFrame, run: dt.datetime) -> DataFrame:
    """The bars as they were known after extraction run ``run``."""
    at = F.lit(run.isoformat(sep=" ")).cast("timestamp_ntz")
    current = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return history.where((F.col("valid_from") <= at) & current).drop("valid_from", "valid_to")


#: Oracle SQL (DuckDB) of the bar history.
BAR_HISTORY_SQL = "WITH " + FEED_ROWS_CTE.strip("\n") + """,
fetches AS (
  SELECT *, row(company_name, open, high, low, close, volume, dividends, stock_splits) AS vals
  FROM feed_rows WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date, extracted_at
            ORDER BY has_vol DESC, vol DESC, company_name DESC, open DESC, high DESC, low DESC,
                     close DESC, volume DESC, dividends DESC, stock_splits DESC) = 1
),
versions AS (
  SELECT * FROM fetches
  WINDOW by_run AS (PARTITION BY ticker, date ORDER BY extracted_at)
  QUALIFY row_number() OVER by_run = 1 OR vals IS DISTINCT FROM lag(vals) OVER by_run
)
SELECT ticker, company_name, date, open, high, low, close, volume, dividends, stock_splits,
       extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY ticker, date ORDER BY extracted_at) AS valid_to
FROM versions"""
