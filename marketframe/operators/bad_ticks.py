"""Find bars whose close breaks with its neighbours, such as misplaced decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbours on each side, and how far a close may lie from their median: in median deviations, and as a share of it.
NEIGHBOURS, DEVIATIONS, SHARE = 10, 10, 0.1


def median(values: Column) -> Column:
    """The median of an array of numbers, the mean of the middle two if their number is even; NULL if there are none."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def mark_bad_ticks(bars: DataFrame) -> DataFrame:
    """Bars with ``bad``, ``expected_close`` and ``deviation_pct``.

    A bar is compared with the nearest ``NEIGHBOURS`` bars with a positive close on either
    side, and itself.  It is bad if its close isn't positive, or if it differs from their
    median by more than both limits.  A missing close is not bad.  Every bar carries a
    bounded list of neighbours, so a long series costs no more per bar than a short one.
    """
    close = F.when(F.col("close") > 0, F.col("close"))
    # lists run over the positive closes alone; the nearest one on each side hands its list to a bar
    good = Window.partitionBy("ticker", F.col("_close").isNotNull()).orderBy("date")
    ticker = Window.partitionBy("ticker")
    earlier = ticker.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    later = ticker.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = bars.withColumn("_close", close).withColumns({
        "_up_to": F.when(F.col("_close").isNotNull(), F.collect_list("_close").over(good.rowsBetween(1 - NEIGHBOURS, 0))),
        "_from": F.when(F.col("_close").isNotNull(), F.collect_list("_close").over(good.rowsBetween(0, NEIGHBOURS - 1)))})
    none = F.array().cast("array<double>")
    own = F.when(F.col("_close").isNotNull(), F.array("_close")).otherwise(none)
    rows = rows.withColumn("_near", F.concat(F.coalesce(F.last("_up_to", True).over(earlier), none), own,
                                             F.coalesce(F.last("_from", True).over(later), none)))
    rows = rows.withColumn("expected_close", median(F.col("_near")))
    off = F.abs(F.col("close") - F.col("expected_close"))
    spread = median(F.transform("_near", lambda x: F.abs(x - F.col("expected_close"))))
    bad = (F.col("close") <= 0) | ((off > DEVIATIONS * spread) & (off > SHARE * F.col("expected_close")))
    return rows.withColumns({
        "bad": F.coalesce(bad, F.lit(False)), "deviation_pct": 100 * (F.col("close") / F.col("expected_close") - 1)}).drop(
        "_close", "_up_to", "_from", "_near")
