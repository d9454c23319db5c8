"""Approximate return quantiles stay within the promised rank error."""

import math

from pyspark.sql import functions as F

from marketframe import jobs


def _ranks_held(values, x):
    """1-based ranks a value holds in sorted values (all of them, with ties)."""
    first = next(i for i, v in enumerate(values) if v == x) + 1
    last = len(values) - next(i for i, v in enumerate(reversed(values)) if v == x)
    return first, last


def test_quantiles_within_rank_error(spark, small_source):
    got = {r.ticker: r for r in jobs.approx_return_quantiles(spark, small_source).collect()}
    prices = jobs.Pipeline(spark, small_source).prices()
    series = (prices.where(F.col("daily_return_pct").isNotNull()).groupBy("ticker")
              .agg(F.array_sort(F.collect_list("daily_return_pct")).alias("v")).collect())
    assert {r.ticker for r in series} == set(got)
    for row in series:
        v = list(row.v)
        n = len(v)
        out = got[row.ticker]
        assert out.returns == n
        for q, x in ((0.05, out.p05), (0.5, out.p50), (0.95, out.p95)):
            target = math.ceil(q * n)
            lo, hi = math.floor(target - 0.01 * n), math.ceil(target + 0.01 * n)
            first, last = _ranks_held(v, x)
            assert first <= hi and last >= lo, (row.ticker, q, x, target)
