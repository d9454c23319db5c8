import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.functions import rounding as R


def test_half_even_and_half_away_differ_on_ties(spark):
    row = spark.range(1).select(
        R.half_even(F.lit(0.125), 2).alias("e"),
        R.value_rounded(F.lit(0.125), 3, 2).alias("a"),
        R.value_rounded(F.lit(-0.125), 3, 2).alias("an"),
        R.value_rounded(F.lit(0.125), 3, 2, "half_even").alias("x")).first()
    assert (row.e, row.a, row.an, row.x) == (0.12, 0.13, -0.13, 0.12)


def test_ratio_of_zero_denominator_is_null(spark):
    row = spark.range(1).select(R.ratio_half_away(F.lit(5), F.lit(0)).alias("a"),
                                R.ratio_half_even(F.lit(5), F.lit(0)).alias("e")).first()
    assert row.a is None and row.e is None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)
                          .filter(lambda d: d != 0)), min_size=1, max_size=30))
def test_exact_ratio_rounding_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(R.ratio_half_away(F.col("n"), F.col("d")).alias("a"),
                    R.ratio_half_even(F.col("n"), F.col("d")).alias("e")).collect()
    for (n, d), r in zip(pairs, got):
        q = Decimal(n) / Decimal(d)
        assert r.a == int(q.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        assert r.e == int(q.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def test_mean_of_ticks_is_exact(spark):
    # 0.0001 + 0.0002 averaged to 4 places is exactly 0.00015 -> half away 0.0002
    df = spark.createDataFrame([(0.0001,), (0.0002,)], "x double")
    row = df.agg(R.avg_rounded("x", 4, 4).alias("a"),
                 R.avg_rounded("x", 4, 4, "half_even").alias("e")).first()
    assert row.a == 0.0002 and row.e == 0.0002
    df2 = spark.createDataFrame([(0.0001,), (0.0004,)], "x double")
    assert df2.agg(R.avg_rounded("x", 4, 4, "half_even")).first()[0] == 0.0002


def test_negative_value_rounding_to_zero_keeps_its_sign(spark):
    df = spark.createDataFrame([(-0.0001,), (0.0001,)], "x double")
    row = df.agg(R.avg_rounded("x", 4, 2).alias("a")).first()
    assert row.a == 0.0 and math.copysign(1.0, row.a) == 1.0  # mean 0 exactly
    neg = spark.createDataFrame([(-0.0001,), (-0.0002,)], "x double")
    for mode in ("half_away", "half_even"):
        v = neg.agg(R.avg_rounded("x", 4, 2, mode)).first()[0]
        assert v == 0.0 and math.copysign(1.0, v) == -1.0
