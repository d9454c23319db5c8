"""Exact rounding.

Two rules are in use.  Indicator columns round half to even (``half_even``),
the way NumPy and pandas round.  Report aggregates round half away from zero
on the exact decimal value (``mean_half_away``), the way SQL ``ROUND`` does.

Prices and indicators carry at most four decimals, so they are summed as
integer ticks (``ticks``): sums of ticks are exact, and a mean is rounded from
the exact ratio ``sum / n`` with integer arithmetic instead of a float average
whose last digit depends on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def half_even(col: Column | str, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals (NumPy's rule)."""
    scale = float(10 ** digits)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def ticks(col: Column | str, digits: int = 4) -> Column:
    """A value with at most ``digits`` decimals as an exact long count of units."""
    return F.rint(_c(col) * F.lit(float(10 ** digits))).cast("long")


def _div(n: Column, d: Column) -> Column:
    """Integer division truncating toward zero."""
    return F.call_function("div", n, d)


def ratio_half_away(num: Column, den: Column) -> Column:
    """Round the exact ratio of two longs half away from zero to a long.

    NULL when the denominator is 0 or NULL.
    """
    sign = F.when(num * F.signum(den) < 0, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    a, b = F.abs(num), F.abs(den)
    return F.when(b != 0, sign * _div(F.lit(2) * a + b, F.lit(2) * b))


def ratio_half_even(num: Column, den: Column) -> Column:
    """Round the exact ratio of two longs half to even to a long.

    NULL when the denominator is 0 or NULL.
    """
    neg = F.signum(den) < 0
    n = F.when(neg, -num).otherwise(num)
    d = F.abs(den)
    r = F.pmod(n, d)
    q = _div(n - r, d)
    up = (F.lit(2) * r > d) | ((F.lit(2) * r == d) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(d != 0, q + F.when(up, F.lit(1)).otherwise(F.lit(0)))


def _scaled(q: Column, negative: Column, digits: int) -> Column:
    """``q / 10^digits`` as a double; a negative value that rounds to zero
    is -0.0, as floating-point and decimal rounding both give it."""
    return F.when((q == 0) & negative, F.lit(-0.0)).otherwise(q / F.lit(float(10 ** digits)))


def ratio_rounded(num: Column, den: Column, digits: int, mode: str = "half_away") -> Column:
    """The exact ratio of two longs in units of ``10^-digits``, rounded, as a
    double with ``digits`` decimals.  NULL when the denominator is 0."""
    fn = ratio_half_away if mode == "half_away" else ratio_half_even
    return _scaled(fn(num, den), (num * F.signum(den)) < 0, digits)


def mean_rounded(tick_sum: Column, count: Column, in_digits: int, out_digits: int,
                 mode: str = "half_away") -> Column:
    """Round the exact mean ``tick_sum / count`` of values with ``in_digits``
    decimals (given as a sum of ticks) to ``out_digits`` decimals.

    ``mode`` is ``"half_away"`` (SQL ``ROUND``) or ``"half_even"`` (NumPy).
    NULL when ``count`` is 0.
    """
    if out_digits > in_digits:
        raise ValueError("out_digits must not exceed in_digits")
    den = count.cast("long") * F.lit(10 ** (in_digits - out_digits)).cast("long")
    return ratio_rounded(tick_sum.cast("long"), den, out_digits, mode)


def value_rounded(col: Column | str, in_digits: int, out_digits: int,
                  mode: str = "half_away") -> Column:
    """Round a single stored value exactly (a mean of one)."""
    return mean_rounded(ticks(col, in_digits), F.lit(1), in_digits, out_digits, mode)


def avg_rounded(col: Column | str, in_digits: int, out_digits: int,
                mode: str = "half_away") -> Column:
    """Aggregate: exact mean of a column, NULLs skipped, rounded as asked.

    NULL when every value is NULL.
    """
    t = ticks(col, in_digits)
    return mean_rounded(F.sum(t), F.count(t), in_digits, out_digits, mode)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _c(col)
    return F.when(~F.isnan(c), c)
