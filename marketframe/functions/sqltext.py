"""Text helpers for the oracle SQL kept beside each job (DuckDB dialect).

The oracle queries restate what each job returns in plain SQL over the
landed tables; tests run them in DuckDB and compare.  These helpers spell the
exact rounding rules once.
"""

from __future__ import annotations


def with_ctes(*fragments: str, query: str) -> str:
    """Join CTE fragments (``name AS (...)``) into one ``WITH`` query."""
    return "WITH " + ",".join(f.strip("\n") for f in fragments) + "\n" + query


def ticks(x: str, digits: int) -> str:
    return f"CAST(round_even({x} * {10 ** digits}, 0) AS BIGINT)"


def mean_half_away(x: str, in_digits: int, out_digits: int) -> str:
    """Exact mean of a column, rounded half away from zero (a negative mean
    rounding to zero gives -0.0)."""
    t = ticks(x, in_digits)
    d = f"(count({x}) * {10 ** (in_digits - out_digits)})"
    return (f"CASE WHEN count({x}) > 0 THEN sign(sum({t})) * CAST((2 * abs(sum({t})) + {d}) "
            f"// (2 * {d}) AS DOUBLE) / {float(10 ** out_digits)} END")


def round_half_away(x: str, in_digits: int, out_digits: int) -> str:
    """One value rounded exactly, half away from zero."""
    t = ticks(x, in_digits)
    d = 10 ** (in_digits - out_digits)
    return (f"sign({t}) * CAST((2 * abs({t}) + {d}) // {2 * d} AS DOUBLE) / "
            f"{float(10 ** out_digits)}")


def mean_half_even(x: str, in_digits: int, out_digits: int) -> str:
    """Exact mean rounded half to even, NULL when there are no values."""
    t = ticks(x, in_digits)
    d = 10 ** (in_digits - out_digits)
    return (f"CASE WHEN count({x}) > 0 THEN round_even(CAST(sum({t}) AS DOUBLE) / "
            f"(count({x}) * {d}), 0) / {float(10 ** out_digits)} END")
