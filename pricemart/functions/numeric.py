"""Exact money and ratio arithmetic.

Reports keep sums as integer cents and counts, and round the exact ratio once, here, so that
the result does not depend on floating-point summation order or on how many executors added
the partial sums. Two rounding rules are in use: half away from zero (the SQL reports) and
half to even (the exported BI reports).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_UP = "half_up"
HALF_EVEN = "half_even"

_EXACT = "decimal(38,0)"


def cents(price: Column | str) -> Column:
    """A decimal(10,2) price as a whole number of cents (bigint)."""
    col = F.col(price) if isinstance(price, str) else price
    return (col * 100).cast("bigint")


def _floor_div(a: Column, b: Column) -> Column:
    """Floor division of two non-negative whole decimals, exact for any magnitude."""
    return (a - a % b) / b


def round_ratio(numerator: Column, denominator: Column, digits: int, mode: str = HALF_UP) -> Column:
    """``numerator / denominator`` rounded to ``digits`` decimals, as a double.

    Both operands are integer columns; the ratio is never formed in floating point. The
    quotient and remainder of the scaled numerator decide the rounding, so ties are exact:
    with HALF_UP 40005/1000 gives 40.01, with HALF_EVEN it gives 40.0. Signs are handled
    symmetrically (ties of negative ratios round away from zero or to even, never towards
    positive infinity). A null or zero denominator gives null.
    """
    num = numerator.cast(_EXACT)
    den = denominator.cast(_EXACT)
    scaled = F.abs(num) * F.lit(10**digits).cast(_EXACT)
    den_abs = F.abs(den)
    q = _floor_div(scaled, den_abs).cast(_EXACT)
    r = (scaled % den_abs).cast(_EXACT)
    if mode == HALF_UP:
        bump = (r * 2) >= den_abs
    elif mode == HALF_EVEN:
        bump = ((r * 2) > den_abs) | (((r * 2) == den_abs) & ((q % 2) == 1))
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    magnitude = q + F.when(bump, 1).otherwise(0)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10**digits))
    )


def percent(part: Column, whole: Column, digits: int, mode: str = HALF_UP) -> Column:
    """``100 * part / whole`` rounded exactly to ``digits`` decimals."""
    return round_ratio(part.cast(_EXACT) * 100, whole, digits, mode)


def mean_price(sum_cents: Column, n: Column, digits: int = 2, mode: str = HALF_UP) -> Column:
    """Mean price in currency units from a sum of cents and a count, rounded exactly."""
    return round_ratio(sum_cents, n.cast(_EXACT) * 100, digits, mode)


def exact_mean(sum_cents: Column, n: Column) -> Column:
    """Unrounded mean price in currency units: the double nearest to sum_cents / (100 n)."""
    return sum_cents.cast("double") / (n.cast("double") * F.lit(100.0))


def round_double(value: Column, digits: int, mode: str = HALF_EVEN) -> Column:
    """Round a double that is not an exact ratio of integers (e.g. a standard deviation)."""
    if mode == HALF_EVEN:
        return F.bround(value, digits)
    return F.round(value, digits)


def sql_round_ratio(numerator: str, denominator: str, digits: int, mode: str = HALF_UP) -> str:
    """The same exact rounding as ``round_ratio``, as a portable SQL expression (DuckDB)."""
    n = f"CAST(({numerator}) AS HUGEINT)"
    d = f"CAST(({denominator}) AS HUGEINT)"
    scale = 10**digits
    q = f"((abs({n}) * {scale}) // abs({d}))"
    r = f"((abs({n}) * {scale}) % abs({d}))"
    if mode == HALF_UP:
        bump = f"(2 * {r} >= abs({d}))"
    elif mode == HALF_EVEN:
        bump = f"(2 * {r} > abs({d}) OR (2 * {r} = abs({d}) AND {q} % 2 = 1))"
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    magnitude = f"({q} + CASE WHEN {bump} THEN 1 ELSE 0 END)"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL "
        f"ELSE CAST(sign({n}) * sign({d}) * {magnitude} AS DOUBLE) / {scale} END)"
    )
