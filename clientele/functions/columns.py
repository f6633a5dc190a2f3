"""Scalar column expressions: money, elapsed time, quintile buckets, rounding.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.schemas import PRICE_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_price(price: Column | str = "price") -> Column:
    """A raw double price as decimal(18,4), rounded half up; null for null, NaN or overflow."""
    p = _col(price)
    return F.when(~F.isnan(p), p).try_cast(PRICE_TYPE)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Unlike ``datediff`` this does not count calendar boundaries: 23:00 to 01:00
    the next day is 0 days.
    """
    return F.timestamp_diff("DAY", _col(start), _col(end))


def quintile_bucket(position: Column | str, total: Column | str) -> Column:
    """The quintile (1..5) of 1-based position r among n, with interpolated edges.

    bucket = max(1, ceil(5 (r - 1) / (n - 1))), and 1 when n = 1, computed in
    integers so that it is exact.
    """
    r = _col(position).cast("long")
    n = _col(total).cast("long")
    return (
        F.when(n <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1), int_div(5 * (r - 1) + n - 2, n - 1).cast("int")))
        .cast("int")
    )


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division rounded toward zero, exact for any long values."""
    return F.call_function("div", _col(numerator), _col(denominator))


def half_up(value: Column | str, places: int) -> Column:
    """Round half away from zero, the serving tables' rounding."""
    return F.round(_col(value), places)


def half_even(value: Column | str, places: int) -> Column:
    """Round half to even, the rounding of the narrative metrics."""
    return F.bround(_col(value), places)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")),
        F.lit(0.0),
    )


def _unscaled(total: Column, scale: int, extra_digits: int) -> Column:
    """total x 10^(scale + extra_digits) as an exact decimal(38,0)."""
    return (total.cast(f"decimal(38,{scale})") * F.lit(10 ** (scale + extra_digits))).cast("decimal(38,0)")


def exact_mean_half_up(total: Column | str, count: Column | str, scale: int, places: int,
                       multiplier: int = 1) -> Column:
    """mean = multiplier x total / count, rounded half away from zero to ``places``.

    ``total`` is an exact sum with ``scale`` decimal places. The quotient is
    rounded once, in integers, so no intermediate rounding can move it across a
    half. Null when count is 0.
    """
    t, n = _col(total), _col(count).cast("decimal(38,0)")
    numerator = _unscaled(t * F.lit(multiplier), scale, places)
    denominator = n * F.lit(10 ** scale)
    magnitude = int_div(2 * F.abs(numerator) + denominator, 2 * denominator)
    signed = F.when(numerator < 0, -magnitude).otherwise(magnitude).cast("decimal(38,0)")
    value = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(n > 0, value)


def exact_mean_half_even(total: Column | str, count: Column | str, scale: int, places: int) -> Column:
    """mean = total / count rounded half to even to ``places``, as a double; null when count is 0."""
    t, n = _col(total), _col(count).cast("decimal(38,0)")
    numerator = _unscaled(t, scale, places)
    denominator = n * F.lit(10 ** scale)
    a = F.abs(numerator)
    q = int_div(a, denominator).cast("decimal(38,0)")
    twice_rest = 2 * (a - q * denominator)
    up = (twice_rest > denominator) | ((twice_rest == denominator) & (F.pmod(q, F.lit(2)) == 1))
    magnitude = F.when(up, q + 1).otherwise(q)
    signed = F.when(numerator < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10 ** places)))
