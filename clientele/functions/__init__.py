"""Column expressions shared by the operators."""

from clientele.functions.columns import (
    elapsed_days,
    exact_price,
    half_even,
    half_up,
    quintile_bucket,
    ratio_or_zero,
)

__all__ = [
    "elapsed_days",
    "exact_price",
    "half_even",
    "half_up",
    "quintile_bucket",
    "ratio_or_zero",
]
