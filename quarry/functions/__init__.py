"""Scalar Column expressions shared by the jobs: parsing, casting, rounding, ratios."""

from quarry.functions.scalars import (
    blank_to_null,
    flag,
    half_away_round,
    lenient_date,
    lenient_double,
    lenient_int,
    lenient_long,
    month_start,
    nan_to_null,
    pct_change,
    release_year,
    safe_ratio,
)

__all__ = [
    "blank_to_null", "flag", "half_away_round", "lenient_date", "lenient_double",
    "lenient_int", "lenient_long", "month_start", "nan_to_null", "pct_change",
    "release_year", "safe_ratio",
]
