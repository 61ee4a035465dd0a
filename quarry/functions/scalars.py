"""Column expressions.  All are JVM-side built-ins, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent text: "12", "-3.5", ".5", "12e3".  Anything else
# ("N/A", "1,204", "", "1.5d", "Infinity") is not a number for our readers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col) -> Column:
    """'' becomes NULL; other text is kept exactly (no trimming)."""
    c = _c(col)
    return F.when(c != F.lit(""), c)


def lenient_double(col) -> Column:
    """Decimal or exponent text as a double; any other text gives NULL."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def _rounded_integral(col, target: str) -> Column:
    c = _c(col)
    whole = c.try_cast(target)
    # Fractional or exponent text is rounded half away from zero on its value.
    via_decimal = F.round(c.try_cast("decimal(38,10)"), 0).try_cast(target)
    via_double = F.round(c.try_cast("double"), 0).try_cast(target)
    return (F.when(c.rlike(INTEGER_PATTERN), whole)
            .when(c.rlike(NUMBER_PATTERN), F.coalesce(via_decimal, via_double)))


def lenient_int(col) -> Column:
    """Text that reads as a number, rounded half away from zero, as int; else NULL."""
    return _rounded_integral(col, "int")


def lenient_long(col) -> Column:
    """As lenient_int, as bigint."""
    return _rounded_integral(col, "bigint")


def lenient_date(col) -> Column:
    """Date of 'YYYY-MM-DD...' text; NULL when unreadable."""
    c = _c(col)
    return F.when(c.rlike(DATE_PREFIX_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def month_start(col) -> Column:
    """First day of a 'YYYY-MM' month text (strict: bad text raises under ANSI)."""
    return F.to_date(F.concat(_c(col), F.lit("-01")), "yyyy-MM-dd")


def flag(col, true_value: str) -> Column:
    """Case-sensitive token test; NULL stays NULL."""
    return _c(col) == F.lit(true_value)


def nan_to_null(col) -> Column:
    """NaN becomes NULL so that comparisons and means treat it as missing."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def half_away_round(col, digits: int) -> Column:
    """Round half away from zero on the double value.

    Scaling first and rounding to a whole number makes the tie decision on the
    binary product, so 0.07125 (stored as 0.0712499...) rounds to 0.0712.
    """
    c = _c(col)
    if digits == 0:
        return F.round(c, 0)
    scale = float(10 ** digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(num, den) -> Column:
    """num / den in floating point; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_c(num).cast("double"), F.when(_c(den) != 0, _c(den).cast("double")))


def pct_change(current, prior, digits: int | None = 2) -> Column:
    """(current / prior - 1) * 100, NULL for a zero or missing prior."""
    value = (safe_ratio(current, prior) - F.lit(1.0)) * F.lit(100.0)
    return value if digits is None else half_away_round(value, digits)


def release_year(col) -> Column:
    """Integer before the first '-' of a release date text; NULL unless all digits."""
    head = F.split_part(_c(col), F.lit("-"), F.lit(1))
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))
