"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four distance-from-home bands of a release, shortest first.
BANDS = ("0", "(0, 10)", "[10, 100)", "100+")
LONG_BAND = "100+"

# A plain decimal or scientific number, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INT_LOW = -2147483649.0
_INT_HIGH = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def polygon_level_int(c: Column | str) -> Column:
    """Text polygon level as an int.

    The text (outer spaces ignored) must be a plain number; it is
    truncated toward zero. Non-numeric text, NaN and values outside the
    int range give null, so '2', '2.0', '2.9' and ' 2' all give 2.
    """
    text = F.trim(_col(c))
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    in_range = (number > F.lit(_INT_LOW)) & (number < F.lit(_INT_HIGH))
    return F.when(in_range, number.cast("int"))


def strict_date(c: Column | str) -> Column:
    """Date from text that is exactly YYYY-MM-DD and names a real day, else null.

    The pattern fixes the shape; Spark's date cast then rejects days that
    do not exist (such as 2024-02-30).
    """
    text = _col(c)
    return F.when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def release_date(file_name: Column | str) -> Column:
    """The release date written inside a release file name (first YYYY-MM-DD in it), null if it is no real day."""
    return F.regexp_extract(_col(file_name), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def usable_fraction(c: Column | str) -> Column:
    """True when a band fraction is neither null nor NaN."""
    value = _col(c)
    return value.isNotNull() & ~F.isnan(value)


def positive_fraction(c: Column | str, floor: float = 0.0) -> Column:
    """True when a band fraction is a real number strictly above ``floor``.

    ``NaN > 0`` is true in Spark, so NaN is excluded explicitly; null fails.
    """
    value = _col(c)
    return (value > F.lit(floor)) & ~F.isnan(value)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def spread_beyond_rounding(low: Column, high: Column) -> Column:
    """True when two extremes of a series differ by more than the rounding error of its values."""
    return (high - low) > F.lit(1e-12) * F.greatest(F.abs(low), F.abs(high))


def varies(c: Column | str) -> Column:
    """Aggregate: true when the values of a group are not all the same number, rounding aside."""
    return spread_beyond_rounding(F.min(_col(c)), F.max(_col(c)))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; null for fewer than two pairs or a constant side."""
    x, y = _col(x), _col(y)
    paired = x.isNotNull() & y.isNotNull()
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(varies(F.when(paired, x)) & varies(F.when(paired, y)), r)


def file_last_segment(c: Column | str) -> Column:
    """Text after the last '/', the whole text when there is none."""
    return F.substring_index(_col(c), "/", -1)
