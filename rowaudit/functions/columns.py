"""Column expressions shared by every rule.

Each helper returns a ``Column`` built from Spark's own functions, so rules stay
inside whole-stage code generation and never leave the JVM.

Three NULL policies meet here and must not be mixed up:

* checks let a missing operand pass (``present_double`` returns NULL for NaN, and
  a comparison against NULL is not true, so ``where`` drops the row);
* rule flags turn a missing operand into ``False`` (``coalesce(..., False)``);
* expectations drop missing values from the denominator (``is_missing``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO calendar date written as text: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_double(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL (NaN means missing)."""
    c = col(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def is_missing_double(c: str | Column) -> Column:
    """True for NULL or NaN. Never NULL."""
    c = col(c).cast("double")
    return c.isNull() | F.isnan(c)


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """Missing means NULL, and also NaN for floating-point columns."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return is_missing_double(c)
    return col(c).isNull()


def is_blank(c: str | Column) -> Column:
    """'' or only ASCII spaces. NULL gives NULL; tabs and other white space are content."""
    return F.rtrim(col(c)) == F.lit("")


def iso_date(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD`` text into a date; anything else, impossible days included, is NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later`` as a long; NULL if either is NULL."""
    return F.datediff(later, earlier).cast("long")


def round2(c: Column) -> Column:
    """Round to two decimals, half away from zero, on the value's shortest decimal form."""
    return F.round(c, 2)


def exact_total(c: str | Column, decimals: int = 6) -> Column:
    """Aggregate: the sum of present values, rounded half away from zero, whatever order they come in.

    Doubles add up differently in another order. Here each is taken at its shortest decimal
    form, to twelve places, and these are added exactly. Only a group with a value of 10^26 or
    more, which has no such form, is added in doubles.
    """
    value = present_double(c)
    exact = value.try_cast("decimal(38,12)")
    rounded = F.round(F.sum(exact), decimals).cast("double")
    return F.when(F.count_if(value.isNotNull() & exact.isNull()) > 0, F.round(F.sum(value), decimals)).otherwise(rounded)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start_micros(d: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in doubles, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Division first, then times 100, as the published percentages are computed."""
    return safe_ratio(numerator, denominator) * F.lit(100.0)
