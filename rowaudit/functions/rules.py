"""Cross-column rule flags and row-level check predicates.

A predicate here answers "does this row fail the rule?" as a never-NULL boolean
``Column``. The same predicate feeds a check's detail rows, its rollup count and
the per-row defect labels, so each rule is written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowaudit.functions.columns import col, days_between, is_blank, iso_date, present_double

PAY_TOLERANCE = 0.02


def pay_difference(actual: str | Column, hours: str | Column, rate: str | Column) -> Column:
    """``actual - (hours * rate)`` in unrounded doubles, NULL when an operand is NULL or NaN."""
    return present_double(actual) - (present_double(hours) * present_double(rate))


def expected_amount(hours: str | Column, rate: str | Column) -> Column:
    return present_double(hours) * present_double(rate)


def reconciles_flag(actual: str | Column, hours: str | Column, rate: str | Column,
                    tolerance: float = PAY_TOLERANCE) -> Column:
    """True when every operand is present and ``|actual - hours*rate| <= tolerance``; else False."""
    return F.coalesce(F.abs(pay_difference(actual, hours, rate)) <= F.lit(tolerance), F.lit(False))


def sequence_flag(earlier: str | Column, later: str | Column) -> Column:
    """True when both parse as ISO dates and ``later >= earlier``; else False."""
    return F.coalesce(iso_date(later) >= iso_date(earlier), F.lit(False))


# Row-level failure predicates. They are written so Catalyst can push their comparisons
# into the Parquet scan: a NULL result means "does not fail" (``where`` drops it and
# ``count_if`` does not count it), and ``flag`` turns one into a never-NULL column.
# Spark orders NaN above every number, so ``x < floor`` already excludes NaN, while
# ``x > high`` needs an explicit NaN test.


def flag(predicate: Column) -> Column:
    """A never-NULL boolean: NULL (an operand missing) becomes False."""
    return F.coalesce(predicate, F.lit(False))


def fails_missing(not_null: Sequence[str], not_blank: Sequence[str]) -> Column:
    """Any of ``not_null`` is NULL/NaN, or any of ``not_blank`` is NULL or only spaces (never NULL)."""
    parts = [col(c).isNull() | F.isnan(col(c)) for c in not_null]
    parts += [col(c).isNull() | flag(is_blank(c)) for c in not_blank]
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def fails_range(c: str | Column, low: float, high: float) -> Column:
    """Present value ``<= low`` or ``> high`` (valid range is ``(low, high]``); NaN passes."""
    v = col(c)
    return ((v <= F.lit(low)) | (v > F.lit(high))) & ~F.isnan(v)


def range_issue(c: str | Column, low: float, high: float,
                labels: tuple[str, str] = ("negative_or_zero", "exceeds_realistic_cap")) -> Column:
    v = present_double(c)
    return F.when(v <= F.lit(low), F.lit(labels[0])).when(v > F.lit(high), F.lit(labels[1]))


def fails_below(c: str | Column, floor: float) -> Column:
    """Present value strictly below ``floor``; NULL and NaN pass."""
    return col(c) < F.lit(floor)


def fails_reconcile(actual: str | Column, hours: str | Column, rate: str | Column,
                    tolerance: float = PAY_TOLERANCE) -> Column:
    """Every operand present and ``|actual - hours*rate| > tolerance``; missing operands pass."""
    return F.abs(pay_difference(actual, hours, rate)) > F.lit(tolerance)


def fails_sequence_text(earlier: str | Column, later: str | Column) -> Column:
    """Both non-NULL and ``later < earlier`` compared as text in binary order."""
    return col(later) < col(earlier)


def sequence_days(earlier: str | Column, later: str | Column) -> Column:
    """``later - earlier`` in days when both are valid ISO dates, else NULL."""
    return days_between(iso_date(later), iso_date(earlier))


def fails_allowed(c: str | Column, allowed: Sequence[str]) -> Column:
    """Non-NULL value that equals none of ``allowed`` exactly."""
    if any(v is None for v in allowed):
        raise ValueError("allowed values must not contain None: NOT IN with NULL is never true")
    return ~col(c).isin(list(allowed))
