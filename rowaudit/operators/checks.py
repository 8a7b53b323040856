"""Checks: ``DataFrame -> DataFrame`` operators that return the offending rows.

Every operator is parameterised by column names and thresholds, so it works on any
table; the timesheet rule set in :mod:`rowaudit.preset` is one use of them. Only
``duplicate_keys`` and ``orphan_keys`` shuffle; the others are filters that run in
the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowaudit.functions import rules
from rowaudit.functions.columns import col, round2
from rowaudit.operators.joins import BROADCAST_MAX_ROWS, checked_broadcast, distinct_values, flag_held


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrence_count") -> DataFrame:
    """One row per key (NULLs grouped as a value) carried by more than one row, with its count.

    A ``groupBy`` rather than a window: hot keys are combined map-side before the shuffle.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def missing_required(df: DataFrame, not_null: Sequence[str], not_blank: Sequence[str],
                     keep: Sequence[str]) -> DataFrame:
    """Rows where a ``not_null`` column is NULL or NaN, or a ``not_blank`` column is NULL or spaces."""
    out = list(keep) + [c for c in list(not_blank) + list(not_null) if c not in keep]
    return df.where(rules.fails_missing(not_null, not_blank)).select(*out)


def out_of_range(df: DataFrame, column: str, low: float, high: float, keep: Sequence[str],
                 labels: tuple[str, str] = ("negative_or_zero", "exceeds_realistic_cap"),
                 label_name: str = "issue_type") -> DataFrame:
    """Rows whose present value lies outside ``(low, high]``, labelled by side. NULL/NaN pass."""
    return (df.where(rules.fails_range(column, low, high))
            .select(*keep, column, rules.range_issue(column, low, high, labels).alias(label_name)))


def above_cap(df: DataFrame, column: str, cap: float, keep: Sequence[str]) -> DataFrame:
    """Rows whose present value is greater than ``cap``."""
    return df.where((F.col(column) > F.lit(cap)) & ~F.isnan(F.col(column))).select(*keep, column)


def below_minimum(df: DataFrame, column: str, floor: float, keep: Sequence[str]) -> DataFrame:
    """Rows whose present value is strictly below ``floor``. NULL and NaN pass."""
    return df.where(rules.fails_below(column, floor)).select(*keep, column)


def reconcile(df: DataFrame, actual: str, hours: str | Column, rate: str | Column, keep: Sequence[str],
              tolerance: float = rules.PAY_TOLERANCE, expected_name: str = "expected_pay",
              variance_name: str = "variance", copy: Sequence[str] = ()) -> DataFrame:
    """Rows where ``|actual - hours*rate| > tolerance`` on unrounded doubles.

    Outputs the product and the signed difference, each rounded to two places.
    """
    d = rules.pay_difference(actual, hours, rate)
    return (df.where(rules.fails_reconcile(actual, hours, rate, tolerance))
            .select(*keep, *copy,
                    round2(rules.expected_amount(hours, rate)).alias(expected_name),
                    round2(d).alias(variance_name)))


def out_of_sequence(df: DataFrame, earlier: str, later: str, keep: Sequence[str],
                    days_name: str = "days_variance") -> DataFrame:
    """Rows whose ``later`` text sorts before ``earlier``; days between when both are ISO dates."""
    return (df.where(rules.fails_sequence_text(earlier, later))
            .select(*keep, earlier, later, rules.sequence_days(earlier, later).alias(days_name)))


def out_of_time_order(df: DataFrame, earlier: str | Column, later: str | Column, keep: Sequence[str],
                      days_name: str = "days_variance") -> DataFrame:
    """Rows whose ``later`` timestamp or date is strictly before ``earlier``; equal instants pass."""
    e, lt = col(earlier), col(later)
    return (df.where(lt < e)
            .select(*keep, F.datediff(F.to_date(lt), F.to_date(e)).cast("long").alias(days_name)))


def orphan_keys(df: DataFrame, lookup: DataFrame, on: str, lookup_column: str | None = None,
                keep: Sequence[str] = (), max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
                hot_rows: int | None = None) -> DataFrame:
    """Rows whose non-NULL ``on`` value equals no lookup value exactly (a left anti-join).

    NULL keys are filtered first: an anti-join would keep them. A lookup that grows with
    the data should pass ``hot_rows``: then only rows whose key may be missing are shuffled,
    and a key held by at least that many rows of ``df`` is spread over many tasks.
    """
    lookup_column = lookup_column or on
    marker = f"__{on}_lookup"
    out = list(keep) + ([on] if on not in keep else [])
    rows = df.where(F.col(on).isNotNull())
    if hot_rows is not None:
        return flag_held(rows.select(*out), on, lookup, lookup_column, marker, hot_rows).where(~F.col(marker)).select(*out)
    values = checked_broadcast(distinct_values(lookup, lookup_column, marker), max_broadcast_rows)
    return rows.join(values, F.col(on) == F.col(marker), "left_anti").select(*out)


def invalid_values(df: DataFrame, column: str, allowed: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value is not exactly one of ``allowed`` (case- and space-sensitive)."""
    return df.where(rules.fails_allowed(column, allowed)).select(*keep, column)
