"""The timesheet rule set: column names, thresholds, check names and titles.

This is the only module that names timesheet columns. Each of the eight checks is
defined once here and feeds its detail rows, its rollup count, the per-row defect
labels and the findings digest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowaudit.functions import rules
from rowaudit.functions.columns import round2
from rowaudit.operators import checks
from rowaudit.operators.joins import flag_membership

# The thirteen content columns of a timesheet, in file and table order.
TIMESHEET_COLUMNS = (
    "record_id", "employee_id", "employee_name", "campus", "department", "pay_period_end",
    "hours_worked", "hourly_rate", "calculated_pay", "pay_status", "submitted_date",
    "approved_date", "supervisor_id",
)
NUMERIC_COLUMNS = ("hours_worked", "hourly_rate", "calculated_pay")

# Valid hours are (0, 40]; the legal minimum rate; the four workflow states.
HOURS_LOW, HOURS_HIGH = 0.0, 40.0
MINIMUM_RATE = 7.25
PAY_STATUSES = ("Approved", "Pending", "Rejected", "Processing")
PAY_TOLERANCE = rules.PAY_TOLERANCE

KEEP = ("row_id", "record_id", "employee_id")
ORDER_COLUMN = "row_id"

# Check names and display titles, in rollup order.
CHECK_NAMES = (
    "duplicate_record_id",
    "missing_required_field",
    "hours_worked_out_of_range",
    "hourly_rate_below_minimum_wage",
    "pay_reconciliation_mismatch",
    "approved_before_submitted",
    "invalid_campus_code",
    "invalid_pay_status",
)
CHECK_TITLES = (
    "Duplicate record_id",
    "Missing required fields (hourly_rate, campus)",
    "Hours worked outside a valid range",
    "Hourly rate below minimum wage",
    "Pay reconciliation mismatch",
    "Approval sequencing errors (approved before submitted)",
    "Invalid campus code (referential integrity)",
    "Invalid pay_status values",
)

# Columns added to a table by ``with_rule_flags``.
PAY_FLAG = "pay_reconciles"
SEQUENCE_FLAG = "approval_sequence_valid"
CAMPUS_KNOWN = "__campus_known"


@dataclass(frozen=True)
class Check:
    """One rule: its number, name, title and how to get its offending rows.

    ``fails`` is the row-level predicate over a table that already carries the
    campus membership flag; it is None for the duplicate-key check, which is not a
    property of one row.
    """

    no: int
    name: str
    title: str
    rows: Callable[[DataFrame, DataFrame], DataFrame]
    fails: Callable[[], Column] | None


def _duplicates(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    return checks.duplicate_keys(ts, ["record_id"])


def _missing(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    return checks.missing_required(ts, ["hourly_rate"], ["campus"], KEEP)


def _hours(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    return checks.out_of_range(ts, "hours_worked", HOURS_LOW, HOURS_HIGH, KEEP)


def _rate(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    return checks.below_minimum(ts, "hourly_rate", MINIMUM_RATE, KEEP)


def _pay(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    return checks.reconcile(ts, "calculated_pay", "hours_worked", "hourly_rate", KEEP,
                            PAY_TOLERANCE, copy=("hours_worked", "hourly_rate", "calculated_pay"))


def _sequence(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    return checks.out_of_sequence(ts, "submitted_date", "approved_date", KEEP)


def _campus(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    return checks.orphan_keys(ts, campuses, "campus", "campus", KEEP)


def _status(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    return checks.invalid_values(ts, "pay_status", PAY_STATUSES, KEEP)


CHECKS: tuple[Check, ...] = (
    Check(1, CHECK_NAMES[0], CHECK_TITLES[0], _duplicates, None),
    Check(2, CHECK_NAMES[1], CHECK_TITLES[1], _missing,
          lambda: rules.fails_missing(["hourly_rate"], ["campus"])),
    Check(3, CHECK_NAMES[2], CHECK_TITLES[2], _hours,
          lambda: rules.fails_range("hours_worked", HOURS_LOW, HOURS_HIGH)),
    Check(4, CHECK_NAMES[3], CHECK_TITLES[3], _rate,
          lambda: rules.fails_below("hourly_rate", MINIMUM_RATE)),
    Check(5, CHECK_NAMES[4], CHECK_TITLES[4], _pay,
          lambda: rules.fails_reconcile("calculated_pay", "hours_worked", "hourly_rate", PAY_TOLERANCE)),
    Check(6, CHECK_NAMES[5], CHECK_TITLES[5], _sequence,
          lambda: rules.fails_sequence_text("submitted_date", "approved_date")),
    Check(7, CHECK_NAMES[6], CHECK_TITLES[6], _campus,
          lambda: F.col("campus").isNotNull() & ~F.col(CAMPUS_KNOWN)),
    Check(8, CHECK_NAMES[7], CHECK_TITLES[7], _status,
          lambda: rules.fails_allowed("pay_status", PAY_STATUSES)),
)

CHECKS_BY_NAME = {c.name: c for c in CHECKS}

PAY = ("calculated_pay", "hours_worked", "hourly_rate")


def result_columns(check: Check) -> list[str | Column]:
    """The columns of a row-level check's result rows, as expressions over the timesheets."""
    own: dict[int, list[str | Column]] = {
        2: ["campus", "hourly_rate"],
        3: ["hours_worked", rules.range_issue("hours_worked", HOURS_LOW, HOURS_HIGH).alias("issue_type")],
        4: ["hourly_rate"],
        5: ["hours_worked", "hourly_rate", "calculated_pay",
            round2(rules.expected_amount("hours_worked", "hourly_rate")).alias("expected_pay"),
            round2(rules.pay_difference(*PAY)).alias("variance")],
        6: ["submitted_date", "approved_date",
            rules.sequence_days("submitted_date", "approved_date").alias("days_variance")],
        7: ["campus"],
        8: ["pay_status"],
    }
    return [*KEEP, *own[check.no]]


def gravity(check: Check) -> Column:
    """What a row-level check's rows are ordered by, gravest first; NULL where load order is all."""
    return F.abs(rules.pay_difference(*PAY)) if check.no == 5 else F.lit(None).cast("double")


def with_campus_flag(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    """Add the boolean membership of ``campus`` in the lookup (a broadcast left join)."""
    return flag_membership(ts, "campus", campuses, "campus", CAMPUS_KNOWN)


def with_rule_flags(ts: DataFrame) -> DataFrame:
    """Add the two derived rule flags that the expectation suite tests against ``true``."""
    return ts.withColumns({
        PAY_FLAG: rules.reconciles_flag("calculated_pay", "hours_worked", "hourly_rate", PAY_TOLERANCE),
        SEQUENCE_FLAG: rules.sequence_flag("submitted_date", "approved_date"),
    })
