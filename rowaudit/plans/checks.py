"""Check and rule-flag jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads what it needs and returns a lazy
DataFrame with the report's columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.functions import rules
from rowaudit.functions.columns import iso_date
from rowaudit.operators import summaries
from rowaudit.sources.storage import output_dir, write_table
from rowaudit.sources.tables import TIMESHEETS, VALID_CAMPUSES, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, TIMESHEETS), read_table(spark, tables_dir, VALID_CAMPUSES)


def _check(spark: SparkSession, tables_dir: str, no: int) -> DataFrame:
    ts, campuses = _inputs(spark, tables_dir)
    return preset.CHECKS[no - 1].rows(ts, campuses)


def duplicate_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_ids carried by more than one row, with their row count; NULL is one key."""
    return _check(spark, tables_dir, 1)


def missing_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without an hourly rate (NULL or NaN) or without a campus (NULL or spaces)."""
    return _check(spark, tables_dir, 2)


def hours_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose hours fall outside (0, 40], labelled by side."""
    return _check(spark, tables_dir, 3)


def rate_below_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose hourly rate is below the 7.25 minimum."""
    return _check(spark, tables_dir, 4)


def pay_reconciliation_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pay differs from hours x rate by more than 0.02, with expected pay and variance."""
    return _check(spark, tables_dir, 5)


def approved_before_submitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows approved (as text) before they were submitted, with the difference in days."""
    return _check(spark, tables_dir, 6)


def invalid_campus_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose non-NULL campus is not in the campus lookup (exact match)."""
    return _check(spark, tables_dir, 7)


def invalid_pay_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose non-NULL pay status is not one of the four workflow states."""
    return _check(spark, tables_dir, 8)


def pay_reconciles_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with the never-NULL flag that pay equals hours x rate within 0.02."""
    ts = read_table(spark, tables_dir, TIMESHEETS)
    return ts.select("row_id", "record_id", rules.reconciles_flag(
        "calculated_pay", "hours_worked", "hourly_rate").alias(preset.PAY_FLAG))


def approval_sequence_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with the never-NULL flag that approval is on or after submission (parsed dates)."""
    ts = read_table(spark, tables_dir, TIMESHEETS)
    return ts.select("row_id", "record_id", rules.sequence_flag(
        "submitted_date", "approved_date").alias(preset.SEQUENCE_FLAG))


def defect_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight rows, one per check, with its failing rows; zeros included."""
    ts, campuses = _inputs(spark, tables_dir)
    return summaries.defect_rollup(ts, campuses).select("check_name", "failing_rows")


def ranked_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup ranked by failing rows, largest first, with display titles (chart data)."""
    ts, campuses = _inputs(spark, tables_dir)
    return summaries.ranked_defects(summaries.defect_rollup(ts, campuses)).select(
        "rank", "check_name", "title", "failing_rows")


def findings_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check: total failing rows and its first five result rows."""
    ts, campuses = _inputs(spark, tables_dir)
    return summaries.findings_digest(ts, campuses)


def row_defect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with the list of checks it fails, in rollup order."""
    ts, campuses = _inputs(spark, tables_dir)
    return summaries.row_defect_labels(summaries.with_check_failures(ts, campuses))


def clean_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that fail no check, with both rule flags true and campus and status set."""
    ts, campuses = _inputs(spark, tables_dir)
    return summaries.clean_rows(summaries.with_check_failures(ts, campuses)).select(
        "row_id", "record_id", "employee_id", "calculated_pay")


def quarantine_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held back by a stop-ship rule, with the rules they fail.

    Writes the quarantined rows with their reasons and the released rows unchanged; the
    two outputs together hold every input row once.
    """
    ts = read_table(spark, tables_dir, TIMESHEETS)
    out = output_dir(spark, "quarantine")
    marked = summaries.with_blockers(ts)
    held = write_table(marked.where(F.size("blockers") > 0), os.path.join(out, "quarantined"))
    write_table(marked.where(F.size("blockers") == 0).drop("blockers"), os.path.join(out, "released"))
    return held.select("row_id", "record_id", "blockers")


def defect_rates_by_campus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw campus value and check: rows, failing rows and failing percentage."""
    ts, campuses = _inputs(spark, tables_dir)
    return summaries.rates_by(summaries.with_check_failures(ts, campuses), F.col("campus"), "campus")


def defect_rates_by_supervisor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supervisor and check with failures: rows, failing rows and failing percentage."""
    ts, campuses = _inputs(spark, tables_dir)
    return summaries.rates_by(summaries.with_check_failures(ts, campuses), F.col("supervisor_id"),
                              "supervisor_id", keep_zero=False)


def defect_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pay-period month (NULL when the date is not valid ISO) and check: failure rates."""
    ts, campuses = _inputs(spark, tables_dir)
    month = F.when(iso_date("pay_period_end").isNotNull(), F.substring("pay_period_end", 1, 7))
    return summaries.rates_by(summaries.with_check_failures(ts, campuses), month, "month")


def defect_rates_by_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch (upload_id) and check: rows, failing rows and failing percentage, to send
    a bad batch back as a whole."""
    ts, campuses = _inputs(spark, tables_dir)
    return summaries.rates_by(summaries.with_check_failures(ts, campuses), F.col("upload_id"), "upload_id")
