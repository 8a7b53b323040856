"""The pay job: hold back sheets that must not be paid and total the rest per employee and period."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.functions.columns import exact_total
from rowaudit.operators import summaries
from rowaudit.sources.storage import output_dir, write_table
from rowaudit.sources.tables import TIMESHEETS, VALID_CAMPUSES, read_table

PAID_STATUS = "Approved"
LEFT_OUT, FLAGGED, CLEAN = "left_out", "flagged", "clean"


def pay_decisions(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    """Every sheet with its ``outcome``, the ``reasons`` why it is left out and the checks it fails.

    A sheet is left out for a stop-ship rule, another status than Approved, or a missing
    employee or pay period. A paid sheet that fails a check is flagged, to be seen first.
    """
    t = summaries.with_check_failures(ts, campuses)
    reasons = F.concat(summaries.blockers(summaries.fail_column(preset.CHECK_NAMES[0])), F.array_compact(F.array(
        F.when(~F.coalesce(F.col("pay_status") == PAID_STATUS, F.lit(False)), F.lit("not_approved")),
        F.when(F.col("employee_id").isNull(), F.lit("no_employee")),
        F.when(F.col("pay_period_end").isNull(), F.lit("no_pay_period")))))
    outcome = (F.when(F.size("reasons") > 0, F.lit(LEFT_OUT)).when(F.size("failed_checks") > 0, F.lit(FLAGGED))
               .otherwise(F.lit(CLEAN)))
    return (t.withColumns({"reasons": reasons, "failed_checks": summaries.failed_checks()}).withColumn("outcome", outcome)
            .select(*ts.columns, "reasons", "failed_checks", "outcome"))


def register(decisions: DataFrame) -> DataFrame:
    """Per employee and pay period: paid sheets, how many of them are flagged, and exact totals."""
    return (decisions.where(F.col("outcome") != LEFT_OUT).groupBy("employee_id", "pay_period_end")
            .agg(F.count(F.lit(1)).alias("sheets"), F.count_if(F.col("outcome") == FLAGGED).alias("flagged_sheets"),
                 exact_total("hours_worked").alias("total_hours"), exact_total("calculated_pay").alias("total_pay")))


def payroll_register_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole pay job: what each employee is paid per period.

    Every sheet is stored once under its outcome: left out with the reasons, flagged with the
    checks it fails, or clean. The register is totalled from the stored sheets.
    """
    out = output_dir(spark, "payroll")
    decisions = pay_decisions(read_table(spark, tables_dir, TIMESHEETS), read_table(spark, tables_dir, VALID_CAMPUSES))
    stored = write_table(decisions, os.path.join(out, "sheets"), partition_by=("outcome",))
    return write_table(register(stored), os.path.join(out, "register"))
