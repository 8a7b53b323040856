"""Reports on repeated records, the roster and the shape of the data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.functions import rules
from rowaudit.functions.columns import present_double
from rowaudit.operators import approvals, chains, checks, dedup, graph, profile, roster
from rowaudit.operators.joins import HOT_KEY_ROWS
from rowaudit.sources.storage import output_dir, write_table
from rowaudit.sources.tables import EMPLOYEES, SUPERVISOR_ACCOUNTS, TIMESHEETS, VALID_CAMPUSES, read_table

LATEST = ("loaded_at", "row_id")


def _ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TIMESHEETS)


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EMPLOYEES)


def dedup_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-NULL record_id: the most recently loaded copy and the number of copies."""
    return dedup.latest_per_key(_ts(spark, tables_dir), "record_id", LATEST, ["row_id"])


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated record_ids whose copies differ in content, naming the differing columns."""
    return dedup.conflicting_copies(_ts(spark, tables_dir), "record_id", preset.TIMESHEET_COLUMNS)


def duplicate_pay_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay that repeated record_ids would count twice if paid as loaded."""
    return dedup.repeated_key_exposure(_ts(spark, tables_dir), "record_id", "calculated_pay", LATEST)


def resubmitted_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with several different record_ids for one pay period."""
    return dedup.keys_per_group(_ts(spark, tables_dir), ["employee_id", "pay_period_end"], "record_id")


def resubmission_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which record_id replaced which: those of one employee and pay period in load order."""
    return chains.replacement_chains(_ts(spark, tables_dir), ["employee_id", "pay_period_end"], "record_id", "row_id")


def self_approved_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets approved under a supervisor id that the employee held on the approval day."""
    return approvals.held_on_day(
        _ts(spark, tables_dir).select("row_id", "record_id", "employee_id", "supervisor_id", "approved_date", "calculated_pay"),
        read_table(spark, tables_dir, SUPERVISOR_ACCOUNTS), ["supervisor_id", "employee_id"], "approved_date")


def employee_period_hours_over_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose hours over the kept (deduplicated) sheets of one period exceed 40."""
    kept = dedup.latest_per_key(_ts(spark, tables_dir), "record_id", LATEST,
                                ["employee_id", "pay_period_end", "hours_worked"])
    return dedup.group_total_over(kept, ["employee_id", "pay_period_end"], "hours_worked",
                                  preset.HOURS_HIGH).select(
        "employee_id", "pay_period_end", "sheets", "total_hours")


def current_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each employee, with the number of versions."""
    return roster.current_versions(_roster(spark, tables_dir))


def roster_dates_out_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows whose end date falls before the hire date."""
    return roster.dates_out_of_order(_roster(spark, tables_dir))


def timesheet_after_termination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets for pay periods that end after the employee's last day."""
    return roster.after_end_date(_ts(spark, tables_dir), roster.current_versions(_roster(spark, tables_dir)))


def orphan_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets whose non-NULL employee_id is not on the roster (exact match)."""
    return checks.orphan_keys(_ts(spark, tables_dir), _roster(spark, tables_dir), "employee_id",
                              "employee_id", keep=["row_id", "record_id"], max_broadcast_rows=None,
                              hot_rows=HOT_KEY_ROWS)


def roster_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets whose employee name differs from the current roster name."""
    return roster.name_mismatches(_ts(spark, tables_dir), roster.current_versions(_roster(spark, tables_dir)))


def rate_off_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets whose hourly rate differs from the employee's current contracted rate by
    more than 0.01."""
    return roster.rate_differences(_ts(spark, tables_dir), roster.current_versions(_roster(spark, tables_dir)))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, NaNs, blanks, distinct values and range of each content column."""
    return profile.column_profile(_ts(spark, tables_dir), preset.TIMESHEET_COLUMNS)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of each content column (exact below a few thousand)."""
    return profile.approx_distinct(_ts(spark, tables_dir), preset.TIMESHEET_COLUMNS)


def approx_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of hours per department."""
    return profile.quantiles_by(_ts(spark, tables_dir), "department", "hours_worked",
                                [0.25, 0.5, 0.75, 0.95], ["p25", "p50", "p75", "p95"])


# Categorical columns whose most frequent values are reported.
CATEGORICAL = ("campus", "department", "pay_status", "employee_id", "supervisor_id")


def top_values_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent values of each categorical column."""
    return profile.top_values(_ts(spark, tables_dir), CATEGORICAL, 10)


def approval_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from submission to approval per campus, backdated approvals included."""
    return profile.latency_stats(_ts(spark, tables_dir), "campus", "submitted_date", "approved_date")


def pay_shortfall_by_campus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay discrepancy of mismatched timesheets, totalled per campus."""
    ts = _ts(spark, tables_dir)
    mism = ts.where(rules.fails_reconcile("calculated_pay", "hours_worked", "hourly_rate"))
    expected = present_double("hours_worked") * present_double("hourly_rate")
    return (mism.groupBy("campus")
            .agg(F.count(F.lit(1)).alias("mismatch_rows"), F.sum(expected).alias("expected_total"),
                 F.sum(present_double("calculated_pay")).alias("paid_total"),
                 F.sum(present_double("calculated_pay") - expected).alias("variance_total")))


def hours_outliers_per_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets whose hours are far from the employee's own median (robust z-score > 3.5)."""
    return profile.robust_outliers(_ts(spark, tables_dir), "employee_id", "hours_worked", "row_id")


def near_miss_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid campus and status values that differ from an allowed one only by case or spaces."""
    ts = _ts(spark, tables_dir)
    campuses = read_table(spark, tables_dir, VALID_CAMPUSES)
    statuses = spark.createDataFrame([(s,) for s in preset.PAY_STATUSES], "pay_status string")
    return (profile.near_misses(ts, "campus", campuses, "campus")
            .unionByName(profile.near_misses(ts, "pay_status", statuses, "pay_status")))


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of likely duplicate rows: shared record_id, or the same employee, period and
    hours, followed transitively. One row per row in a cluster of two or more."""
    ts = _ts(spark, tables_dir)
    hours = present_double("hours_worked")
    by_record = F.when(F.col("record_id").isNotNull(), F.concat(F.lit("r\u0000"), F.col("record_id")))
    by_entry = F.when(F.col("employee_id").isNotNull() & F.col("pay_period_end").isNotNull() & hours.isNotNull(),
                      F.concat_ws("\u0000", F.lit("e"), F.col("employee_id"), F.col("pay_period_end"),
                                  (hours + F.lit(0.0)).cast("string")))
    edges = ts.select(F.col("row_id").alias("node"), F.explode(F.array(by_record, by_entry)).alias("key"))
    return graph.clusters(edges).select(F.col("node").alias("row_id"), "cluster_id", "cluster_size")


def rejection_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each Pending or Processing timesheet is rejected, from a logistic
    regression trained on the decided (Approved or Rejected) timesheets."""
    from rowaudit.operators import risk, summaries
    ts = _ts(spark, tables_dir)
    campuses = read_table(spark, tables_dir, VALID_CAMPUSES)
    features = risk.risk_features(summaries.with_check_failures(ts, campuses), _roster(spark, tables_dir))
    keep = ["row_id", "record_id", "pay_status", *risk.feature_names(features)]
    features = write_table(features.select(*keep), os.path.join(output_dir(spark, "rejection_risk"), "features"))
    model = risk.fit(risk.training_rows(features))
    open_rows = features.where(F.col("pay_status").isin(list(risk.OPEN)))
    return risk.score(model, open_rows).select("row_id", "record_id", "pay_status", "rejection_probability")
