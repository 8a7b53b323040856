"""Whole audit jobs: checks, suites and summaries, with every output stored.

Each job writes its tables under the session's output folder, replacing earlier
runs, and returns a small report. Dirty data is the expected outcome: failing checks
and failing suites are results, never errors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators import expectations as ex
from rowaudit.operators import findings, summaries
from rowaudit.plans.expectations import load_rules, result_documents, suite_tables
from rowaudit.sources.sinks import lookup_values, write_csv, write_documents
from rowaudit.sources.storage import output_dir, write_table, write_tables
from rowaudit.sources.tables import TIMESHEETS, VALID_CAMPUSES, read_table


def run_checks(ts: DataFrame, campuses: DataFrame, out: str) -> DataFrame:
    """Store each check's offending rows as its own table, then the counts and the findings
    digest, both computed from the stored tables rather than from the timesheets again.

    Returns ``(check_no, check_name, title, failing_rows)`` counted from the stored tables,
    so the report always agrees with what was written.
    """
    tables = write_tables([(c.rows(ts, campuses), os.path.join(out, "checks", c.name)) for c in preset.CHECKS])
    stored = {c.name: t for c, t in zip(preset.CHECKS, tables)}
    counts = write_table(summaries.check_counts_from_rows(stored), os.path.join(out, "check_counts"))
    write_table(summaries.digest(stored, counts), os.path.join(out, "findings_digest"))
    titles = F.element_at(F.array(*[F.lit(t) for t in preset.CHECK_TITLES]), F.col("check_no"))
    return counts.select(F.col("check_no").cast("int").alias("check_no"), "check_name",
                         titles.alias("title"), "failing_rows")


def sql_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight checks on the loaded table: offending rows and digest stored, counts returned."""
    ts = read_table(spark, tables_dir, TIMESHEETS)
    campuses = read_table(spark, tables_dir, VALID_CAMPUSES)
    out = output_dir(spark, "sql_audit")
    return write_table(run_checks(ts, campuses, out), os.path.join(out, "counts"))


def full_findings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result row of every check with its place in the findings report, gravest first.

    The full result rows are stored per check; its files, taken by name, read in report order.
    """
    found = findings.all_findings(read_table(spark, tables_dir, TIMESHEETS), read_table(spark, tables_dir, VALID_CAMPUSES))
    ordered = findings.positioned(found).sortWithinPartitions("check_no", "position")
    report = write_table(ordered, os.path.join(output_dir(spark, "findings_report"), "findings"), partition_by=("check_no",))
    return report.select("check_no", "position", "row_id", "record_id")


def full_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled run: checks, every suite, summaries and result documents; returns the ranked
    defect chart data. Independent outputs are written side by side."""
    ts = read_table(spark, tables_dir, TIMESHEETS)
    campuses = read_table(spark, tables_dir, VALID_CAMPUSES)
    out = output_dir(spark, "full_audit")
    rules = load_rules(spark, tables_dir)
    tables = suite_tables(spark, tables_dir, rules)
    counts = run_checks(ts, campuses, out)
    ranked_rows = summaries.ranked_defects(counts.select("check_no", "check_name", "failing_rows")).select(
        "rank", "check_name", "title", "failing_rows")
    verdict_rows = ex.verdicts(ex.metrics(ex.raw_counts(rules, tables)), rules)
    _, ranked, verdict_rows = write_tables([
        (counts, os.path.join(out, "rollup")),
        (ranked_rows, os.path.join(out, "ranked_defects")),
        (verdict_rows, os.path.join(out, "verdicts"))])
    ts_rules = [e for e in rules if e.table_name == TIMESHEETS]
    sample_rows = ex.samples(ex.unexpected_rows(tables[TIMESHEETS], ts_rules)) if ts_rules else None
    write_tables([(ex.suite_verdicts(verdict_rows), os.path.join(out, "suite_verdicts")),
                  (ex.summary(verdict_rows), os.path.join(out, "expectation_summary"))])
    write_documents(result_documents(verdict_rows, sample_rows, rules), os.path.join(out, "documents"))
    return ranked


def overwrite_load_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the timesheet table, replacing any earlier copy; return the stored table read back."""
    ts = read_table(spark, tables_dir, TIMESHEETS)
    return write_table(ts, os.path.join(output_dir(spark, "stored"), TIMESHEETS))


def campus_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct allowed campus names, exact text, NULLs dropped."""
    return lookup_values(read_table(spark, tables_dir, VALID_CAMPUSES), "campus")


def export_timesheets_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 13 timesheet columns as one headered CSV; return each row's line."""
    ts = read_table(spark, tables_dir, TIMESHEETS)
    path = os.path.join(output_dir(spark, "export"), "timesheets_csv")
    return write_csv(ts, preset.TIMESHEET_COLUMNS, path, "row_id")
