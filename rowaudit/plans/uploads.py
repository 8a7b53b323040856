"""Upload jobs: parse, type, refuse, reconcile and load new timesheet files."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.operators import summaries
from rowaudit.sources import upload_csv
from rowaudit.sources.storage import output_dir, write_table, write_tables
from rowaudit.sources.tables import AUDIT_TABLES, UPLOAD_LINES, UPLOADS, VALID_CAMPUSES, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, UPLOAD_LINES)


def read_upload_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of well-formed files, bound to the 13 columns by header name, as text."""
    return upload_csv.text_rows(upload_csv.parse(_lines(spark, tables_dir)))


def normalize_timesheet_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of loadable files; a file with a malformed number loads nothing."""
    return upload_csv.typed(upload_csv.parse(_lines(spark, tables_dir)))


def upload_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that load no rows, with the reason, to send back to the sender."""
    lines = _lines(spark, tables_dir)
    return upload_csv.rejections(lines, upload_csv.parse(lines))


def upload_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared row counts in the manifest against the data lines received."""
    return upload_csv.reconciliation(read_table(spark, tables_dir, UPLOADS), _lines(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each file's header departs from the standard layout."""
    return upload_csv.schema_drift(_lines(spark, tables_dir))


def loaded_rows(lines: DataFrame) -> DataFrame:
    """The rows a load stores: typed rows of accepted files with the file's arrival time."""
    return upload_csv.typed(upload_csv.parse(lines), keep=["received_at"])


def defect_rates_by_sending_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campus that sent the file and check: loaded rows, failing rows and failing percentage.

    Rows of files that the manifest does not list form a group of their own (NULL).
    """
    senders = read_table(spark, tables_dir, UPLOADS).select("upload_id", F.col("campus").alias("sending_site"))
    # Stored once, as finding repeated record_ids reads the rows several times.
    loaded = write_table(loaded_rows(_lines(spark, tables_dir)).drop("line_no", "received_at", "employee_name", "department"),
                         os.path.join(output_dir(spark, "sending_sites"), "loaded"))
    failures = summaries.with_check_failures(loaded, read_table(spark, tables_dir, VALID_CAMPUSES))
    return summaries.rates_by(failures.join(senders, "upload_id", "left"), F.col("sending_site"), "sending_site")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, every row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the six stored tables, for the load log."""
    return table_counts({t: read_table(spark, tables_dir, t) for t in AUDIT_TABLES})


def timesheet_upload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole load job: parse, type and store accepted upload rows; store the refused files,
    the manifest reconciliation and the row counts next to them. A rerun replaces them."""
    lines = _lines(spark, tables_dir)
    out = output_dir(spark, "upload_ingest")
    # Parsed lines feed both the loaded table and the refusals; keep them for the second use.
    parsed = upload_csv.parse(lines).persist(StorageLevel.MEMORY_AND_DISK)
    loaded, _, _ = write_tables([
        (upload_csv.typed(parsed, keep=["received_at"]), os.path.join(out, "timesheets")),
        (upload_csv.rejections(lines, parsed), os.path.join(out, "rejections")),
        (upload_csv.reconciliation(read_table(spark, tables_dir, UPLOADS), lines),
         os.path.join(out, "reconciliation"))])
    parsed.unpersist()
    stored = {t: read_table(spark, tables_dir, t) for t in AUDIT_TABLES}
    write_table(table_counts(stored | {"loaded_timesheets": loaded}), os.path.join(out, "load_audit"))
    return loaded
