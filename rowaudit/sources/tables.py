"""Reading the stored tables of a data-quality run.

A run reads one folder that holds one Parquet dataset per table, named
``<table>.parquet``. Reads are lazy: Catalyst prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TIMESHEETS = "timesheets"
VALID_CAMPUSES = "valid_campuses"
EMPLOYEES = "employees"
UPLOADS = "uploads"
UPLOAD_LINES = "upload_lines"
EXPECTATION_SUITE = "expectation_suite"
SUPERVISOR_ACCOUNTS = "supervisor_accounts"

# The six tables of a timesheet audit, in load-log order.
AUDIT_TABLES = (TIMESHEETS, VALID_CAMPUSES, EMPLOYEES, UPLOADS, UPLOAD_LINES, EXPECTATION_SUITE)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of the run folder."""
    return spark.read.parquet(table_path(tables_dir, name))
