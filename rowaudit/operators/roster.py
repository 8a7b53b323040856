"""Roster rules: the current version of each employee and references from timesheets.

The roster has one row per version of an employee. The current version is found with
a ``groupBy`` and ``max`` over (updated_at, ...), never a window over the whole roster.
Joins from the timesheets carry no broadcast hint, since the current roster grows with
the data; they are salted joins, so an employee holding a large share of the
timesheets (one shared account holds about a tenth) is spread over many tasks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.functions.columns import iso_date
from rowaudit.operators.joins import HOT_KEY_ROWS, hot_keys, salted_join

ROSTER_COLUMNS = ("employee_name", "home_campus", "department", "supervisor_id", "standard_rate", "end_date")


def current_versions(roster: DataFrame, key: str = "employee_id", version: str = "updated_at",
                     carry=ROSTER_COLUMNS) -> DataFrame:
    """One row per key (exact text): the columns of its latest version, and its version count."""
    best = F.max(F.struct(F.col(version), *[F.col(c).alias(f"__c_{c}") for c in carry]))
    return (roster.where(F.col(key).isNotNull()).groupBy(key)
            .agg(best.alias("__best"), F.count(F.lit(1)).alias("versions"))
            .select(key, *[F.col(f"__best.__c_{c}").alias(c) for c in carry], "versions"))


def dates_out_of_order(roster: DataFrame, start: str = "hire_date", end: str = "end_date",
                       keep=("employee_id", "updated_at")) -> DataFrame:
    """Rows whose end date is before the start date, with the (negative) days between."""
    return (roster.where(F.col(end).isNotNull() & (F.col(end) < F.col(start)))
            .select(*keep, start, end, F.datediff(F.col(end), F.col(start)).cast("long").alias("days_variance")))


def after_end_date(ts: DataFrame, current: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Timesheets whose pay period (a valid ISO date) ends after the employee's end date."""
    ended = current.where(F.col("end_date").isNotNull()).select(F.col("employee_id").alias("__emp"), "end_date")
    rows = ts.where(F.col("employee_id").isNotNull())
    return (salted_join(rows, ended, "employee_id", "__emp", "inner", hot_keys(rows, "employee_id", hot_rows))
            .where(iso_date("pay_period_end") > F.col("end_date"))
            .select("row_id", "employee_id", "pay_period_end", "end_date"))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each string (NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def name_mismatches(ts: DataFrame, current: DataFrame, sheet: str = "employee_name",
                    roster: str = "employee_name", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Timesheets whose name, space-trimmed and NFC-normalised, differs from the current roster name.

    Only rows whose trimmed names already differ byte-wise reach the vectorised
    normaliser, so the Python step touches a small share of the rows.
    """
    names = current.select(F.col("employee_id").alias("__emp"), F.col(roster).alias("roster_name"))
    rows = ts.where(F.col("employee_id").isNotNull() & F.col(sheet).isNotNull())
    joined = (salted_join(rows, names, "employee_id", "__emp", "inner", hot_keys(rows, "employee_id", hot_rows))
              .where(F.col("roster_name").isNotNull()))
    a, b = F.trim(F.col(sheet)), F.trim(F.col("roster_name"))
    candidates = joined.where(a != b)
    return (candidates.where(nfc(F.trim(F.col(sheet))) != nfc(F.trim(F.col("roster_name"))))
            .select("row_id", "employee_id", F.col(sheet).alias("sheet_name"), "roster_name"))


def rate_differences(ts: DataFrame, current: DataFrame, tolerance: float = 0.01,
                     hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Timesheets whose present hourly rate differs from the employee's current contracted
    rate by more than ``tolerance``, with the signed difference."""
    rates = current.where(F.col("standard_rate").isNotNull()).select(
        F.col("employee_id").alias("__emp"), "standard_rate")
    rows = ts.where(F.col("employee_id").isNotNull() & F.col("hourly_rate").isNotNull()
                    & ~F.isnan("hourly_rate"))
    diff = F.col("hourly_rate") - F.col("standard_rate")
    return (salted_join(rows, rates, "employee_id", "__emp", "inner", hot_keys(rows, "employee_id", hot_rows))
            .where(F.abs(diff) > F.lit(tolerance))
            .select("row_id", "employee_id", "hourly_rate", "standard_rate", diff.alias("rate_difference")))
