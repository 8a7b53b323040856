"""Test-data jobs: clean generated timesheets, planted defects and their recovery.

The generated table is as large as the loaded timesheet table, so these jobs grow
with the data they are meant to exercise.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators import summaries, synth
from rowaudit.sources.csv_files import normalize, read_csv_table, write_csv_table
from rowaudit.sources.storage import output_dir
from rowaudit.sources.tables import TIMESHEETS, VALID_CAMPUSES, read_table

SEED = 42


def _size_and_campuses(spark: SparkSession, tables_dir: str) -> tuple[int, list[str], DataFrame]:
    n = read_table(spark, tables_dir, TIMESHEETS).count()
    lookup = read_table(spark, tables_dir, VALID_CAMPUSES)
    return n, synth.campus_names(lookup), lookup


def generate_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many clean, seeded timesheet rows as the loaded table holds."""
    n, names, _ = _size_and_campuses(spark, tables_dir)
    return synth.generate_records(spark, n, SEED, names)


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default defect plan planted on a generated table the size of the loaded one."""
    n, names, _ = _size_and_campuses(spark, tables_dir)
    planted = synth.inject_defects(synth.generate_records(spark, n, SEED, names), "record_id")
    return planted.select("record_id", "defect", "hours_worked", "hourly_rate", "calculated_pay",
                          "campus", "pay_status", "submitted_date", "approved_date")


def inject_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve clean rows copied into the defect-planted table, then shuffled and numbered."""
    n, names, _ = _size_and_campuses(spark, tables_dir)
    planted = synth.inject_defects(synth.generate_records(spark, n, SEED, names), "record_id")
    return synth.inject_duplicates(planted, "record_id", 12, SEED).select("position", "record_id", "defect")


def planted_counts(plan: dict[str, int], duplicates: int, blocks: int = 1) -> dict[str, int]:
    """The failing rows each check must find for a plan, per check name."""
    p = plan
    return {
        "duplicate_record_id": duplicates * blocks,
        "missing_required_field": (p["missing_rate"] + p["missing_campus"]) * blocks,
        "hours_worked_out_of_range": (p["negative_hours"] + p["excessive_hours"]) * blocks,
        "hourly_rate_below_minimum_wage": p["low_rate"] * blocks,
        "pay_reconciliation_mismatch": p["short_pay"] * blocks,
        "approved_before_submitted": p["backdated_approval"] * blocks,
        "invalid_campus_code": p["bad_campus"] * blocks,
        "invalid_pay_status": p["bad_status"] * blocks,
    }


def recover_planted(spark: SparkSession, campuses: DataFrame, path: str, n: int = synth.BLOCK_ROWS,
                    seed: int = SEED, duplicates: int = 12) -> DataFrame:
    """Generate, plant defects and duplicates, write headered CSV, read it back, run the checks.

    Returns ``(check_name, planted, found)``; found equals planted for every seed.
    """
    names = synth.campus_names(campuses)
    planted = synth.inject_defects(synth.generate_records(spark, n, seed, names), "record_id", seed=seed)
    table = synth.inject_duplicates(planted, "record_id", duplicates, seed)
    write_csv_table(table.orderBy("position"), preset.TIMESHEET_COLUMNS, path)
    loaded = normalize(read_csv_table(spark, path, preset.TIMESHEET_COLUMNS), preset.NUMERIC_COLUMNS, ["campus"])
    found = summaries.defect_rollup(loaded, campuses)
    want = planted_counts(synth.DEFAULT_PLAN, duplicates)
    expected = spark.createDataFrame(list(want.items()), "check_name string, planted long")
    return expected.join(found.select("check_no", "check_name", F.col("failing_rows").alias("found")),
                         "check_name").orderBy("check_no").select("check_name", "planted", "found")


def planted_defect_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant the default plan in 2,500 generated rows and recover every count from CSV."""
    return recover_planted(spark, read_table(spark, tables_dir, VALID_CAMPUSES),
                           os.path.join(output_dir(spark, "planted_recovery"), "timesheets_csv"))


def scale_blocks(spark: SparkSession, tables_dir: str) -> int:
    return max(1, math.ceil(read_table(spark, tables_dir, TIMESHEETS).count() / synth.BLOCK_ROWS))


def scaled_injection(spark: SparkSession, campuses: DataFrame, blocks: int, seed: int = SEED) -> DataFrame:
    """``blocks`` x 2,500 generated rows, each block planted with the default plan and 12
    duplicates; returns the rollup ``(check_no, check_name, failing_rows)``."""
    names = synth.campus_names(campuses)
    rows = synth.generate_records(spark, synth.BLOCK_ROWS * blocks, seed, names)
    number = F.regexp_extract(F.col("record_id"), r"([0-9]+)$", 1).cast("long")
    block = F.floor((number - F.lit(1)) / F.lit(synth.BLOCK_ROWS))
    planted = synth.inject_by_block(rows, "record_id", block, seed=seed)
    return summaries.defect_rollup(planted, campuses)


def scaled_defect_injection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks of 2,500 planted rows, one block per 2,500 loaded rows; counts scale exactly."""
    blocks = scale_blocks(spark, tables_dir)
    found = scaled_injection(spark, read_table(spark, tables_dir, VALID_CAMPUSES), blocks)
    return found.select("check_name", F.col("failing_rows").alias("found"))
