"""How the two validation layers differ: rows that only a check or only its expectation finds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators import expectations as ex
from rowaudit.operators import summaries
from rowaudit.plans.expectations import CORE_SUITE, load_rules
from rowaudit.sources.storage import output_dir, write_table
from rowaudit.sources.tables import TIMESHEETS, VALID_CAMPUSES, read_table

# The expectations, by kind and column, that watch for the same defect as a check.
PAIRED = {
    "duplicate_record_id": [("unique", "record_id")],
    "missing_required_field": [("not_null", "hourly_rate"), ("not_null", "campus")],
    "hours_worked_out_of_range": [("between", "hours_worked")],
    "hourly_rate_below_minimum_wage": [("between", "hourly_rate")],
    "pay_reconciliation_mismatch": [("in_set", preset.PAY_FLAG)],
    "approved_before_submitted": [("in_set", preset.SEQUENCE_FLAG)],
    "invalid_campus_code": [("in_set", "campus")],
    "invalid_pay_status": [("in_set", "pay_status")],
}
BOTH, CHECK_ONLY, EXPECTATION_ONLY = "both_layers", "check_only", "expectation_only"


def found_by_layer(ts: DataFrame, campuses: DataFrame, rules: list[ex.Expectation]) -> DataFrame:
    """``(row_id, record_id, check_name, found_by)`` for every row that a check or a paired expectation finds.

    Both layers are flags on the same row, so the table is read once. Repeated record_ids are
    looked up once for both; the check also counts several NULL ids as one repeated key.
    """
    repeated = summaries.fail_column(preset.CHECK_NAMES[0])
    t = summaries.with_check_failures(preset.with_rule_flags(ts), campuses)
    several_null = ts.where(F.col("record_id").isNull()).limit(2).count() > 1
    hits = []
    for name, pairs in PAIRED.items():
        check = F.col(summaries.fail_column(name))
        if name == preset.CHECK_NAMES[0] and several_null:
            check = check | F.col("record_id").isNull()
        expected = F.lit(False)
        for e in rules:
            if (e.kind, e.column_name) in pairs:
                expected = expected | ex.unexpected_predicate(e, t, repeated)
        found = F.when(check & expected, F.lit(BOTH)).when(check, F.lit(CHECK_ONLY)).when(expected, F.lit(EXPECTATION_ONLY))
        hits.append(F.when(found.isNotNull(), F.struct(F.lit(name).alias("check_name"), found.alias("found_by"))))
    return t.select("row_id", "record_id", F.inline(F.array_compact(F.array(*hits))))


def check_layer_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check: rows found by both layers, by the check alone and by its expectation alone.

    The rows are stored by who found them, so those that one layer misses can be looked at.
    """
    rules = load_rules(spark, tables_dir, [CORE_SUITE], tables=[TIMESHEETS])
    found = found_by_layer(read_table(spark, tables_dir, TIMESHEETS), read_table(spark, tables_dir, VALID_CAMPUSES), rules)
    stored = write_table(found, os.path.join(output_dir(spark, "layer_differences"), "rows"), partition_by=("found_by",))
    layers = (BOTH, CHECK_ONLY, EXPECTATION_ONLY)
    counts = stored.agg(*[F.count_if((F.col("check_name") == n) & (F.col("found_by") == by)).alias(f"{n}_{by}")
                          for n in preset.CHECK_NAMES for by in layers])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), *[F.col(f"{n}_{by}").alias(by) for by in layers])
                                            for n in preset.CHECK_NAMES])))
