"""Expectation-suite jobs: metrics, verdicts, samples and result documents.

Suites live in the ``expectation_suite`` table and may name any table of the run folder.
Rules on ``timesheets`` may also name the two derived rule flags, which are added to the
table before evaluation.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators import expectations as ex
from rowaudit.sources.sinks import write_documents
from rowaudit.sources.storage import output_dir, write_table
from rowaudit.sources.tables import EXPECTATION_SUITE, TIMESHEETS, read_table

CORE_SUITE = "timesheet_core"


def suite_tables(spark: SparkSession, tables_dir: str, rules: Sequence[ex.Expectation]) -> dict[str, DataFrame]:
    """Every table that a rule names; timesheets carry the two rule flags."""
    tables = {name: read_table(spark, tables_dir, name) for name in {e.table_name for e in rules}}
    if TIMESHEETS in tables:
        tables[TIMESHEETS] = preset.with_rule_flags(tables[TIMESHEETS])
    return tables


def load_rules(spark: SparkSession, tables_dir: str, suites: Sequence[str] | None = None,
               tables: Sequence[str] | None = None) -> list[ex.Expectation]:
    return ex.load_suite(read_table(spark, tables_dir, EXPECTATION_SUITE), suites, tables)


def _metrics(spark: SparkSession, tables_dir: str, kinds: Sequence[str] | None = None,
             suites: Sequence[str] | None = None) -> tuple[DataFrame, list[ex.Expectation]]:
    rules = [e for e in load_rules(spark, tables_dir, suites) if kinds is None or e.kind in kinds]
    tables = suite_tables(spark, tables_dir, rules)
    return ex.metrics(ex.raw_counts(rules, tables)), rules


def not_null_expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per not-null rule: all rows, NULL (or NaN) rows and their percentage."""
    m, _ = _metrics(spark, tables_dir, ["not_null"])
    return m.select("suite_name", "position", "column_name", "element_count", "unexpected_count",
                    "unexpected_percent")


def _kind_counts(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    m, _ = _metrics(spark, tables_dir, [kind])
    return m.select("suite_name", "position", "column_name", "element_count", "missing_count",
                    "unexpected_count", "unexpected_percent")


def unique_expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uniqueness rule: rows whose non-NULL value is shared with another row."""
    return _kind_counts(spark, tables_dir, "unique")


def between_expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per range rule: present values outside the bounds, strict and open bounds honoured."""
    return _kind_counts(spark, tables_dir, "between")


def in_set_expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set-membership rule, the rule flags included: present values outside the set."""
    return _kind_counts(spark, tables_dir, "in_set")


def expectation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full metric set of every rule of every suite."""
    m, _ = _metrics(spark, tables_dir)
    return m.select("suite_name", "position", "kind", "column_name", "element_count", "missing_count",
                    "missing_percent", "unexpected_count", "unexpected_percent", "unexpected_percent_total")


def _verdicts(spark: SparkSession, tables_dir: str, suites: Sequence[str] | None = None) -> DataFrame:
    m, rules = _metrics(spark, tables_dir, suites=suites)
    return ex.verdicts(m, rules)


def mostly_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail of every rule from its unexpected count and ``mostly`` threshold."""
    return _verdicts(spark, tables_dir).select("suite_name", "position", "evaluated_count",
                                               "unexpected_count", "mostly", "success")


def validate_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule of every suite evaluated, and each suite's overall verdict."""
    return ex.suite_verdicts(_verdicts(spark, tables_dir)).select(
        "suite_name", "table_name", "row_count", "expectations", "passed", "failed", "success")


def expectation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat table of every rule's verdict, unexpected count and rounded percentage."""
    return ex.summary(_verdicts(spark, tables_dir))


def _timesheet_failures(spark: SparkSession, tables_dir: str, suites: Sequence[str] | None = None,
                        carry: Sequence[str] = ()) -> DataFrame:
    rules = load_rules(spark, tables_dir, suites, tables=[TIMESHEETS])
    ts = preset.with_rule_flags(read_table(spark, tables_dir, TIMESHEETS))
    return ex.unexpected_rows(ts, rules, "row_id", carry)


def expectation_failure_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (rule, timesheet row) the rule counts as unexpected, without sampling."""
    return _timesheet_failures(spark, tables_dir, carry=["record_id"]).select(
        "suite_name", "position", "row_id", "record_id")


def unexpected_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per timesheet rule: the first twenty unexpected rows in load order, with their values."""
    return ex.samples(_timesheet_failures(spark, tables_dir))


def unexpected_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each value occurs within each rule's sample of twenty unexpected rows."""
    return ex.sample_value_counts(ex.samples(_timesheet_failures(spark, tables_dir)))


def result_documents(verdict_rows: DataFrame, sample_rows: DataFrame | None,
                     rules: Sequence[ex.Expectation]) -> DataFrame:
    """One JSON document per suite: verdict, row count, and per rule its configuration,
    verdict, metrics and (for timesheet suites) its samples. NULL metrics are written as null."""
    settings = ("min_value", "max_value", "strict_min", "strict_max", "value_set", "mostly")
    args = ex.rule_table(verdict_rows.sparkSession, rules).select("suite_name", "position", F.struct(*settings).alias("__args"))
    rows = verdict_rows.join(F.broadcast(args), ["suite_name", "position"], "left")
    if sample_rows is not None:
        grouped = (sample_rows.groupBy("suite_name", "position")
                   .agg(F.sort_array(F.collect_list(F.struct("sample_rank", "row_id", "value", "number")))
                        .alias("samples")))
        rows = rows.join(grouped, ["suite_name", "position"], "left")
    else:
        rows = rows.withColumn("samples", F.lit(None).cast(
            "array<struct<sample_rank:int,row_id:bigint,value:string,number:double>>"))
    result = F.struct(
        "position", "kind", "column_name",
        F.col("__args.min_value").alias("min_value"), F.col("__args.max_value").alias("max_value"),
        F.col("__args.strict_min").alias("strict_min"), F.col("__args.strict_max").alias("strict_max"),
        F.col("__args.value_set").alias("value_set"), F.col("__args.mostly").alias("mostly"),
        "success",
        F.struct("element_count", "missing_count", "missing_percent", "unexpected_count",
                 "unexpected_percent", "unexpected_percent_total").alias("metrics"),
        F.when(F.col("table_name") == TIMESHEETS, F.coalesce(
            F.col("samples"), F.array().cast(
                "array<struct<sample_rank:int,row_id:bigint,value:string,number:double>>")))
        .alias("samples"))
    per_suite = (rows.groupBy("suite_name")
                 .agg(F.min("success").alias("success"), F.max("element_count").alias("row_count"),
                      F.sort_array(F.collect_list(result)).alias("results")))
    doc = F.to_json(F.struct("success", "row_count", "results"), {"ignoreNullFields": "false"})
    return per_suite.select("suite_name", doc.alias("document"))


def write_suite_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one structured JSON result document per suite in the results folder."""
    verdict_rows = _verdicts(spark, tables_dir)
    rules = load_rules(spark, tables_dir)
    sample_rows = ex.samples(_timesheet_failures(spark, tables_dir))
    docs = result_documents(verdict_rows, sample_rows, rules)
    return write_documents(docs, os.path.join(output_dir(spark, "suite_results"), "documents"))


def expectation_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole expectation job for the core timesheet suite.

    Derives the rule flags, evaluates every rule, stores the result document and the flat
    summary, and returns one row per rule with the suite verdict. A failed suite is a
    result, not an error.
    """
    suites = [CORE_SUITE]
    rules = load_rules(spark, tables_dir, suites)
    tables = suite_tables(spark, tables_dir, rules)
    out = output_dir(spark, "expectation_audit")
    verdict_rows = write_table(ex.verdicts(ex.metrics(ex.raw_counts(rules, tables)), rules),
                               os.path.join(out, "verdicts"))
    sample_rows = ex.samples(ex.unexpected_rows(tables[TIMESHEETS],
                                                [e for e in rules if e.table_name == TIMESHEETS]))
    flat = write_table(ex.summary(verdict_rows), os.path.join(out, "summary"))
    write_documents(result_documents(verdict_rows, sample_rows, rules), os.path.join(out, "documents"))
    suite = ex.suite_verdicts(verdict_rows).select(
        "suite_name", F.col("success").alias("suite_success"), "row_count")
    return (flat.join(suite, "suite_name")
            .select("position", "kind", "column_name", "success", "unexpected_count",
                    "unexpected_percent", "suite_success", "row_count"))


def validate_by_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core suite evaluated on each load batch (upload_id) alone."""
    rules = load_rules(spark, tables_dir, [CORE_SUITE], tables=[TIMESHEETS])
    tables = suite_tables(spark, tables_dir, rules)
    counts = ex.raw_counts(rules, tables, by=["upload_id"])
    return ex.verdicts(ex.metrics(counts), rules).select(
        "upload_id", "position", "evaluated_count", "unexpected_count", "success")


def validate_tables(spark: SparkSession, tables_dir: str, suite: DataFrame) -> DataFrame:
    """Evaluate a suite over whatever tables its rules name, one row per rule.

    A rule on an unknown column raises before any table is scanned. The verdict of each
    suite is stored beside the rules' results; a failed rule is a result, not an error.
    """
    rules = ex.load_suite(suite)
    counts = ex.raw_counts(rules, suite_tables(spark, tables_dir, rules))
    out = output_dir(spark, "table_suites")
    results = write_table(ex.verdicts(ex.metrics(counts), rules), os.path.join(out, "results"))
    write_table(ex.suite_verdicts(results), os.path.join(out, "suite_verdicts"))
    return results.select("table_name", "position", "kind", "column_name", "element_count", "missing_count",
                          "unexpected_count", "success")
