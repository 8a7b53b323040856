"""Expectations over time: alerts when a day's rows start to fail one, and each day's verdict on
the whole table as it stood then."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.functions.columns import utc_date
from rowaudit.operators import expectations as ex
from rowaudit.plans.expectations import CORE_SUITE, load_rules, suite_tables
from rowaudit.sources import files
from rowaudit.sources.storage import output_dir, write_table
from rowaudit.sources.tables import TIMESHEETS

FAILED, RECOVERED = "failed", "recovered"


def verdict_changes(verdict_rows: DataFrame, day: str, rule: Sequence[str] = ("suite_name", "position")) -> DataFrame:
    """Rows of ``verdict_rows`` whose ``success`` differs from the rule's previous day, with the
    ``alert`` it calls for. Before its first day every rule counts as successful.

    There is one row per rule and day, so a rule's days fit one task at any table size.
    """
    before = F.coalesce(F.lag("success").over(Window.partitionBy(*rule).orderBy(day)), F.lit(True))
    return (verdict_rows.withColumn("__before", before).where(F.col("success") != F.col("__before"))
            .withColumn("alert", F.when(F.col("success"), F.lit(RECOVERED)).otherwise(F.lit(FAILED))).drop("__before"))


def append_once(rows: DataFrame, log: str, key: Sequence[str]) -> DataFrame:
    """Add to the log those ``rows`` whose ``key`` it does not hold yet, and return the whole log.

    Every call that finds new rows writes one batch folder. A batch counts once Spark has
    committed it; one that was cut short is written again, so nothing is logged twice.
    """
    spark = rows.sparkSession
    done = [os.path.join(log, d) for d in files.list_dirs(spark, log) if files.committed(spark, os.path.join(log, d))]
    new = rows.join(spark.read.parquet(*done).select(*key), list(key), "left_anti") if done else rows
    if not done or not new.isEmpty():
        path = os.path.join(log, f"batch={len(done):06d}")
        write_table(new, path)
        done.append(path)
    return spark.read.parquet(*done)


def suite_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day and core expectation whose verdict changed: whether it failed or recovered.

    The alerts are also appended to a log that outlives the run; a rerun adds none twice.
    """
    rules = load_rules(spark, tables_dir, [CORE_SUITE], tables=[TIMESHEETS])
    tables = suite_tables(spark, tables_dir, rules)
    tables[TIMESHEETS] = tables[TIMESHEETS].withColumn("load_day", utc_date("loaded_at"))
    daily = ex.verdicts(ex.metrics(ex.raw_counts(rules, tables, by=["load_day"])), rules)
    out = os.path.join(output_dir(spark, "suite_alerts"), files.run_key(tables_dir))
    alerts = write_table(verdict_changes(daily, "load_day").select(
        "load_day", "position", "alert", "evaluated_count", "unexpected_count"), os.path.join(out, "current"))
    append_once(alerts, os.path.join(out, "log"), ["load_day", "position"])
    return alerts


def running_counts(expectations: Sequence[ex.Expectation], table: DataFrame, day: str) -> DataFrame:
    """Raw counts of every rule over all rows up to and including each ``day``.

    Row-level rules are counted per day and summed up over the days. For a uniqueness rule, rows
    become unexpected on the day a second row of their value arrives, the earlier ones with it:
    one row per value and day is enough to tell how many.
    """
    name = expectations[0].table_name
    counts = ex.raw_counts([e for e in expectations if e.kind != "unique"], {name: table}, by=[day])
    before = Window.partitionBy("__v").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    for e in (e for e in expectations if e.kind == "unique"):
        values = table.groupBy(day, F.col(e.column_name).alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
        present = values.where(F.col("__v").isNotNull()).withColumn("__b", F.coalesce(F.sum("__c").over(before), F.lit(0)))
        repeated = F.when(F.col("__b") + F.col("__c") > 1, F.col("__c") + F.when(F.col("__b") == 1, 1).otherwise(0)).otherwise(0)
        rows = (present.withColumn("__u", repeated).select(day, "__v", "__c", "__u")
                .unionByName(values.where(F.col("__v").isNull()).withColumn("__u", F.lit(0))))
        counts = counts.unionByName(rows.groupBy(day).agg(
            F.sum("__c").alias("element_count"), F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__c"))), F.lit(0)).alias("missing_count"),
            F.sum("__u").cast("long").alias("unexpected_count")).withColumns({
                "suite_name": F.lit(e.suite_name), "table_name": F.lit(name), "position": F.lit(e.position),
                "kind": F.lit(e.kind), "column_name": F.lit(e.column_name)}))
    so_far = Window.partitionBy("suite_name", "position").orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumns({c: F.sum(c).over(so_far) for c in ("element_count", "missing_count", "unexpected_count")})


def suite_history_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every core expectation's verdict on the stored table as it stood after each load day.

    The history is a stored table; a later run adds only load days it does not hold yet.
    """
    rules = load_rules(spark, tables_dir, [CORE_SUITE], tables=[TIMESHEETS])
    ts = suite_tables(spark, tables_dir, rules)[TIMESHEETS].withColumn("load_day", utc_date("loaded_at"))
    verdicts = ex.verdicts(ex.metrics(running_counts(rules, ts, "load_day")), rules)
    history = os.path.join(output_dir(spark, "suite_history"), files.run_key(tables_dir))
    return append_once(verdicts.select("load_day", "position", "evaluated_count", "unexpected_count", "success"),
                       history, ["load_day", "position"])
