"""All offending rows of all checks in one table, and their reading order.

The findings report lists a check's gravest rows first where the check defines an order:
repeated keys by how often they occur, pay errors by their size. Everything else is in load order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.functions import rules
from rowaudit.operators.checks import duplicate_keys
from rowaudit.sources.storage import checkpoint_dir

# monotonically_increasing_id numbers a partition's rows below this bit and partitions above it.
PARTITION_BIT = 33


def all_findings(ts: DataFrame, campuses: DataFrame) -> DataFrame:
    """``(check_no, row_id, record_id, gravity, row_json)``: every result row of every check.

    The seven row-level checks read the timesheets once; ``row_json`` is the check's full
    result row. A repeated key has no ``row_id``.
    """
    hits = [F.when(rules.flag(c.fails()),
                   F.struct(F.lit(c.no).alias("check_no"), preset.gravity(c).alias("gravity"),
                            F.to_json(F.struct(*preset.result_columns(c))).alias("row_json")))
            for c in preset.CHECKS if c.fails is not None]
    rows = preset.with_campus_flag(ts, campuses).select("row_id", "record_id", F.inline(F.array_compact(F.array(*hits))))
    repeated = duplicate_keys(ts, ["record_id"])
    keys = repeated.select(F.lit(None).cast("long").alias("row_id"), "record_id", F.lit(1).alias("check_no"),
                           F.col("occurrence_count").cast("double").alias("gravity"),
                           F.to_json(F.struct(*repeated.columns)).alias("row_json"))
    return keys.unionByName(rows).select("check_no", "row_id", "record_id", "gravity", "row_json")


def reading_order() -> list[Column]:
    """Within a check: gravest first, repeated keys of one count in descending order, then load order."""
    key = F.when(F.col("row_id").isNull(), F.col("record_id"))
    return [F.col("gravity").desc_nulls_last(), key.desc_nulls_last(), F.col("row_id").asc_nulls_last()]


def first(found: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` findings of each check, with their position from 1."""
    place = F.row_number().over(Window.partitionBy("check_no").orderBy(*reading_order()))
    return (found.withColumn("position", place).where(F.col("position") <= limit)
            .select("check_no", F.col("position").cast("int").alias("position"), "row_id", "record_id", "row_json"))


def positioned(found: DataFrame) -> DataFrame:
    """All findings in reading order, with gapless positions from 1 within each check.

    One range-partitioned sort puts them in order. The sorted rows are kept in the checkpoint
    folder; how many of a check's rows each partition holds, one row per check and partition,
    gives where the next partition goes on counting. Rows stay in their sorted partitions.
    """
    checkpoint_dir(found.sparkSession)
    place = F.monotonically_increasing_id()
    ordered = found.orderBy("check_no", *reading_order()).withColumn("__place", place).checkpoint()
    ordered = ordered.withColumn("__part", F.shiftright("__place", PARTITION_BIT))
    before = Window.partitionBy("check_no").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy("check_no", "__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__place").alias("__first"))
              .select("check_no", "__part", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    return (ordered.join(F.broadcast(starts), ["check_no", "__part"])
            .withColumn("position", F.col("__before") + F.col("__place") - F.col("__first") + 1)
            .select("check_no", "position", "row_id", "record_id", "row_json"))
