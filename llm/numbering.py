"""Running totals and row numbers within groups, where one group may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKETS = 1024


def running_total(rows: DataFrame, group: list[str], order: Column, ties: list[str], amount: str, out: str) -> DataFrame:
    """Append `out`: the sum of `amount` over the rows of a group that come before each row.

    Rows are ordered by the non-negative hash `order`, then `ties`. Each group is cut into 1,024
    ranges of the hash: ranges are totalled first, with partial sums on each task, so no task
    has to hold or sort a whole group. Rows are dealt by group and range even where an earlier
    step has dealt them by group alone. `group` columns must not be null.
    """
    cut = rows.withColumn("_order", order).withColumn("_range", F.floor(F.col("_order") / F.lit((1 << 62) // BUCKETS)).cast("int"))
    before = lambda keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (cut.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(before(group, ["_range"])), F.lit(0))).drop("_sum"))
    inner = F.coalesce(F.sum(amount).over(before([*group, "_range"], ["_order", *ties])), F.lit(0))
    return cut.repartition(*group, "_range").join(ranges, [*group, "_range"]).withColumn(out, F.col("_before") + inner).drop("_order", "_range", "_before")


def hash_order(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)
