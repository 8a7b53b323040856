"""Numbering within groups, where one group may hold more rows than a task should."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A group is numbered in spans of this many load positions, each in a task of its own.
SPAN_ROWS = 100_000


def numbered(df: DataFrame, group: Sequence[str], order: str, value: str, previous: str,
             position: str = "position", size: str = "size", span_rows: int = SPAN_ROWS) -> DataFrame:
    """Add the row's ``position`` in its group, from 1, the ``value`` of the row before it, and
    the group's ``size``.

    ``order`` is a whole number that no two rows share, so a span of ``span_rows`` numbers holds
    at most as many rows of a group, however large the group is. Rows are numbered within their
    span; each span's row count and last value, one row per group and span, give the start of
    the next. Group columns must not be NULL.
    """
    spans = df.withColumn("__span", F.floor(F.col(order) / F.lit(span_rows)).cast("long"))
    keys = [*group, "__span"]
    earlier = Window.partitionBy(*group).orderBy("__span")
    starts = (spans.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.max_by(value, order).alias("__last"))
              .select(*keys, F.coalesce(F.sum("__n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
                      F.lag("__last").over(earlier).alias("__from"),
                      F.sum("__n").over(Window.partitionBy(*group)).alias(size)))
    within = Window.partitionBy(*keys).orderBy(order)
    local = spans.withColumns({"__at": F.row_number().over(within), "__prior": F.lag(value).over(within)})
    return (local.join(starts, keys)
            .withColumns({position: F.col("__before") + F.col("__at"),
                          previous: F.when(F.col("__at") == 1, F.col("__from")).otherwise(F.col("__prior"))})
            .drop("__span", "__at", "__prior", "__before", "__from"))


def replacement_chains(df: DataFrame, group: Sequence[str], key: str, order: str,
                       span_rows: int = SPAN_ROWS) -> DataFrame:
    """The distinct keys of each group with two or more, in order of their first row, each with
    the key it replaces (NULL for the first). Rows with a NULL group column or key are left out.
    """
    first = f"first_{order}"
    firsts = df.dropna(subset=[*group, key]).groupBy(*group, key).agg(F.min(order).alias(first))
    return numbered(firsts, group, first, key, "replaces", span_rows=span_rows).where("size > 1").select(
        *group, key, "position", "replaces", first)
