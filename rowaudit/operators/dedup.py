"""Repeated keys: keeping the latest copy, telling conflicts from exact copies, and the
pay a repeated record would count twice.

Every operator here is a ``groupBy`` on the key with partial aggregation; the row to
keep is chosen with ``max`` over a struct ordered (load time, row id), so no window
has to hold a whole key group and no join back to the table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit.functions.columns import present_double
from rowaudit.operators.joins import split_repeats


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                   count_name: str = "copies") -> DataFrame:
    """One row per non-NULL key: the ``carry`` columns of the row greatest by ``order``.

    Ties in the first order column go to the next one, so the choice is deterministic.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__c_{c}") for c in carry]))
    grouped = (df.where(F.col(key).isNotNull()).groupBy(key)
               .agg(best.alias("__best"), F.count(F.lit(1)).alias(count_name)))
    return grouped.select(key, *[F.col(f"__best.__c_{c}").alias(c) for c in carry], count_name)


def conflicting_copies(df: DataFrame, key: str, content: Sequence[str]) -> DataFrame:
    """Keys carried by two or more rows whose content differs, with the differing columns.

    NULL equals NULL and NaN equals NaN. Rows whose key is certainly unique are left out before
    any content is shuffled. Distinct versions come from a first ``groupBy`` of
    key and content; a second ``groupBy`` of the key takes per-column minimum, maximum and
    NULL count, which shows whether a column takes more than one value. Both steps
    aggregate partially on each task, so a key held by many rows never lands whole in one
    task.
    """
    again, _ = split_repeats(df, key)
    versions = (again.groupBy(key, *[c for c in content if c != key])
                .agg(F.count(F.lit(1)).alias("__rows")))
    aggs = [F.sum("__rows").alias("copies"), F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(content):
        aggs += [F.min(c).alias(f"__min{i}"), F.max(c).alias(f"__max{i}"),
                 F.sum(F.when(F.col(c).isNull(), F.col("__rows")).otherwise(0)).alias(f"__nul{i}")]
    per_key = versions.groupBy(key).agg(*aggs).where((F.col("copies") > 1) & (F.col("versions") > 1))
    differs = [F.when((F.col(f"__min{i}") != F.col(f"__max{i}"))
                      | ((F.col(f"__nul{i}") > 0) & (F.col(f"__nul{i}") < F.col("copies"))), F.lit(c))
               for i, c in enumerate(content)]
    return per_key.select(key, F.col("copies").cast("long").alias("copies"),
                          F.col("versions").cast("long").alias("versions"),
                          F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing_columns"))


def repeated_key_exposure(df: DataFrame, key: str, amount: str, order: Sequence[str]) -> DataFrame:
    """Per key carried by two or more rows: copies, total amount, the kept copy's amount and
    the difference. NULL and NaN amounts count as 0; the kept copy is the greatest by ``order``."""
    amt = F.coalesce(present_double(amount), F.lit(0.0))
    grouped = (df.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("copies"), F.sum(amt).alias("total_pay"),
                    F.max(F.struct(*[F.col(c) for c in order], amt.alias("__amt"))).alias("__kept"))
               .where(F.col("copies") > 1))
    return grouped.select(key, "copies", "total_pay", F.col("__kept.__amt").alias("kept_pay"),
                          (F.col("total_pay") - F.col("__kept.__amt")).alias("double_counted_pay"))


def keys_per_group(df: DataFrame, group: Sequence[str], key: str, min_keys: int = 2) -> DataFrame:
    """Groups (all group columns non-NULL) holding at least ``min_keys`` distinct non-NULL keys."""
    present = F.lit(True)
    for g in group:
        present = present & F.col(g).isNotNull()
    return (df.where(present).groupBy(*group)
            .agg(F.count_distinct(key).alias("records"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("records") >= min_keys))


def group_total_over(df: DataFrame, group: Sequence[str], value: str, cap: float,
                     count_name: str = "sheets", total_name: str = "total_hours",
                     decimals: int = 6) -> DataFrame:
    """Groups whose total of present values, rounded to ``decimals``, exceeds ``cap``."""
    present = F.lit(True)
    for g in group:
        present = present & F.col(g).isNotNull()
    total = F.round(F.sum(present_double(value)), decimals)
    return (df.where(present).groupBy(*group)
            .agg(F.count(F.lit(1)).alias(count_name), total.alias(total_name))
            .where(F.col(total_name) > F.lit(cap)))
