"""Test data with a known number of planted defects, generated by Spark.

Every random draw is a hash of (seed, row number, field name), so the same ``n`` and
seed give the same rows however the job is partitioned or retried. Defects are
planted on disjoint row sets of exact sizes, chosen by ranking rows on a seeded hash:

* ``inject_defects`` ranks the whole table and keeps the plan's total with a
  distributed top-k, which suits fixed counts;
* ``inject_by_block`` ranks within blocks of consecutive records, so counts grow with
  the table and no step gathers more than one block.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.sources.storage import checkpoint_dir

# Clean domains of generated timesheets.
DEPARTMENTS = ("Admissions", "Career Services", "Facilities", "Financial Aid", "IT Services",
               "Library", "Registrar", "Student Success")
FIRST_PERIOD_END = "2026-01-01"
PERIOD_DAYS = 181                      # 2026-01-01 .. 2026-06-30
EMPLOYEE_IDS = (1000, 800, 767)        # ids EMP-1000.. within a range of 800, pool of 767
SUPERVISORS = 40

# Default plan: defect kind -> rows, in planting order.
DEFAULT_PLAN: dict[str, int] = {
    "missing_rate": 38, "missing_campus": 15, "negative_hours": 17, "excessive_hours": 17,
    "low_rate": 25, "short_pay": 106, "backdated_approval": 18, "bad_campus": 10, "bad_status": 8,
}
BLOCK_ROWS = 2500
BLOCK_DUPLICATES = 12
BAD_CAMPUS = "Campus Z"
BAD_STATUS = "Unknown"


def draw(seed: int, row: Column, field: str, modulus: int) -> Column:
    """A seeded integer in ``[0, modulus)`` for one row and field."""
    return F.pmod(F.xxhash64(F.lit(seed), row, F.lit(field)), F.lit(modulus))


def _pick(values: Sequence[str], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))


def campus_names(campuses: DataFrame, column: str = "campus") -> list[str]:
    """The lookup's campus names, sorted."""
    values = campuses.select(column).where(F.col(column).isNotNull()).distinct()
    return sorted(r[0] for r in values.collect())


def employee_pool_offset(seed: int) -> tuple[int, int]:
    """Multiplier and shift of an affine permutation of the 800 candidate ids.

    The multiplier is coprime to 800, so the first 767 slots map to 767 distinct ids.
    """
    rng = random.Random(seed)
    a = rng.choice([m for m in range(1, EMPLOYEE_IDS[1]) if m % 2 and m % 5])
    return a, rng.randrange(EMPLOYEE_IDS[1])


def generate_records(spark: SparkSession, n: int, seed: int, campuses: Sequence[str]) -> DataFrame:
    """``n`` clean, seeded timesheet rows that pass every check (the 13 content columns)."""
    if not campuses:
        raise ValueError("at least one campus is needed")
    i = F.col("id")
    a, b = employee_pool_offset(seed)
    slot = draw(seed, i, "employee", EMPLOYEE_IDS[2])
    emp = F.lit(EMPLOYEE_IDS[0]) + F.pmod(slot * F.lit(a) + F.lit(b), F.lit(EMPLOYEE_IDS[1]))
    hours_c = F.lit(100) + draw(seed, i, "hours", 3901)
    rate_c = F.lit(725) + draw(seed, i, "rate", 2276)
    period = F.date_add(F.lit(FIRST_PERIOD_END).cast("date"), draw(seed, i, "period", PERIOD_DAYS).cast("int"))
    submitted = F.date_add(period, draw(seed, i, "submitted", 4).cast("int"))
    approved = F.date_add(submitted, (F.lit(1) + draw(seed, i, "approved", 5)).cast("int"))
    base = spark.range(1, n + 1)
    return base.select(
        F.format_string("TS-%06d", i).alias("record_id"),
        F.format_string("EMP-%d", emp).alias("employee_id"),
        F.format_string("Employee %d", F.lit(1000) + draw(seed, i, "name", 1000)).alias("employee_name"),
        _pick(campuses, draw(seed, i, "campus", len(campuses))).alias("campus"),
        _pick(DEPARTMENTS, draw(seed, i, "department", len(DEPARTMENTS))).alias("department"),
        period.cast("string").alias("pay_period_end"),
        (hours_c / F.lit(100.0)).alias("hours_worked"),
        (rate_c / F.lit(100.0)).alias("hourly_rate"),
        (F.floor((hours_c * rate_c + F.lit(50)) / F.lit(100)) / F.lit(100.0)).alias("calculated_pay"),
        _pick(preset.PAY_STATUSES, draw(seed, i, "status", 4)).alias("pay_status"),
        submitted.cast("string").alias("submitted_date"),
        approved.cast("string").alias("approved_date"),
        F.format_string("SUP-%03d", F.lit(1) + draw(seed, i, "supervisor", SUPERVISORS)).alias("supervisor_id"),
    )


def _pay(hours: Column, rate: Column) -> Column:
    return F.round(hours * rate, 2)


def apply_defect(df: DataFrame, kind: Column, seed: int, key: str) -> DataFrame:
    """Apply the mutation named by ``kind`` (NULL leaves the row clean); pay follows a changed
    hours or rate."""
    k = F.col(key)
    hours = (F.when(kind == "negative_hours", -(F.lit(50) + draw(seed, k, "neg", 951)) / F.lit(100.0))
             .when(kind == "excessive_hours", (F.lit(4100) + draw(seed, k, "exc", 7401)) / F.lit(100.0))
             .otherwise(F.col("hours_worked")))
    rate = (F.when(kind == "missing_rate", F.lit(None).cast("double"))
            .when(kind == "low_rate", (F.lit(425) + draw(seed, k, "low", 300)) / F.lit(100.0))
            .otherwise(F.col("hourly_rate")))
    share = (F.lit(5) + draw(seed, k, "short", 46)) / F.lit(100.0)
    pay = (F.when(kind == "missing_rate", F.lit(None).cast("double"))
           .when(kind.isin("negative_hours", "excessive_hours", "low_rate"), _pay(hours, rate))
           .when(kind == "short_pay", F.round(F.col("hours_worked") * F.col("hourly_rate") * share, 2))
           .otherwise(F.col("calculated_pay")))
    campus = (F.when(kind == "missing_campus", F.lit(None).cast("string"))
              .when(kind == "bad_campus", F.lit(BAD_CAMPUS)).otherwise(F.col("campus")))
    status = F.when(kind == "bad_status", F.lit(BAD_STATUS)).otherwise(F.col("pay_status"))
    back = (F.lit(1) + draw(seed, k, "back", 9)).cast("int")
    approved = F.when(kind == "backdated_approval",
                      F.date_sub(F.col("submitted_date").cast("date"), back).cast("string")).otherwise(
        F.col("approved_date"))
    return df.withColumns({"hours_worked": hours, "hourly_rate": rate, "calculated_pay": pay,
                           "campus": campus, "pay_status": status, "approved_date": approved,
                           "defect": kind})


def _kind_for_rank(rank: Column, plan: Mapping[str, int]) -> Column:
    out, start = None, 1
    for kind, count in plan.items():
        cond = (rank >= F.lit(start)) & (rank < F.lit(start + count))
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
        start += count
    return out


def inject_defects(df: DataFrame, key: str, plan: Mapping[str, int] = DEFAULT_PLAN, seed: int = 42) -> DataFrame:
    """Plant exactly ``plan[kind]`` defects of each kind on disjoint rows (keys must be unique).

    The planted rows are the ``sum(plan)`` smallest by a seeded hash of the key, found by a
    distributed top-k; they are numbered, mapped to kinds and joined back by key.
    """
    total = sum(plan.values())
    h = F.xxhash64(F.lit(seed), F.lit("defect"), F.col(key))
    chosen = df.select(key, h.alias("__h")).orderBy("__h", key).limit(total)
    ranked = chosen.withColumn("__rank", F.row_number().over(Window.orderBy("__h", key)))
    kinds = F.broadcast(ranked.select(F.col(key).alias("__k"), _kind_for_rank(F.col("__rank"), plan).alias("__kind")))
    joined = df.join(kinds, F.col(key) == F.col("__k"), "left")
    return apply_defect(joined, F.col("__kind"), seed, key).drop("__k", "__kind")


def inject_by_block(df: DataFrame, key: str, block_of: Column, plan: Mapping[str, int] = DEFAULT_PLAN,
                    duplicates: int = BLOCK_DUPLICATES, seed: int = 42) -> DataFrame:
    """Plant ``plan`` in every block of rows (rows sharing ``block_of``) and append exact copies
    of ``duplicates`` clean rows per block.

    Rows are ranked by a seeded hash within their block only, so a block is the largest
    group any task holds and the counts scale exactly with the number of blocks.
    """
    total = sum(plan.values())
    w = Window.partitionBy("__block").orderBy(F.xxhash64(F.lit(seed), F.lit("block"), F.col(key)), key)
    ranked = df.withColumn("__block", block_of).withColumn("__rank", F.row_number().over(w))
    planted = apply_defect(ranked, _kind_for_rank(F.col("__rank"), plan), seed, key)
    copies = planted.where((F.col("__rank") > total) & (F.col("__rank") <= total + duplicates))
    return planted.unionByName(copies).drop("__block", "__rank")


def inject_duplicates(df: DataFrame, key: str, d: int = 12, seed: int = 42) -> DataFrame:
    """Append exact copies of ``d`` distinct clean rows (``defect`` NULL), then number all rows
    ``position`` 1..N in a seeded shuffled order."""
    h = F.xxhash64(F.lit(seed), F.lit("dup"), F.col(key))
    picked = (df.where(F.col("defect").isNull()).withColumn("__h", h).orderBy("__h", key).limit(d).drop("__h"))
    both = df.withColumn("__copy", F.lit(0)).unionByName(picked.withColumn("__copy", F.lit(1)))
    order = F.xxhash64(F.lit(seed), F.lit("shuffle"), F.col(key), F.col("__copy"))
    return dense_positions(both.withColumn("__o", order), ["__o", key, "__copy"], "position").drop(
        "__o", "__copy")


def dense_positions(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number rows 1..N in ``order`` without gathering them in one task.

    Rows are range-partitioned and sorted on ``order``; each partition's row count gives
    its starting offset (one small row per partition), and a row's position is that offset
    plus its rank inside the partition. The sorted rows are checkpointed first so both
    passes see the same partitioning. The offsets table has one row per partition, so
    broadcasting it is bounded by the partition count, not by the data.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("__pid", F.spark_partition_id()).checkpoint())
    sizes = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn("__off", F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["__off"])
    w = Window.partitionBy("__pid").orderBy(*order)
    return (sorted_rows.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
            .withColumn(name, (F.col("__off") + F.row_number().over(w)).cast("long"))
            .drop("__pid", "__off"))
