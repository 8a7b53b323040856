"""Profiling: where a table is dirty, before rules are written.

The exact profile stacks the columns into (column, value) pairs and counts them with
one ``groupBy``; partial aggregation collapses repeated values on every task, so the
shuffle carries distinct values, not rows. Every statistic (NULLs, NaNs, blanks,
distinct count, range) is then read off those value counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.functions.columns import iso_date, present_double
from rowaudit.operators.joins import HOT_KEY_ROWS, hot_keys, salted_join

# Relative standard deviation of the cardinality sketch; estimates below the exact
# threshold are replaced by an exact count, which is cheap at that size.
SKETCH_RSD = 0.01
EXACT_BELOW = 2_000


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _stacked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column index, text value, number value) for every cell of ``columns``."""
    cells = []
    for i, c in enumerate(columns):
        if _is_double(df, c):
            cells.append(F.struct(F.lit(i).alias("i"), F.lit(None).cast("string").alias("t"),
                                  F.col(c).cast("double").alias("d")))
        else:
            cells.append(F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("t"),
                                  F.lit(None).cast("double").alias("d")))
    return df.select(F.inline(F.array(*cells)))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: NULLs, NaNs, blanks, distinct values and range, from one value-count shuffle."""
    counts = _stacked(df, columns).groupBy("i", "t", "d").agg(F.count(F.lit(1)).alias("c"))
    is_null = F.col("t").isNull() & F.col("d").isNull()
    is_nan = F.coalesce(F.isnan("d"), F.lit(False))
    present = ~is_null & ~is_nan
    blank = F.coalesce(F.rtrim("t") == F.lit(""), F.lit(False))
    stats = counts.groupBy("i").agg(
        F.sum(F.when(is_null, F.col("c")).otherwise(0)).alias("null_count"),
        F.sum(F.when(is_nan, F.col("c")).otherwise(0)).alias("nan_count"),
        F.sum(F.when(blank, F.col("c")).otherwise(0)).alias("blank_count"),
        F.count_if(present).alias("distinct_count"),
        F.min(F.when(present, F.col("d"))).alias("min_number"),
        F.max(F.when(present, F.col("d"))).alias("max_number"),
        F.min("t").alias("min_text"), F.max("t").alias("max_text"))
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("i") + 1)
    doubles = F.array(*[F.lit(_is_double(df, c)) for c in columns])
    is_dbl = F.element_at(doubles, F.col("i") + 1)
    # Columns that have no rows at all still get a profile row.
    every = df.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("i"))
    stats = every.join(stats, "i", "left")
    zero = F.lit(0).cast("long")
    return stats.select(
        names.alias("column_name"),
        F.coalesce(F.col("null_count").cast("long"), zero).alias("null_count"),
        F.when(is_dbl, F.coalesce(F.col("nan_count").cast("long"), zero)).alias("nan_count"),
        F.when(~is_dbl, F.coalesce(F.col("blank_count").cast("long"), zero)).alias("blank_count"),
        F.coalesce(F.col("distinct_count").cast("long"), zero).alias("distinct_count"),
        "min_number", "max_number", "min_text", "max_text")


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimated distinct non-NULL, non-NaN values per column with a HyperLogLog++ sketch.

    The columns are stacked into (column, value) cells and sketched by one ``groupBy`` on
    the column index, so each task keeps one fixed-size sketch per column. Columns whose
    estimate is below ``EXACT_BELOW`` are recounted exactly with a map-side-combined
    ``groupBy`` (at most that many groups each), so small cardinalities are exact and
    large ones stay within the sketch's error. Only one number per column reaches the
    driver between the two passes.
    """
    cells = _stacked(df, columns)
    present = cells.where(F.col("t").isNotNull() | (F.col("d").isNotNull() & ~F.isnan("d")))
    rows_and_sketches = present.groupBy("i").agg(
        F.approx_count_distinct(F.xxhash64("t", "d"), SKETCH_RSD).alias("estimate")).collect()
    estimates = {r["i"]: int(r["estimate"]) for r in rows_and_sketches}
    small = [i for i in range(len(columns)) if estimates.get(i, 0) < EXACT_BELOW]
    exact = {}
    if small:
        got = (present.where(F.col("i").isin(small)).groupBy("i", "t", "d").agg(F.lit(1).alias("__one"))
               .groupBy("i").agg(F.count(F.lit(1)).alias("exact")).collect())
        exact = {r["i"]: int(r["exact"]) for r in got}
    values = [(c, exact.get(i, 0) if i in small else estimates[i]) for i, c in enumerate(columns)]
    counts = df.sparkSession.createDataFrame(values, "column_name string, approx_distinct bigint")
    total = df.agg(F.count(F.lit(1)).cast("long").alias("exact_rows"))
    return counts.join(F.broadcast(total), how="left").select("column_name", "approx_distinct", "exact_rows")


def quantiles_by(df: DataFrame, group: str, value: str, probabilities: Sequence[float],
                 names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count of present values and approximate quantiles (rank error 1/accuracy)."""
    v = present_double(value)
    q = F.percentile_approx(v, list(probabilities), accuracy)
    grouped = (df.where(v.isNotNull()).groupBy(group)
               .agg(F.count(F.lit(1)).alias("n"), q.alias("__q")))
    return grouped.select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each column (NULL counted as a value), ranked from 1.

    Values are counted with a map-side-combined ``groupBy``; the ranking keeps ``k`` rows per
    column and task before its shuffle.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    counts = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    return (counts.withColumn("value_rank", F.row_number().over(w)).where(F.col("value_rank") <= k)
            .select("column_name", F.col("value_rank").cast("int").alias("value_rank"), "value", "rows"))


def latency_stats(df: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per group: day differences end - start over rows where both are valid ISO dates."""
    days = F.datediff(iso_date(end), iso_date(start)).cast("long")
    return (df.select(group, days.alias("__d")).where(F.col("__d").isNotNull()).groupBy(group)
            .agg(F.count(F.lit(1)).alias("rows"), F.min("__d").alias("min_days"),
                 F.max("__d").alias("max_days"), F.avg("__d").alias("avg_days"),
                 F.count_if(F.col("__d") < 0).alias("negative_rows"),
                 F.count_if(F.col("__d") == 0).alias("same_day_rows")))


def robust_outliers(df: DataFrame, key: str, value: str, order: str, min_rows: int = 5,
                    threshold: float = 3.5, scale: float = 0.6745, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Rows far from their key's median by the modified z-score ``scale * (x - median) / MAD``.

    Exact medians without gathering a key's rows in one task: values are counted per
    (key, value) with a map-side-combined ``groupBy``, so a hot key contributes one row per
    distinct value. The median is read off the running counts of that histogram, and the
    absolute deviations form a second histogram (value counts regrouped by |value - median|)
    whose median is the MAD. Only the final scoring touches every row, through a salted
    join with one statistics row per key. An even count takes the mean of the two middle
    values.
    """
    v = present_double(value)
    rows = df.where(F.col(key).isNotNull() & v.isNotNull()).select(order, key, v.alias("__x"))
    hist = rows.groupBy(key, "__x").agg(F.count(F.lit(1)).alias("__w"))
    med = weighted_median(hist, key, "__x", "__w", "median").where(F.col("__n") >= min_rows).drop("__n")
    dev = (hist.join(med, key).groupBy(key, F.abs(F.col("__x") - F.col("median")).alias("__ad"))
           .agg(F.sum("__w").alias("__w")))
    mad = weighted_median(dev, key, "__ad", "__w", "mad").drop("__n")
    stats = med.join(mad, key).where(F.col("mad") > 0).withColumnRenamed(key, "__k")
    scored = (salted_join(rows, stats, key, "__k", "inner", hot_keys(rows, key, hot_rows))
              .withColumn("score", F.lit(scale) * (F.col("__x") - F.col("median")) / F.col("mad")))
    return scored.where(F.abs("score") > threshold).select(
        order, key, F.col("__x").alias(value), F.col("median").alias("median_hours"), "score")


def weighted_median(hist: DataFrame, key: str, value: str, weight: str, name: str) -> DataFrame:
    """``(key, name, __n)``: the exact median of each key's values given as (value, weight)
    pairs, and the total weight ``__n``. The window over a key holds one row per distinct
    value, not one per original row."""
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("__upto", F.sum(weight).over(w)).withColumn(
        "__n", F.sum(weight).over(Window.partitionBy(key)))
    # 1-based ranks of the two middle values; equal for an odd count.
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    start = F.col("__upto") - F.col(weight) + 1
    cum = cum.withColumns({
        "__has_lo": (start <= lo) & (F.col("__upto") >= lo),
        "__has_hi": (start <= hi) & (F.col("__upto") >= hi),
    })
    return (cum.where(F.col("__has_lo") | F.col("__has_hi")).groupBy(key)
            .agg(F.max(F.when(F.col("__has_lo"), F.col(value))).alias("__lo"),
                 F.max(F.when(F.col("__has_hi"), F.col(value))).alias("__hi"),
                 F.max("__n").alias("__n"))
            .select(key, ((F.col("__lo") + F.col("__hi")) / 2).alias(name), "__n"))


def near_misses(df: DataFrame, column: str, allowed: DataFrame, allowed_column: str) -> DataFrame:
    """Values not exactly allowed that equal exactly one allowed value once trimmed of white
    space and lower-cased, with that canonical value and their row count."""
    def canon(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))

    values = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    allowed_vals = allowed.select(F.col(allowed_column).alias("canonical")).where(
        F.col("canonical").isNotNull()).distinct()
    exact = allowed_vals.select(F.col("canonical").alias("__exact"))
    unique_canon = (allowed_vals.groupBy(canon(F.col("canonical")).alias("__k"))
                    .agg(F.count(F.lit(1)).alias("__m"), F.max("canonical").alias("canonical"))
                    .where(F.col("__m") == 1).drop("__m"))
    misses = values.join(exact, F.col("value") == F.col("__exact"), "left_anti")
    return (misses.join(unique_canon, canon(F.col("value")) == F.col("__k"))
            .select(F.lit(column).alias("column_name"), "value", "canonical", "rows"))
