"""Join helpers: an explicit size check before any broadcast, and salting for hot keys.

Sides whose size depends on the data are never hinted: adaptive query execution
measures them at run time and turns a small build side into a broadcast. Only a side
that passes ``bounded_rows`` gets a broadcast hint.

A key that holds a large share of a table (or NULL, which never matches) would send
all its rows to one task of a shuffle join. ``salted_join`` spreads such rows over
``salts`` tasks by a hash of the row and copies the other side's rows of those keys
once per salt. Hot keys are those with at least ``hot_rows`` rows, so there are at
most ``rows / hot_rows`` of them: 100,000 keys for 10^11 rows. That bound is what makes
broadcasting the hot set safe without counting it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is sent whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
# A key with at least this many rows is hot; its rows are spread over SALTS tasks.
HOT_KEY_ROWS = 1_000_000
SALTS = 32
# Words of 64 bits in the filter that tells which values can be repeated; it is sent whole to every task.
FILTER_WORDS = 1 << 20


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when the row count is proven small; otherwise the plain side.

    ``max_rows=None`` skips the check and leaves the choice to adaptive execution, for
    sides that grow with the data and would cost a job of their own to count.
    """
    if max_rows is None:
        return df
    return F.broadcast(df) if bounded_rows(df, max_rows) else df


def distinct_values(lookup: DataFrame, column: str, alias: str) -> DataFrame:
    """Non-NULL distinct values of one lookup column, renamed to ``alias``."""
    return lookup.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def flag_membership(df: DataFrame, key: str | Column, lookup: DataFrame, lookup_column: str,
                    flag: str, max_broadcast_rows: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add boolean ``flag``: the key equals some lookup value exactly. NULL keys get False.

    The lookup is reduced to distinct values first, so the left join never multiplies rows.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    marker = f"__{flag}_value"
    values = distinct_values(lookup, lookup_column, marker).withColumn(f"__{flag}_hit", F.lit(True))
    values = checked_broadcast(values, max_broadcast_rows)
    joined = df.join(values, key_col == F.col(marker), "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"__{flag}_hit"), F.lit(False))).drop(
        marker, f"__{flag}_hit")


def split_repeats(df: DataFrame, column: str, words: int = FILTER_WORDS) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``column`` may be repeated, and rows whose value is NULL or certainly unique.

    All rows of a repeated value are in the first part, with a few unique ones. Only hashes of the
    values are shuffled: those that occur twice set a bit in a filter of at most ``words`` rows, which
    is broadcast. So an operator that compares repeated rows need not shuffle the rest of a table.
    """
    twice = (df.where(F.col(column).isNotNull()).groupBy(F.xxhash64(column).alias("__hash"))
             .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1))
    return split_by_hash(df, column, twice, words)


def split_by_hash(df: DataFrame, column: str, hashes: DataFrame, words: int = FILTER_WORDS) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``column`` may have a hash listed in ``hashes``, and rows where it is NULL or certainly has none.

    Each hash (``__hash``) sets a bit in a filter of at most ``words`` rows, which is broadcast.
    """
    def word(h: Column) -> Column:
        return F.pmod(h, F.lit(words))

    def bit(h: Column) -> Column:
        return F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int")

    value, listed = F.xxhash64(column), F.col("__hash")
    marks = (hashes.select(word(listed).alias("__word"), bit(listed).alias("__bit"))
             .groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")))
    marked = df.join(F.broadcast(marks), word(value) == F.col("__word"), "left")
    may_match = F.col(column).isNotNull() & F.coalesce(F.getbit("__bits", bit(value)) == 1, F.lit(False))
    return marked.where(may_match).select(*df.columns), marked.where(~may_match).select(*df.columns)


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Non-NULL values of ``key`` carried by at least ``hot_rows`` rows (map-side combined)."""
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__hot_key"))
            .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= hot_rows).select("__hot_key"))


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str,
                hot: DataFrame, salts: int = SALTS, also: Column | None = None) -> DataFrame:
    """Equi-join ``big[big_key] == small[small_key]`` that spreads hot and NULL keys.

    ``also`` is a further condition on the joined rows, such as an interval that must hold.

    ``hot`` is a one-column frame ``__hot_key`` of hot key values. Rows of ``big`` with a
    hot or NULL key get a salt from a hash of the whole row (deterministic, so a retried
    task reproduces it); other rows get salt 0. Rows of ``small`` with a hot key are
    repeated for every salt, others appear once with salt 0. ``how`` is any join type that
    keeps ``big`` on the left (inner, left, left_semi, left_anti).
    """
    marks = F.broadcast(hot.withColumn("__is_hot", F.lit(True)))
    row_salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    b = (big.join(marks, F.col(big_key) == F.col("__hot_key"), "left")
         .withColumn("__salt", F.when(F.col("__is_hot") | F.col(big_key).isNull(), row_salt)
                     .otherwise(F.lit(0)))
         .drop("__hot_key", "__is_hot"))
    marks_small = marks.select(F.col("__hot_key").alias("__hot_key_s"), F.col("__is_hot").alias("__is_hot_s"))
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    s = (small.join(marks_small, F.col(small_key) == F.col("__hot_key_s"), "left")
         .withColumn("__salt_s", F.explode(F.when(F.col("__is_hot_s"), every).otherwise(F.array(F.lit(0)))))
         .drop("__hot_key_s", "__is_hot_s"))
    on = (F.col(big_key) == F.col(small_key)) & (F.col("__salt") == F.col("__salt_s"))
    joined = b.join(s, on if also is None else on & also, how)
    return joined.drop("__salt", "__salt_s")


def flag_held(df: DataFrame, key: str, lookup: DataFrame, lookup_column: str, flag: str,
              hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add boolean ``flag``: the key equals some value of a lookup that grows with the data. NULL keys get False.

    Few keys are missing from such a lookup. Only rows whose key may be one of them are shuffled, to settle
    it exactly. ``df`` is read several times, so a costly one should be stored first.
    """
    marker, hit = f"__{flag}_value", f"__{flag}_missing"
    keys = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(marker)).agg(F.count(F.lit(1)).alias("__n"))
    held = distinct_values(lookup, lookup_column, "__held")
    missing = keys.join(held, F.col(marker) == F.col("__held"), "left_anti")
    unsure, sure = split_by_hash(df, key, missing.select(F.xxhash64(marker).alias("__hash")))
    hot = missing.where(F.col("__n") >= hot_rows).select(F.col(marker).alias("__hot_key"))
    settled = salted_join(unsure, missing.select(marker, F.lit(True).alias(hit)), key, marker, "left", hot)
    return (settled.withColumn(flag, F.col(hit).isNull()).drop(marker, hit)
            .unionByName(sure.withColumn(flag, F.col(key).isNotNull())))
