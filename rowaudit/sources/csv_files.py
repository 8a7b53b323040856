"""Headered CSV files read and written with Spark's CSV data source.

Columns bind by header name, not position: every field is read as text and selected by
name, so column order and extra columns do not matter and a missing column is an error.
Typing then follows the load rules: empty numbers and empty campus become NULL, other
empty text stays '', and a malformed number stops the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.functions.columns import present_double
from rowaudit.sources import files
from rowaudit.sources.upload_csv import DECIMAL_NUMBER, split_fields, without_cr

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}


def write_csv_table(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write ``columns`` in that order as headered CSV part files, replacing ``path`` if this
    library wrote it."""
    files.ensure_replaceable(df.sparkSession, path)
    df.select(*columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    files.mark_owned(df.sparkSession, path)


def _physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as they lie in the files, with the split of the file they were read from and their
    place in it. ``odd`` tells whether a line holds an odd number of quotes."""
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at"))
            .withColumn("odd", F.pmod(quotes, F.lit(2))))


def _joined_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Records whose fields hold line breaks, put together from their lines; ``at`` is the first line's.

    A line begins a record when the quotes before it are even in number. Each split's own count
    says whether the next one starts inside a field, so splits are worked on side by side. Lines
    at the head of a split that begin no record belong to the last one begun before it.
    """
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = splits.select("file", "split", F.coalesce(F.sum("odd").over(before), F.lit(0)).alias("carried"))
    earlier = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.col("carried") + F.coalesce(F.sum("odd").over(earlier), F.lit(0))
    begun = lines.join(inside, ["file", "split"]).withColumn("begin", F.when(quotes % 2 == 0, F.col("at")))
    last = (begun.groupBy("file", "split").agg(F.max("begin").alias("last"))
            .select("file", "split", F.last("last", ignorenulls=True).over(before).alias("open")))
    so_far = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    of = F.coalesce(F.last("begin", ignorenulls=True).over(so_far), F.col("open"))
    parts = F.array_sort(F.collect_list(F.struct("split", "at", "line")))
    return (begun.join(last, ["file", "split"]).withColumn("record", of).groupBy("file", "record")
            .agg(F.array_join(F.transform(parts, lambda x: x.line), "\n").alias("line"))
            .select("file", F.col("record").alias("at"), "line")
            .orderBy("at"))


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The fields of headered CSV files whose quoted fields may hold line breaks, as text.

    Large files are read by many tasks. Files without such fields need no shuffle. Every file
    must begin with the header ``columns``; another one raises. A quote that is never closed makes the
    rest of its file one record.
    """
    lines = _physical_lines(spark, path)
    splits = lines.groupBy("file", "split").agg(F.sum("odd").alias("odd"), F.min("at").alias("first"))
    broken = splits.where("odd > 0").limit(1).count() > 0
    records = _joined_lines(lines, splits) if broken else lines.select("file", "at", "line")
    heads = splits.where(F.col("split") == 0).select("file", F.col("first").alias("at"), F.lit(True).alias("head"))
    record = without_cr(F.col("line"))
    same = split_fields(record) == F.array(*[F.lit(c) for c in columns])
    data = F.when(F.col("head").isNull(), record != F.lit("")).when(same, F.lit(False)).otherwise(
        F.raise_error(F.concat(F.lit("unlike header in "), F.col("file"))).cast("boolean"))
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    fields = F.from_csv(record, schema, CSV_OPTIONS | {"header": "false", "multiLine": "true"})
    return records.join(heads, ["file", "at"], "left").where(data).select(fields.alias("__row")).select("__row.*")


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read headered CSV as text, binding ``columns`` by header name (a missing one raises).

    The files of one folder must share a layout: one with another header raises when it is read.
    With ``multi_line``, quoted fields may hold line breaks.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("enforceSchema", "false").csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    if multi_line:
        raw = read_records(spark, path, raw.columns)
    return raw.select(*[F.col(c).cast("string") for c in columns])


def normalize(df: DataFrame, numeric: Sequence[str], empty_as_null: Sequence[str]) -> DataFrame:
    """Type text fields: numbers to doubles (NaN as NULL), '' to NULL for ``numeric`` and
    ``empty_as_null`` columns, and '' kept for every other text column. A malformed number
    raises an error when the rows are computed, as an aborted load would."""
    out = {}
    for c in df.columns:
        v = F.col(c)
        if c in numeric:
            bad = v.isNotNull() & (v != F.lit("")) & ~v.rlike(DECIMAL_NUMBER)
            typed = F.when(v.isNull() | (v == F.lit("")), F.lit(None).cast("double")).otherwise(
                F.trim(v).try_cast("double"))
            out[c] = F.when(bad, F.raise_error(F.concat(F.lit(f"malformed number in {c}: "), v)).cast(
                "double")).otherwise(present_double(typed))
        elif c in empty_as_null:
            out[c] = F.when(v != F.lit(""), v)
        else:
            out[c] = F.coalesce(v, F.lit(""))
    return df.select(*[out[c].alias(c) for c in df.columns])
