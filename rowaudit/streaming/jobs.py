"""Streaming jobs: upload ingestion, a live check monitor and late-load accounting.

All three read Parquet files as a stream, process micro-batches with ``foreachBatch``
and keep their results in per-batch folders (see :mod:`rowaudit.streaming.runner`),
so a stop and restart at any point yields the same final tables.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit import preset
from rowaudit.functions.columns import MICROS_PER_DAY, iso_date, utc_date, utc_day_start_micros
from rowaudit.sources import files, upload_csv
from rowaudit.sources.storage import output_dir
from rowaudit.sources.tables import TIMESHEETS, UPLOAD_LINES, VALID_CAMPUSES, read_table
from rowaudit.streaming.runner import file_stream, read_batches, run_available, table_glob, write_batch

INGEST_COLUMNS = ("upload_id", "line_no", "record_id", "hours_worked", "hourly_rate", "calculated_pay",
                  "received_at")
INGEST_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("record_id", T.StringType()), T.StructField("hours_worked", T.DoubleType()),
    T.StructField("hourly_rate", T.DoubleType()), T.StructField("calculated_pay", T.DoubleType()),
    T.StructField("received_at", T.TimestampType())])
COUNT_SCHEMA = T.StructType([T.StructField("load_day", T.DateType()), T.StructField("check_name", T.StringType()),
                             T.StructField("failing_rows", T.LongType())])
KEY_SCHEMA = T.StructType([T.StructField("record_id", T.StringType()), T.StructField("first_row_id", T.LongType()),
                           T.StructField("first_day", T.DateType()), T.StructField("key_bucket", T.IntegerType())])
# First-seen keys are stored by hash bucket, so a micro-batch reads only its keys' buckets.
KEY_BUCKETS = 256
LATE_COUNT_SCHEMA = T.StructType([T.StructField("event_day", T.DateType()),
                                  T.StructField("on_time_rows", T.LongType()),
                                  T.StructField("late_rows", T.LongType())])
# A row is late when loaded at or after the start of its event day plus this many days.
LATE_AFTER_DAYS = 8


def _state(spark: SparkSession, job: str, tables_dir: str) -> str:
    return os.path.join(output_dir(spark, job), files.run_key(tables_dir))


# Upload ingestion.

def ingest_uploads(spark: SparkSession, source: str, schema: T.StructType, state: str,
                   files_per_batch: int | None = 1, name_glob: str | None = None) -> DataFrame:
    """Load upload lines arriving as files in folder ``source`` exactly once; refused files go
    to a side output. Returns the loaded rows after processing everything available.
    Each micro-batch must hold whole uploads: all lines of an upload arrive together."""
    loaded_root, refused_root = os.path.join(state, "loaded"), os.path.join(state, "refused")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = upload_csv.parse(batch).persist(StorageLevel.MEMORY_AND_DISK)
        rows = upload_csv.typed(parsed, keep=["received_at"]).select(*INGEST_COLUMNS)
        earlier = read_batches(session, loaded_root, INGEST_SCHEMA, before=batch_id)
        fresh = rows.join(earlier.select("upload_id", "line_no"), ["upload_id", "line_no"], "left_anti")
        write_batch(fresh, loaded_root, batch_id)
        write_batch(upload_csv.rejections(batch, parsed), refused_root, batch_id)
        parsed.unpersist()

    run_available(file_stream(spark, source, schema, files_per_batch, name_glob), process, os.path.join(state, "checkpoint"))
    return read_batches(spark, loaded_root, INGEST_SCHEMA)


def streaming_upload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload lines ingested as a stream into the loaded table, exactly once.

    The files of the stored table are one arrival, since an upload may lie in several of them.
    """
    schema = read_table(spark, tables_dir, UPLOAD_LINES).schema
    return ingest_uploads(spark, table_glob(tables_dir, UPLOAD_LINES), schema,
                          _state(spark, "streaming_upload_ingest", tables_dir), files_per_batch=None)


# Live check monitor.

def monitor_checks(spark: SparkSession, source: str, schema: T.StructType, campuses: DataFrame, state: str,
                   files_per_batch: int | None = 1, name_glob: str | None = None) -> DataFrame:
    """Running per-day failing-row counts of each check over timesheets arriving as files.

    A row fails the duplicate check when its record_id was seen in a row with a smaller
    row_id. When one with a smaller row_id arrives later, the former first row is counted
    on its own load day. The first row_id of every key seen so far is kept as per-batch key folders,
    partitioned by a hash bucket of the key, and each micro-batch reads back only the
    buckets of its own keys. Returns ``(load_day, check_name, failing_rows)`` with
    failing_rows > 0.
    """
    counts_root, keys_root = os.path.join(state, "counts"), os.path.join(state, "keys")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bucket = F.pmod(F.xxhash64("record_id"), F.lit(KEY_BUCKETS)).cast("int")
        firsts = (batch.where(F.col("record_id").isNotNull()).groupBy("record_id")
                  .agg(F.min(F.struct("row_id", utc_date("loaded_at").alias("day"))).alias("__now")).withColumn("key_bucket", bucket))
        touched = [r[0] for r in firsts.select("key_bucket").distinct().collect()]
        seen = (read_batches(session, keys_root, KEY_SCHEMA, before=batch_id)
                .where(F.col("key_bucket").isin(touched)).groupBy("record_id")
                .agg(F.min(F.struct("first_row_id", "first_day")).alias("__was")))
        keyed = firsts.drop("key_bucket").join(seen, "record_id", "left").select(
            "record_id", "__now", "__was", F.least("__now.row_id", "__was.first_row_id").alias("__first"))
        earlier = keyed.where(F.col("__was").isNull() | (F.col("__now.row_id") < F.col("__was.first_row_id")))
        t = preset.with_campus_flag(batch, campuses).join(
            keyed.select(F.col("record_id").alias("__rk"), "__first"), F.col("record_id") == F.col("__rk"), "left")
        dup = F.coalesce(F.col("row_id") > F.col("__first"), F.lit(False))
        hits = F.array(*[F.when(dup if c.fails is None else c.fails(), F.lit(c.name)) for c in preset.CHECKS])
        duplicates = next(c.name for c in preset.CHECKS if c.fails is None)
        overtaken = earlier.where(F.col("__was").isNotNull()).select("__was.first_day", F.lit(duplicates))
        counts = (t.select(utc_date("loaded_at").alias("load_day"), F.explode(hits).alias("check_name")).union(overtaken)
                  .where(F.col("check_name").isNotNull())
                  .groupBy("load_day", "check_name").agg(F.count(F.lit(1)).alias("failing_rows")))
        write_batch(counts, counts_root, batch_id)
        new_keys = earlier.select("record_id", F.col("__now.row_id").alias("first_row_id"), F.col("__now.day").alias("first_day"))
        write_batch(new_keys.withColumn("key_bucket", bucket), keys_root, batch_id, partition_by=("key_bucket",))

    run_available(file_stream(spark, source, schema, files_per_batch, name_glob), process, os.path.join(state, "checkpoint"))
    return (read_batches(spark, counts_root, COUNT_SCHEMA).groupBy("load_day", "check_name")
            .agg(F.sum("failing_rows").cast("long").alias("failing_rows")).where(F.col("failing_rows") > 0))


def streaming_check_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-day failing-row counts of each check as timesheet rows are loaded."""
    schema = read_table(spark, tables_dir, TIMESHEETS).schema
    return monitor_checks(spark, table_glob(tables_dir, TIMESHEETS), schema, read_table(spark, tables_dir, VALID_CAMPUSES),
                          _state(spark, "streaming_check_counts", tables_dir), files_per_batch=None)


# Late loads.

def account_late_loads(spark: SparkSession, source: str, schema: T.StructType, state: str,
                       files_per_batch: int | None = 1, name_glob: str | None = None) -> DataFrame:
    """Per submission day: rows loaded on time and rows loaded too late for the day's window.

    Late rows are written to a side output, never dropped silently.
    """
    counts_root, late_root = os.path.join(state, "counts"), os.path.join(state, "late_rows")

    def process(batch: DataFrame, batch_id: int) -> None:
        day = iso_date("submitted_date")
        limit = utc_day_start_micros(day) + F.lit(LATE_AFTER_DAYS * MICROS_PER_DAY)
        t = batch.withColumn("event_day", day).where(F.col("event_day").isNotNull()).withColumn(
            "late", F.unix_micros("loaded_at") >= limit)
        write_batch(t.where("late").drop("late"), late_root, batch_id)
        write_batch(t.groupBy("event_day").agg(F.count_if(~F.col("late")).alias("on_time_rows"),
                                               F.count_if(F.col("late")).alias("late_rows")),
                    counts_root, batch_id)

    run_available(file_stream(spark, source, schema, files_per_batch, name_glob), process, os.path.join(state, "checkpoint"))
    return (read_batches(spark, counts_root, LATE_COUNT_SCHEMA).groupBy("event_day")
            .agg(F.sum("on_time_rows").cast("long").alias("on_time_rows"),
                 F.sum("late_rows").cast("long").alias("late_rows")))


def streaming_late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submission day: timesheets loaded on time and those loaded too late."""
    schema = read_table(spark, tables_dir, TIMESHEETS).schema
    return account_late_loads(spark, table_glob(tables_dir, TIMESHEETS), schema,
                              _state(spark, "streaming_late_loads", tables_dir), files_per_batch=None)
