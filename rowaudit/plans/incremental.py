"""Incremental jobs: merging uploads into the stored table, and validating uploads one
file after another with a log that survives a stop.

The stored timesheet table is partitioned by a hash bucket of record_id. An upsert takes
the newest version of each record among the stored, the loaded and the uploaded rows with
a ``groupBy`` (no window) and replaces only the buckets in which a record is new or changed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit import preset
from rowaudit.operators.joins import split_repeats
from rowaudit.plans.uploads import loaded_rows
from rowaudit.sources import files
from rowaudit.sources.storage import output_dir, replace_partitions, write_table
from rowaudit.sources.tables import TIMESHEETS, UPLOAD_LINES, VALID_CAMPUSES, read_table

KEY_BUCKETS = 64
NULL_KEY_BUCKET = -1
# Steps in which one run of the resumable validation logs its files: a stop loses at most the work on
# about a tenth of them.
BATCHES = 10
STORE_COLUMNS = ("record_id", "source", "row_id", "upload_id", "line_no", "event_time",
                 *[c for c in preset.TIMESHEET_COLUMNS if c != "record_id"])


def key_bucket(key: Column, buckets: int) -> Column:
    return F.when(key.isNull(), F.lit(NULL_KEY_BUCKET)).otherwise(F.pmod(F.xxhash64(key), F.lit(buckets)))


def existing_versions(ts: DataFrame) -> DataFrame:
    """Stored rows as versions: time is loaded_at, the tie-break sequence is row_id."""
    return ts.select("record_id", F.lit("existing").alias("source"), "row_id", "upload_id",
                     F.lit(None).cast("int").alias("line_no"), F.col("loaded_at").alias("event_time"),
                     *STORE_COLUMNS[6:])


def upload_versions(rows: DataFrame) -> DataFrame:
    """Loaded upload rows as versions: time is received_at, the sequence is line_no."""
    return rows.select("record_id", F.lit("upload").alias("source"), F.lit(None).cast("long").alias("row_id"),
                       "upload_id", "line_no", F.col("received_at").alias("event_time"), *STORE_COLUMNS[6:])


def version_order() -> list[Column]:
    """What the newest version of a record is the largest by."""
    rank = F.when(F.col("source") == "upload", F.lit(1)).otherwise(F.lit(0))
    seq = F.coalesce(F.col("line_no").cast("long"), F.col("row_id"))
    return [F.col("event_time").alias("__t"), rank.alias("__r"), F.coalesce(F.col("upload_id"), F.lit(-1)).alias("__u"),
            seq.alias("__s")]


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per record_id: latest time; on a tie an upload beats a stored row, then the
    larger upload_id, then the larger line_no or row_id."""
    best = F.max(F.struct(*version_order(),
                          *[F.col(c).alias(f"__c_{c}") for c in STORE_COLUMNS if c != "record_id"]))
    return (versions.groupBy("record_id", "key_bucket").agg(best.alias("__b"))
            .select("record_id", "key_bucket",
                    *[F.col(f"__b.__c_{c}").alias(c) for c in STORE_COLUMNS if c != "record_id"]))


def touched_buckets(stored: DataFrame, versions: DataFrame) -> list[int]:
    """Buckets of the stored table in which ``versions`` would add or replace a record.

    One aggregate compares the stored winner of each record with the newest version; rows
    without a record_id are told apart by row_id. There are at most as many buckets as the table has.
    """
    both = stored.withColumn("__stored", F.lit(True)).unionByName(versions.withColumn("__stored", F.lit(False)))
    order = F.struct(*version_order())
    nameless = F.when(F.col("record_id").isNull(), F.col("row_id")).alias("__row")
    winners = both.groupBy("key_bucket", "record_id", nameless).agg(
        F.max(order).alias("__best"), F.max(F.when(F.col("__stored"), order)).alias("__kept"))
    changed = winners.where(F.col("__kept").isNull() | (F.col("__best") > F.col("__kept")))
    return [r.key_bucket for r in changed.select("key_bucket").distinct().collect()]


def upsert(spark: SparkSession, store: str, seed: DataFrame, incoming: DataFrame,
           buckets: int = KEY_BUCKETS) -> DataFrame:
    """Merge the versions ``seed`` and ``incoming`` into the bucketed table at ``store`` and return it.

    ``seed`` holds the loaded table's rows, also those added since the last run. Only buckets
    that gain or change a record are merged and written; the files of the others stay. Applying
    the same versions again writes nothing: each record keeps the same winner. Should a run
    be lost while it replaces buckets, the next one finds their records missing and writes
    them again. Records with one version are written without being compared. ``incoming`` is read
    several times, so it should be a stored table. Rows with a NULL record_id come from ``seed`` alone, each row_id once. Spark sizes
    the written files by their bytes, so a large bucket is written by several tasks.
    """
    keyed = lambda df: df.withColumn("key_bucket", key_bucket(F.col("record_id"), buckets).cast("int"))
    versions = keyed(seed)
    versions = versions.unionByName(keyed(incoming).where(F.col("record_id").isNotNull()).select(*versions.columns))
    known = files.committed(spark, store)
    if known:
        stored = spark.read.parquet(store).select(*versions.columns)
        touched = touched_buckets(stored, versions)
        if not touched:
            return spark.read.parquet(store)
        versions = versions.unionByName(stored).where(F.col("key_bucket").isin(touched))
    nameless = versions.where(F.col("record_id").isNull()).dropDuplicates(["row_id"])
    again, once = split_repeats(versions.where(F.col("record_id").isNotNull()), "record_id")
    merged = newest_versions(again).select(*versions.columns).unionByName(once).unionByName(nameless)
    merged = merged.hint("rebalance", "key_bucket")
    write = replace_partitions if known else write_table
    return write(merged, store, partition_by=("key_bucket",))


def incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the loaded upload rows into the stored timesheets by record_id, newest winning."""
    ts = read_table(spark, tables_dir, TIMESHEETS)
    state = os.path.join(output_dir(spark, "incremental_upsert"), files.run_key(tables_dir))
    incoming = write_table(upload_versions(loaded_rows(read_table(spark, tables_dir, UPLOAD_LINES))), os.path.join(state, "incoming"))
    table = upsert(spark, os.path.join(state, TIMESHEETS), existing_versions(ts), incoming)
    return table.where(F.col("record_id").isNotNull()).select(
        "record_id", "source", "row_id", "upload_id", "line_no", "hours_worked", "calculated_pay")


# Resumable validation.

def per_file_check_counts(rows: DataFrame, campuses: DataFrame) -> DataFrame:
    """Eight failing-row counts per loaded file; duplicates are counted within the file.

    Rows are counted per file and record_id first, which gives the repeated ones without a join.
    """
    t = preset.with_campus_flag(rows, campuses)
    file, row_level = ["upload_id", "received_at"], [c for c in preset.CHECKS if c.fails is not None]
    records = t.groupBy(*file, "record_id").agg(F.count(F.lit(1)).alias("__n"),
                                                *[F.count_if(c.fails()).alias(c.name) for c in row_level])
    repeated = F.sum(F.when(F.col("record_id").isNotNull() & (F.col("__n") > 1), F.col("__n")).otherwise(0))
    grouped = records.groupBy(*file).agg(*[(repeated if c.fails is None else F.sum(c.name)).alias(c.name) for c in preset.CHECKS])
    per_check = F.array(*[F.struct(F.lit(c.no).alias("check_no"), F.lit(c.name).alias("check_name"),
                                   F.col(c.name).alias("failing_rows")) for c in preset.CHECKS])
    return grouped.select("upload_id", "received_at", F.inline(per_check))


def _logged_batches(spark: SparkSession, log: str) -> list[str]:
    return [os.path.join(log, d) for d in files.list_dirs(spark, log)
            if d.startswith("batch=") and files.committed(spark, os.path.join(log, d))]


def _not_logged(spark: SparkSession, lines: DataFrame, batches: list[str]) -> DataFrame:
    """Lines of files that no batch has logged, whenever they arrived."""
    if not batches:
        return lines
    return lines.join(spark.read.parquet(*batches).select("upload_id").distinct(), "upload_id", "left_anti")


def _arrival_spans(lines: DataFrame, batches: int) -> list[Column]:
    """Conditions that cut ``lines`` by arrival time into up to ``batches`` parts of similar size."""
    shares = [i / batches for i in range(1, batches)]
    n_files, times = lines.agg(F.count_distinct("upload_id"),
                               F.percentile_approx(F.unix_micros("received_at"), shares or [0.5], 10_000)).first()
    ends = sorted(set(times or []) if shares else [])
    arrived, at = F.col("received_at"), lambda end: F.timestamp_micros(F.lit(end))
    if not ends:
        return [F.lit(True)] * min(n_files, 1)
    return [arrived.isNull() | (arrived <= at(ends[0])),
            *[(arrived > at(low)) & (arrived <= at(high)) for low, high in zip(ends, ends[1:])],
            arrived > at(ends[-1])]


def validate_files_resumably(spark: SparkSession, lines: DataFrame, campuses: DataFrame, state: str,
                             batches: int = BATCHES, max_batches: int | None = None) -> DataFrame:
    """Validate upload files in arrival order, appending each batch of files' counts to a log at
    ``state``/log; a restart goes on with the files that are not logged.

    The log is its own progress record: a batch folder counts only once Spark has committed it,
    and a half-written batch is rewritten in place, so no file is logged twice or skipped. Files
    stored late are validated by the next run, however early they arrived. Refused files are
    logged too, without counts, and not parsed again. A run cuts the waiting files into
    ``batches`` spans of arrival time with about as many lines each, which bounds what a stop
    can lose at any size. ``max_batches`` stops early, as an interrupted run would.
    """
    log = os.path.join(state, "log")
    done = _logged_batches(spark, log)
    pending = _not_logged(spark, lines, done)

    def counts(part: DataFrame) -> DataFrame:
        files_of = part.select(F.col("upload_id").alias("file")).distinct()
        checked = per_file_check_counts(loaded_rows(part), campuses)
        return files_of.join(checked, F.col("file") == F.col("upload_id"), "left").drop("upload_id").withColumnRenamed("file", "upload_id")

    for span in _arrival_spans(pending, batches)[:max_batches]:
        path = os.path.join(log, f"batch={len(done):06d}")
        write_table(counts(pending.where(span)), path)
        done.append(path)
    result = spark.read.parquet(*done) if done else counts(pending)
    return result.where(F.col("check_name").isNotNull()).select("upload_id", "check_name", "failing_rows")


def resumable_upload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted upload file and check: failing rows, logged file by file in arrival order."""
    state = os.path.join(output_dir(spark, "resumable_validation"), files.run_key(tables_dir))
    return validate_files_resumably(spark, read_table(spark, tables_dir, UPLOAD_LINES),
                                    read_table(spark, tables_dir, VALID_CAMPUSES), state)
