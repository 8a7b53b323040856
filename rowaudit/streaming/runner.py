"""Running a stream to completion with exactly-once results.

Each job processes micro-batches with ``foreachBatch`` and writes every output of a
batch into a folder named after the batch id. Spark's checkpoint records which source
files each batch id covered, so a batch replayed after a failure recomputes the same
rows and replaces its own folder: nothing is duplicated and nothing is lost. Results
are the union of the batch folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowaudit.sources import files


def table_glob(tables_dir: str, table: str) -> str:
    """A pattern for the stored table's own path, which streams from one file and from a folder of files alike."""
    return f"{tables_dir.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = 1,
                name_glob: str | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (those matching ``name_glob``),
    a few files per micro-batch, or all that have arrived if ``files_per_batch`` is None."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(folder)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now, in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:09d}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace this batch's folder under ``root`` with ``df`` (a replayed batch rewrites it)."""
    path = batch_path(root, batch_id)
    files.ensure_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    files.mark_owned(df.sparkSession, path)


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Committed batch folders under ``root``, optionally only those of earlier batches."""
    out = []
    for d in files.list_dirs(spark, root):
        if not d.startswith("batch="):
            continue
        if before is not None and int(d.split("=")[1]) >= before:
            continue
        if files.committed(spark, os.path.join(root, d)):
            out.append(os.path.join(root, d))
    return out


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Union of committed batch folders (empty with ``schema`` when there are none)."""
    paths = committed_batches(spark, root, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
