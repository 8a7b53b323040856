"""Where jobs keep what they write: a folder every executor can reach.

Jobs write results, side outputs and lineage-cutting copies under the shared folder
the cluster names in ``spark.checkpoint.dir`` (or under ``spark.rowaudit.outputDir``
when set). Only a local session without either setting gets a temporary folder of
its own, because on a single machine a local folder is shared by all tasks.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from rowaudit.sources import files

OUTPUT_DIR_CONF = "spark.rowaudit.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new temporary one only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowaudit-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder for one job's written tables; stable per session, so a rerun replaces them."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "rowaudit-output")
    return os.path.join(root, job)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored copy, read back.

    Spark writes every file of the new table before committing it, so a failed or repeated
    run leaves exactly one copy. The read-back cuts the lineage: later stages scan the files.
    A folder is only replaced if this library wrote it (see ``files.ensure_replaceable``).
    """
    spark = df.sparkSession
    files.ensure_replaceable(spark, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    files.mark_owned(spark, path)
    return spark.read.schema(df.schema).parquet(path)  # a partitioned table without rows has no files to tell it


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for and return the table.

    The files of other partitions stay as they are.
    """
    spark = df.sparkSession
    files.ensure_replaceable(spark, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    files.mark_owned(spark, path)
    return spark.read.parquet(path)


def write_tables(items: list[tuple[DataFrame, str]], parallel: int = 4) -> list[DataFrame]:
    """Write independent tables with ``write_table``, submitting up to ``parallel`` Spark jobs
    at once from driver threads, and return the stored copies in the same order.

    Each job is distributed as usual; running them side by side keeps the cluster busy when
    single jobs are small.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_table, df, path) for df, path in items]
        return [f.result() for f in futures]
