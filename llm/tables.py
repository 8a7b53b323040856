"""Reading input tables and keeping intermediate ones for the text and vector operators."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rowaudit.sources.storage import checkpoint_dir

PARTITION_BYTES = 12 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and go on from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def bundle(batch: pa.RecordBatch) -> bytes:
    """The rows of a batch as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array([bundle(batch)], pa.binary())], names=["rows"])


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column(0):
            yield from pa.ipc.open_stream(rows.as_buffer())


def saved_small(df: DataFrame) -> DataFrame:
    """Like `saved`, with compressed rows: for many rows of a few numbers."""
    return saved(df.mapInArrow(_bundles, "rows binary")).mapInArrow(_opened, df.schema)


def partitions_for(df: DataFrame, text: str = "text", per_partition: int = PARTITION_BYTES) -> int:
    """Number of shuffle partitions that gives each about `per_partition` bytes of text."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / per_partition))
