"""Reading vector columns as matrices, and choosing the best candidates of each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

EXACT_DOUBLES = 2.0 ** 53


def usable(vector: str) -> Column:
    """Whether a vector is there, not empty, and all of its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Usable vectors as rows of doubles; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def common_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b of whole numbers, exactly; doubles are used where they hold every sum."""
    largest = lambda x: float(np.abs(x).max(initial=0))
    if largest(a) * largest(b) * max(1, a.shape[-1]) < EXACT_DOUBLES:
        return np.rint(a.astype(float) @ b.astype(float)).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64)


def distinct_queries(queries: DataFrame, vector: str) -> DataFrame:
    """Each id and vector once, with a `query` key that tells different vectors of one id apart."""
    return queries.select("vec_id", vector).distinct().withColumn("query", F.xxhash64(vector))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of (query_id, query, vec_id, score) per query with their rank; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "query")
