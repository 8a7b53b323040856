"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from llm.tables import saved

ROWS_PER_TASK = 200_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task to (node, root): the smallest node that each reaches there, without the roots themselves."""
    parts = [np.c_[batch.column(0).to_numpy(), batch.column(1).to_numpy()] for batch in batches if len(batch)]
    if not parts:
        return
    nodes, places = np.unique(np.concatenate(parts), return_inverse=True)
    one, two = places.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        x, y = root[one], root[two]
        if (x == y).all():
            break
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    inner = root != np.arange(len(nodes))
    yield pa.record_batch([pa.array(nodes[inner]), pa.array(nodes[root[inner]])], names=["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """`links` (a, b) to (node, root): every linked node with the smallest node it can reach.

    Each pass contracts the links that a task holds to stars. Where one task of at most 200,000
    links holds all, that ends the work. Otherwise the pass points the neighbours of a node at the
    smallest one, first the larger, then the smaller neighbours. Minima are combined on each
    task before the shuffle, so a node with very many links costs one row per task. Passes
    repeat until the table stays the same, about log2 of the longest chain.
    """
    edges, before = saved(links.where("a != b").select("a", "b")), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first()
        tasks = 1 + now[0] // ROWS_PER_TASK
        stars = saved(edges.coalesce(tasks).mapInArrow(_stars, "node long, root long"))
        if tasks == 1 or now == before:
            return stars.union(stars.select("root", "root").distinct())
        before = now
        both = stars.toDF("a", "b").union(stars.select("root", "node"))
        larger = (both.join(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "a")
                  .where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.union(low.select("a", "low")).distinct())
