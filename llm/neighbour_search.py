"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under its leaf. A query walks the
tree best bin first: a priority queue over branches yields leaves by the distance of their
centres. How many leaves to visit is calibrated: trial queries are answered exactly, and the
visit widens until it holds the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm.tables import read, saved
from llm.vectors import common_width, distinct_queries, matrix, ranked, usable

SAMPLE, BRANCHES, LEAF_SAMPLE = 20_000, 8, 64
TRIALS, RECALL = 200, 0.97
BLOCK = 8192
CLOSE = 1e-9


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Tree:
    """Nodes in one list; a node has its children's centres and numbers, or a leaf number."""

    def __init__(self, rows: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF_SAMPLE):
        self.width, self.nodes, self.n_leaves = rows.shape[1], [], 0
        self._grow(unit(rows) if len(rows) else rows, branches, leaf, np.random.default_rng(11))

    def _grow(self, rows: np.ndarray, branches: int, leaf: int, random: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(self.n_leaves)
        if len(rows) > leaf:
            centres = rows[random.choice(len(rows), branches, replace=False)]
            for _ in range(12):
                nearest = np.argmax(rows @ centres.T - (centres ** 2).sum(1) / 2, axis=1)
                centres = np.array([rows[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(branches)])
            used, nearest = np.unique(np.argmax(rows @ centres.T - (centres ** 2).sum(1) / 2, axis=1), return_inverse=True)
            if len(used) > 1:
                self.nodes[at] = (centres[used], [self._grow(rows[nearest == i], branches, leaf, random) for i in range(len(used))])
                return at
        self.n_leaves += 1
        return at

    def fit(self, rows: np.ndarray) -> np.ndarray:
        """Rows as unit vectors of the tree's width."""
        return np.pad(unit(rows)[:, : self.width], ((0, 0), (0, max(0, self.width - rows.shape[1]))))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        rows = self.fit(rows)
        while todo:
            at, own = todo.pop()
            if isinstance(self.nodes[at], tuple):
                centres, children = self.nodes[at]
                nearest = np.argmax(rows[own] @ centres.T - (centres ** 2).sum(1) / 2, axis=1)
                todo += [(child, own[nearest == i]) for i, child in enumerate(children)]
            else:
                out[own] = self.nodes[at]
        return out

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, the best bin first; `query` is a row of fit()."""
        queue = [(0.0, 0)]
        while queue:
            _, at = heapq.heappop(queue)
            if isinstance(self.nodes[at], tuple):
                centres, children = self.nodes[at]
                for distance, child in zip(((centres - query) ** 2).sum(1).tolist(), children, strict=True):
                    heapq.heappush(queue, (distance, child))
            else:
                yield self.nodes[at]


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
    """[query position, row position, cosine] of the k largest cosines of each query with rows of other ids."""
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]]
    queries, rows = common_width(queries, rows)
    norms, q_norms = (np.sqrt((x * x).sum(1)) for x in (rows, queries))
    for i, query in enumerate(queries):
        rough = rows @ query / (norms * q_norms[i])
        rough[ids == query_ids[i]] = -np.inf
        own = np.flatnonzero(rough >= max(-2.0, (np.partition(rough, len(rough) - k)[-k] if len(rough) > k else -2.0) - CLOSE))
        exact = (rows[own] * query).sum(1) / (norms[own] * q_norms[i])  # the same for equal rows, wherever they stand
        best = np.lexsort((ids[own], -exact))[:k]
        out.append([np.full(len(best), i), own[best], exact[best]])
    return [np.concatenate(x) for x in zip(*out, strict=True)]


def _filed(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves(matrix(batch.column(1)))))
    return run


def _trial(ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, leaf = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            at, row, score = nearest(ids, queries, own, matrix(batch.column(1)), k)
            yield pa.record_batch([pa.array(ids[at]), pa.array(at), pa.array(own[row]), pa.array(score), pa.array(leaf[row])], names=["query_id", "query", "vec_id", "score", "leaf"])
    return run


def _visits(tree: Tree, n: int, sizes: dict[int, int], parts: dict[int, int], k: int):
    """Queries to one row for each leaf and part to visit: `n` leaves, or more until k other rows are sure."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves, part = [], [], []
            for i, (query, copies) in enumerate(zip(tree.fit(matrix(batch.column(1))), batch.column(3).to_pylist(), strict=True)):
                seen = held = 0
                for leaf in tree.walk(query):
                    if seen >= n and held >= k + copies:
                        break
                    seen, held = seen + 1, held + sizes.get(leaf, 0)
                    rows += [i] * parts.get(leaf, 0)
                    leaves += [leaf] * parts.get(leaf, 0)
                    part += range(parts.get(leaf, 0))
            yield pa.record_batch([pa.array(leaves, pa.int32()), pa.array(part, pa.int32()), *(batch.column(j).take(pa.array(rows, pa.int64())) for j in (0, 1, 2))], names=["leaf", "part", "query_id", "vector", "query"])
    return run


def _search(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [*[np.zeros(0, np.int64)] * 3, np.zeros(0)]
        if len(queries) and len(rows):
            query_ids, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
            at, row, score = nearest(query_ids, matrix(queries["vector"]), ids, matrix(rows["vector"]), k)
            found = [query_ids[at], queries["query"].to_numpy()[at], ids[row], score]
        return pa.table(list(map(pa.array, found)), names=["query_id", "query", "vec_id", "score"])
    return run


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest rows found for each query, itself left out.

    Both sides have vec_id and vector. Rows without an id, zero vectors and those with missing or
    non-finite components take no part. Equal cosines go to the smaller vec_id. `recall` is the
    share of true neighbours that the trial queries must reach. Rows repeated in `queries` are one
    query; different vectors under one id are queries of their own, each with k results.
    """
    fit = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    queries, vectors = (x.where(fit).select("vec_id", "vector") for x in (queries, vectors))
    queries = distinct_queries(queries, "vector")
    mixed = lambda rows, n: rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toArrow()
    sample, trials = mixed(vectors, SAMPLE), mixed(queries, TRIALS)
    tree = Tree(matrix(sample["vector"]))
    filed = saved(vectors.mapInArrow(_filed(tree), "vec_id long, vector array<float>, leaf int"))
    sizes = {x.leaf: x["count"] for x in filed.groupBy("leaf").count().collect()}  # the tree bounds the leaves
    parts = {leaf: math.ceil(n / BLOCK) for leaf, n in sizes.items()}

    ids, rows = trials["vec_id"].to_numpy(), matrix(trials["vector"])
    found = filed.mapInArrow(_trial(ids, rows, k), "query_id long, query long, vec_id long, score double, leaf int")
    true = ranked(found, k).join(found.select("query", "vec_id", "leaf").distinct(), ["query", "vec_id"]).select("query", "leaf").toPandas()
    order = [{leaf: n for n, leaf in enumerate(tree.walk(row), 1)} for row in tree.fit(rows)] if len(ids) else []
    needed = sorted(order[i][leaf] for i, leaf in true.itertuples(index=False))
    n = needed[min(len(needed) - 1, math.ceil(recall * len(needed)))] if needed else 1

    copies = filed.groupBy("vec_id").agg(F.count("*").alias("copies"))
    counted = queries.join(copies, "vec_id", "left").select("vec_id", "vector", "query", F.coalesce("copies", F.lit(0)).alias("copies"))
    visits = counted.mapInArrow(_visits(tree, n, sizes, parts, k), "leaf int, part int, query_id long, vector array<float>, query long")
    split = vectors.sparkSession.createDataFrame(list(parts.items()), "leaf int, parts int")
    cut = filed.join(F.broadcast(split), "leaf").select("leaf", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector")
    return ranked(visits.groupBy("leaf", "part").cogroup(cut.groupBy("leaf", "part")).applyInArrow(_search(k), "query_id long, query long, vec_id long, score double"), k).drop("query")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings found for every 50th embedding."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, 5)
