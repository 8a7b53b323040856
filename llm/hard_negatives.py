"""Hard negatives: for each anchor and each of its nearest rows of the same label, the rows of
other labels that score nearly as high.

Scores are whole-number inner products. Rows are sorted by label and cut into blocks; each task
packs its block into an R-tree by the sort-tile-recursive rule. The bounding box of a node gives
an interval for every coordinate's share of the product, so their sums bound the scores below it.
A queue takes the node with the highest bound first, and skips nodes that lie outside the wanted
scores, hold no wanted label, or cannot reach the worst result kept so far.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from llm.tables import saved
from llm.vectors import common_width, matrix, products

BLOCK_ROWS, ANCHORS_AT_ONCE = 8192, 4096
LEAF_ROWS, FAN_OUT, TILED = 256, 8, 3
LABEL_SALTS = 32
LOWEST, HIGHEST = -2 ** 63, 2 ** 63 - 1


class RTree:
    """Nodes of bounding boxes over `rows`; the leaves are runs of rows in packed order."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, leaf: int = LEAF_ROWS):
        self.order = self._packed(rows, labels, leaf)
        self.rows, self.labels = rows[self.order], labels[self.order]
        begins = np.arange(0, len(rows), leaf)
        self.spans = [(int(b), min(int(b) + leaf, len(rows))) for b in begins]
        reduce = lambda how, x, at: how.reduceat(x, at, axis=0)
        level = [reduce(np.minimum, self.rows, begins), reduce(np.maximum, self.rows, begins),
                 reduce(np.minimum, self.labels, begins), reduce(np.maximum, self.labels, begins)]
        levels, self.children, first = [level], [()] * len(begins), 0
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), FAN_OUT)
            self.children += [range(first + i, first + min(i + FAN_OUT, len(level[0]))) for i in at.tolist()]
            first += len(level[0])
            level = [reduce(how, x, at) for how, x in zip((np.minimum, np.maximum) * 2, level, strict=True)]
            levels.append(level)
        self.low, self.high, self.least_label, self.most_label = map(np.concatenate, zip(*levels, strict=True))

    @staticmethod
    def _packed(rows: np.ndarray, labels: np.ndarray, leaf: int) -> np.ndarray:
        """Row numbers sorted by label, then tiled by the widest coordinates in turn."""
        widest = np.argsort(-np.ptp(rows, axis=0), kind="stable")[:TILED] if len(rows) else []
        order = np.argsort(labels, kind="stable")
        runs = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
        for depth, axis in enumerate(widest):
            cut = []
            for run in runs:
                slabs = math.ceil((len(run) / leaf) ** (1 / (len(widest) - depth)))
                run = run[np.argsort(rows[run, axis], kind="stable")]
                size = max(1, leaf * math.ceil(len(run) / leaf / max(1, slabs)))
                cut += [run[i: i + size] for i in range(0, len(run), size)]
            runs = cut
        return np.concatenate(runs)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each node's box allows, per query."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return (products(up, self.low.T) + products(down, self.high.T), products(up, self.high.T) + products(down, self.low.T))


def best_in_windows(tree: RTree, ids: np.ndarray, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], query_id: int,
                    label: int, same_label: bool, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(scores, ids) of the k best rows whose score lies in each (low, high) window; `ids` are in packed order."""
    least, most = bounds
    low, high = windows.T
    kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    floor = low.copy()  # what a row must reach: the window's low end, then the k-th best score
    pure = tree.least_label == tree.most_label
    holds = (tree.least_label <= label) & (label <= tree.most_label) if same_label else ~(pure & (tree.least_label == label))
    queue = [(-int(most[-1]), len(most) - 1)]
    while queue:
        bound, node = heapq.heappop(queue)
        if -bound < floor.min():
            break
        if not holds[node] or not ((most[node] >= floor) & (least[node] <= high)).any():
            continue
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-int(most[child]), child))
            continue
        a, b = tree.spans[node]
        scores = products(tree.rows[a:b], query)
        near = np.flatnonzero((scores >= floor.min()) & (scores <= high.max()) & ((tree.labels[a:b] == label) == same_label) & (ids[a:b] != query_id))
        if not len(near):
            continue
        scores, own = scores[near], ids[a:b][near]
        for w in range(len(windows)):
            fit = (scores >= floor[w]) & (scores <= high[w])
            if fit.any():
                s, i = np.concatenate([kept[w][0], scores[fit]]), np.concatenate([kept[w][1], own[fit]])
                best = np.lexsort((i, -s))[:k]
                kept[w] = s[best], i[best]
                if len(best) == k:
                    floor[w] = max(floor[w], s[best[-1]])
    return kept


def _search(k: int, same_label: bool):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(queries) and len(rows):
            q, r = (x.astype(np.int64) for x in common_width(matrix(queries["weights"]), matrix(rows["weights"])))
            tree = RTree(r, rows["label"].to_numpy())
            ids = rows["vec_id"].to_numpy()[tree.order]
            least, most = tree.bounds(q)
            plain = queries.select(["query_id", "query", "label", "windows"]).to_pylist()
            for i, x in enumerate(plain):
                ends = np.array([(w["low"], w["high"]) for w in x["windows"]], np.int64)
                found = best_in_windows(tree, ids, q[i], (least[i], most[i]), x["query_id"], x["label"], same_label, ends, k)
                out += [(x["query_id"], x["query"], w["key"], int(v), int(s)) for w, (scores, own) in zip(x["windows"], found, strict=True)
                        for s, v in zip(scores, own, strict=True)]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 5,
                        names=["query_id", "query", "key", "vec_id", "score"])
    return run


def _best(routed: DataFrame, filed: DataFrame, n_queries: int, k: int, same_label: bool) -> DataFrame:
    """The k best rows of each query and window, with their rank, over all blocks the query is routed to."""
    groups = max(1, math.ceil(n_queries / ANCHORS_AT_ONCE))
    left = routed.select(F.pmod("query", F.lit(groups)).cast("int").alias("part"), *[F.col(c).alias(c) for c in routed.columns])
    right = filed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        _search(k, same_label), "query_id long, query long, key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _percent(share: int, up: bool) -> Column:
    """`share` percent of the whole number `score`, rounded up or down."""
    part = f"score * {-share if up else share}"
    return F.expr(f"{'-' if up else ''}(({part} - pmod({part}, 100)) div 100)")


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the hardest negatives.

    Both sides have vec_id, label and weights, arrays of whole numbers whose products fit in 64
    bits. An anchor's positives are its `positives` highest-scoring other rows of the same label.
    For each, the `negatives` highest-scoring rows of other labels are returned whose score is at
    least `low` and at most `high` percent of the positive's. Ties go to the smaller vec_id. Rows
    with a missing id, label, array or weight take no part; shorter arrays are filled up with
    zeros. Rows repeated in `anchors` are one anchor; rows repeated in `rows` are found as often.
    """
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("weights", lambda x: x.isNotNull()), F.lit(False))
    rows, anchors = (x.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "weights") for x in (rows, anchors))
    anchors = anchors.distinct().select(F.col("vec_id").alias("query_id"), F.xxhash64("label", "weights").alias("query"), "label", "weights")
    n_anchors, blocks = anchors.count(), max(1, math.ceil(rows.count() / BLOCK_ROWS))
    filed = saved(rows.repartitionByRange(blocks, "label", F.get("weights", F.lit(0)), "vec_id").withColumn("block", F.spark_partition_id()))
    last = filed.agg(F.max("block")).first()[0] or 0

    salts = F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1)))
    holding = filed.select("label", "block").distinct().withColumn("salt", salts)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    routed = anchors.withColumn("salt", F.pmod("query", F.lit(LABEL_SALTS)).cast("int")).join(holding, ["label", "salt"]).drop("salt")
    chosen = saved(_best(routed.withColumn("windows", everything), filed, n_anchors, positives, True)
                   .select("query_id", "query", F.col("rank").cast("long").alias("key"), F.col("vec_id").alias("positive_id"), "score"))

    windows = (chosen.select("query_id", "query", F.struct("key", _percent(low, True).alias("low"), _percent(high, False).alias("high")).alias("window"))
               .where("window.low <= window.high").groupBy("query_id", "query").agg(F.collect_list("window").alias("windows")))
    routed = anchors.join(windows, ["query_id", "query"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    found = _best(routed, filed, n_anchors, negatives, False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return found.join(chosen.withColumnRenamed("score", "positive_score"), ["query_id", "query", "key"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
