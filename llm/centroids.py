"""Exact k-means over whole-number vectors that rescans only vectors near a border.

Each vector keeps its centroid, its distance to it and a lower bound on the distance to every
other centroid. When centroids move, the lower bounds of a cluster must fall by as much as some
centroid may have come closer to any point of the sphere that holds the cluster. The full way that
centroid went is a safe amount. A smaller one follows from plane geometry: seen in the plane
through the sphere's centre and the centroid's old and new place, only points beyond the line
halfway between the two places come closer, and the farther the sphere lies from them, the less.
Vectors whose bound still exceeds their distance keep their centroid; the others are scanned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm.tables import read, saved
from llm.vectors import matrix, products, usable

SLACK = 1e-9  # relative error allowed to bounds in doubles
ASSIGNED = "vec_id long, weights array<long>, cluster int, lower double, distance long"


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to each centroid."""
    square = lambda x: np.einsum("ij,ij->i", x, x)
    return square(rows)[:, None] - 2 * products(rows, centroids.T) + square(centroids)


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much closer `new` can be than `old` to a point of the sphere; never less than the truth.

    For a point x, |x-old| - |x-new| = 2 (x-m).(new-old) / (|x-old| + |x-new|), m halfway between.
    On the sphere the dividend is largest at the centre's value plus the radius times the way
    moved; the divisor is at least the way moved, and at least the centre's value less two radii.
    """
    way = float(np.linalg.norm(new - old))
    dividend = 2 * (float((centre - (old + new) / 2) @ (new - old)) + radius * way)
    if way == 0 or dividend <= 0:
        return 0.0
    divisor = max(way, np.linalg.norm(centre - old) + np.linalg.norm(centre - new) - 2 * radius)
    return min(way, dividend / divisor)


def loosening(radii: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Per cluster, the amount by which its lower bounds must fall after all centroids moved."""
    others = lambda i: (approach(old[i], radii[i], old[j], new[j]) for j in range(len(old)) if j != i)
    return np.array([max(others(i), default=0.0) for i in range(len(old))])


def _assigned(centroids: np.ndarray, fall: np.ndarray | None):
    """Give each vector its nearest centroid and the bound to the next one; `fall` None scans all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1)).astype(np.int64)
            if fall is None:
                cluster, lower = np.zeros(len(rows), np.int32), np.full(len(rows), -1.0)
            else:
                cluster = batch.column(2).to_numpy().copy()
                lower = batch.column(3).to_numpy() - fall[cluster]
            away = rows - centroids[cluster]
            distance = np.einsum("ij,ij->i", away, away)
            unsure = np.flatnonzero(np.sqrt(distance.astype(float)) * (1 + SLACK) >= lower * (1 - SLACK))
            if len(unsure):
                every = squared_distances(rows[unsure], centroids)
                cluster[unsure] = nearest = np.argmin(every, axis=1)  # the smaller number on a tie
                distance[unsure] = every[np.arange(len(unsure)), nearest]
                every[np.arange(len(unsure)), nearest] = np.iinfo(np.int64).max
                lower[unsure] = np.sqrt(every.min(axis=1).astype(float))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(cluster), pa.array(lower), pa.array(distance)],
                                  names=["vec_id", "weights", "cluster", "lower", "distance"])
    return run


def _means(assigned: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cluster's rounded-down mean (an empty cluster's old place) and the radius of its sphere."""
    sums = [F.sum(F.get("weights", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    new, radii = centroids.copy(), np.zeros(len(centroids))
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"), *sums).collect():
        new[row.cluster] = [row[f"s{i}"] // row.n for i in range(centroids.shape[1])]
        radii[row.cluster] = math.sqrt(row.farthest) * (1 + SLACK)
    return new, radii


def clustered(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, weights, cluster, distance) after `rounds` rounds of k-means, and the final centroids.

    `vectors` has vec_id and weights: whole-number arrays, all as long as the rows of `start`,
    whose sums and squared distances fit in 64 bits. A round assigns each vector to its nearest
    centroid, the smaller number on a tie, and then moves each centroid to the rounded-down mean
    of its vectors; one without vectors stays. A last assignment follows. `distance` is squared.
    Repeated rows count each time. At most a row for each centroid reaches the driver.
    """
    centroids, fall, state = start.astype(np.int64), None, vectors.select("vec_id", "weights")
    for _ in range(rounds):
        state = saved(state.mapInArrow(_assigned(centroids, fall), ASSIGNED))
        new, radii = _means(state, centroids)
        centroids, fall = new, loosening(radii, centroids.astype(float), new.astype(float)) * (1 + SLACK)
    final = state.mapInArrow(_assigned(centroids, fall), ASSIGNED)
    return final.select("vec_id", "weights", "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str, k: int = 16, rounds: int = 3, width: int = 64) -> DataFrame:
    """Each embedding's cluster, its squared distance to the centroid, and the totals of these.

    Components are scaled to whole 64ths. Vectors of another width, or with missing or
    non-finite components, take no part. The start is a seeded draw of k vectors by a hash of
    their ids; with fewer vectors there are fewer clusters.
    """
    vectors = read(spark, tables_dir, "embeddings").where(usable("embedding") & (F.size("embedding") == width)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("weights"))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = [r.weights for r in vectors.orderBy(drawn, "weights").limit(k).collect()]
    found, centroids = clustered(vectors, np.array(start, np.int64).reshape(-1, width), rounds)
    found = saved(found.drop("weights"))
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(r.cluster_inertia for r in totals)
    places = [",".join(map(str, c)) for c in centroids.tolist()]
    per_cluster = spark.createDataFrame([(r.cluster, r.cluster_inertia, inertia, places[r.cluster]) for r in totals],
                                        "cluster int, cluster_inertia long, inertia long, place string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("place", 256).alias("centroid_sha256"))
