"""Connected components of rows linked by shared keys, computed with joins and groupBys.

Rows and keys form a bipartite graph; a key held by one row links nothing and is
dropped first, so only rows that share a key take part. Each round gives every key
the smallest label of its rows and every row the smallest label of its keys, then
jumps each label to its own label (pointer jumping), which halves chain lengths and
keeps the number of rounds near the logarithm of the longest chain. Every round is
checkpointed to cut the lineage, and the loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit.sources.storage import checkpoint_dir



def shared_key_edges(edges: DataFrame) -> DataFrame:
    """Edges ``(node, key)`` whose key is held by two or more distinct nodes."""
    e = edges.where(F.col("key").isNotNull()).distinct()
    multi = (e.groupBy("key").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("key"))
    return e.join(multi, "key", "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component is the smallest node id."""
    checkpoint_dir(edges.sparkSession)
    e = shared_key_edges(edges).checkpoint()
    labels = e.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        key_min = e.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        node_min = e.join(key_min, "key").groupBy("node").agg(F.min("key_label").alias("label"))
        jumped = (node_min.join(node_min.select(F.col("node").alias("label"), F.col("label").alias("__via")),
                                "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("__via"), F.col("label"))).alias("label")))
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "__old"), "node").where(
            F.col("label") != F.col("__old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def clusters(edges: DataFrame) -> DataFrame:
    """``(node, cluster_id, cluster_size)`` for nodes in components of two or more nodes."""
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("node", F.col("component").alias("cluster_id"), "cluster_size"))
