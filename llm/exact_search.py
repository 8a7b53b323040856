"""Exact top-k search by inner product, one term at a time.

Vectors are sparse rows of whole-number weights. Queries and candidates are cut into blocks, and
each pair of blocks is one task: for every term, the queries that have it add their weight times
the term's postings to dense score arrays. The best of each block are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm.tables import read
from llm.vectors import common_width, distinct_queries, matrix, ranked, usable

QUERY_BLOCK, CANDIDATE_BLOCK, QUERIES_AT_ONCE = 4096, 8192, 64


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of whole-number rows against each other, summed term by term."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for weights, postings in zip(queries.T, candidates.T, strict=True):
        having = np.flatnonzero(weights)
        if len(having) == len(queries):
            scores += np.multiply.outer(weights, postings)
        elif len(having):
            scores[having] += np.multiply.outer(weights[having], postings)
    return scores


def _best(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4]
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            ids, query_ids, keys = candidates["vec_id"].to_numpy(), queries["query_id"].to_numpy(), queries["query"].to_numpy()
            q, c = (x.astype(np.int64) for x in common_width(matrix(queries["weights"]), matrix(candidates["weights"])))
            take = min(k, len(ids))
            for at in range(0, len(q), QUERIES_AT_ONCE):
                scores = accumulate(q[at: at + QUERIES_AT_ONCE], c)
                scores[query_ids[at: at + QUERIES_AT_ONCE, None] == ids] = np.iinfo(np.int64).min  # all copies of the query itself
                least = np.partition(scores, len(ids) - take, axis=1)[:, -take]
                row, column = np.nonzero(scores >= least[:, None])
                value = scores[row, column]
                order = np.lexsort((column, -value, row))
                row, column, value = row[order], column[order], value[order]
                other = ids[column] != query_ids[at + row]
                row, column, value = row[other], column[other], value[other]
                begin = np.searchsorted(row, np.arange(len(scores)))
                top = np.arange(len(row)) - begin[row] < k
                out.append([query_ids[at + row[top]], keys[at + row[top]], ids[column[top]], value[top]])
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["query_id", "query", "vec_id", "score"])
    return run


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k largest inner products of each query with other rows.

    Both sides have vec_id and weights, arrays of whole numbers. Ties go to the smaller vec_id.
    Rows repeated in `candidates` are found as often. Rows repeated in `queries` are one query;
    different weights under one id are queries of their own, each with k results.
    """
    queries = distinct_queries(queries, "weights")
    n_queries, n = queries.count(), candidates.count()
    blocks = lambda count, size: max(1, math.ceil(count / size))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    rows, columns = blocks(n_queries, QUERY_BLOCK), blocks(n, CANDIDATE_BLOCK)
    left = queries.select(own(rows).alias("row"), each(columns).alias("column"), F.col("vec_id").alias("query_id"), "query", "weights")
    right = candidates.select(each(rows).alias("row"), own(columns).alias("column"), "vec_id", "weights")
    found = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(_best(k), "query_id long, query long, vec_id long, score long")
    return ranked(found, k).drop("query")


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest whole-number inner product for every 20th embedding."""
    vectors = read(spark, tables_dir, "embeddings").where(usable("embedding") & F.col("vec_id").isNotNull())
    rows = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("weights"))
    return top_products(rows.where("vec_id % 20 = 0"), rows, 20)
