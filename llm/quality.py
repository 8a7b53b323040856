"""Score text quality with a sparse ensemble of readable rules.

Shallow trees over text statistics propose rules (each path from a root is a conjunction of
thresholds), a lasso logistic regression keeps the few that matter, and the surviving rules
become one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from llm import words
from llm.tables import read, saved

STATISTICS = ("n_words", "word_length", "upper", "digits", "symbols", "pipes", "not_ascii",
              "distinct_words", "repeated_neighbours", "distinct_pairs", "symbol_ends", "newlines")
LABEL_LIMIT = 20_000                # labelled rows used for fitting, chosen by a hash of their id
TREES, DEPTH, PENALTY = 20, 3, 0.002
ACCEPT = 0.3
SLICE_BYTES = 1 << 20               # text whose statistics are taken at once; the arrays made of it take about 35 times as much

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "symbols": (_BYTES > 32) & (_BYTES < 127) & ~np.array([chr(b).isalnum() for b in range(256)]),
    "pipes": _BYTES == 124,
    "not_ascii": _BYTES >= 128,
    "newlines": _BYTES == 10,
}


def _distinct(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    keys = np.unique((rows.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=n)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The values of STATISTICS for each text; shares are 0 where there is nothing to count."""
    data, offsets = words.text_bytes(texts)
    hashes, places = words.word_hashes(texts)
    first, last, _ = words.word_spans(data, offsets)
    n = len(texts)
    share = lambda part, whole: part / np.maximum(whole, 1)
    total = lambda flags, at: np.diff(np.r_[0, np.cumsum(flags)][at])
    count, size = np.diff(places), np.diff(offsets)
    row = np.repeat(np.arange(n), count)
    out = {name: share(total(member[data], offsets), size) for name, member in _CLASSES.items()}
    same = np.r_[False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])] if len(hashes) else np.zeros(0, bool)
    pairs, within = words.rolling(hashes, 2), words.inside(places, 2)
    return out | {
        "n_words": count.astype(float),
        "word_length": share(total((last - first).astype(np.int64), places), count),
        "distinct_words": share(_distinct(hashes, row, n), count),
        "repeated_neighbours": share(total(same, places), count),
        "distinct_pairs": share(_distinct(pairs[within], row[:len(pairs)][within], n), np.maximum(count - 1, 0)),
        "symbol_ends": share(total(_CLASSES["symbols"][data[last - 1]], places), count),
    }


def with_statistics(rows: DataFrame) -> DataFrame:
    """Append STATISTICS to (row, text), a struct and the text it stands for; the text is dropped.

    Without a column `text`, it is the field of that name in `row`, so that tasks hold it once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1) if batch.num_columns > 1 else batch.column(0).field("text")
            for start, end in words.slices(texts, SLICE_BYTES):
                found = statistics(texts[start:end])
                yield pa.record_batch([batch.column(0)[start:end], *(pa.array(found[name], pa.float64()) for name in STATISTICS)], names=["row", *STATISTICS])
    schema = T.StructType([rows.schema["row"], *(T.StructField(name, T.DoubleType()) for name in STATISTICS)])
    return rows.mapInArrow(run, schema)


def rules_of(tree: str) -> list[tuple[tuple[int, str, float], ...]]:
    """All paths below the root in Spark's printed form of a decision tree, as (statistic, '<=' or '>', threshold)."""
    path: list[tuple[int, str, float]] = []
    rules = []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [x for x in path if x[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules.append(tuple(x[1] for x in path))
    return rules


def rule_column(rule: tuple[tuple[int, str, float], ...]) -> Column:
    out = F.lit(True)
    for i, side, threshold in rule:
        value = F.col(STATISTICS[i])
        out = out & (value <= threshold if side == "<=" else value > threshold)
    return out.cast("double")


def fit_rules(labelled: DataFrame) -> Column:
    """The score column learned from STATISTICS and `label` (0 or 1).

    Without both labels there is nothing to tell apart and the score is the share of 1 (0.5 without any).
    """
    labelled = saved(labelled)
    rate, n_kinds = labelled.agg(F.avg("label"), F.countDistinct("label")).first()
    if n_kinds < 2:
        return F.lit(0.5 if rate is None else float(rate))
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(labelCol="label", featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", subsamplingRate=0.7, seed=7).fit(table)
    rules = sorted({rule for tree in forest.trees for rule in rules_of(tree.toDebugString)})
    if not rules:
        return F.lit(float(rate))
    matrix = labelled.select("label", F.array(*map(rule_column, rules)).alias("rules"))
    from pyspark.ml.functions import array_to_vector
    model = LogisticRegression(labelCol="label", featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=50).fit(matrix.select("label", array_to_vector("rules").alias("rules")))
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray(), strict=True):
        if weight:
            total = total + rule_column(rule) * F.lit(float(weight))
    return 1 / (1 + F.exp(-total))


def _training_rows(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    chosen = labels.where("quality is not null and doc_id is not null and crc32(cast(doc_id as string)) % 5 != 0").groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.join(F.broadcast(chosen), "doc_id")  # at most `limit` rows
    return with_statistics(texts.select(F.struct("label").alias("row"), "text")).select("row.label", *STATISTICS)


def scored(docs: DataFrame, labels: DataFrame, limit: int = LABEL_LIMIT) -> DataFrame:
    """(row, score) for each row of `docs`: its columns, and how likely its text is of good quality.

    Learns from labels whose id falls in four fifths of the crc32 classes. Null texts score as
    empty ones; repeated rows score alike; rows of `labels` without a document are passed over.
    """
    score = fit_rules(_training_rows(docs.select("doc_id", "text"), labels, limit))
    return with_statistics(docs.select(F.struct("*").alias("row"))).select("row", score.alias("score"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = fit_rules(_training_rows(docs.select("doc_id", "text"), labels, LABEL_LIMIT))
    return with_statistics(docs.select(F.struct("doc_id").alias("row"), "text")).select(
        "row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"), model.alias("score")).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose text is accepted, with their columns."""
    return scored(docs, labels).where(F.col("score") >= ACCEPT).select("row.*")
