"""Score toxicity by weak supervision.

Voters are word beginnings that labelled toxic documents use far more often than others; each
votes where a text has a word that begins so. A generative model of the votes estimates, by
expectation maximisation, how often each voter fires in toxic and in other documents, and which
voters fire together beyond what the classes explain; such voters share their say. Its posterior
labels train a linear classifier over the votes, which scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm import words
from llm.tables import read

BEGINNINGS = (3, 4, 5, 6, 7, 8, 9, 10)    # bytes of a word, A-Z as a-z
LABEL_LIMIT = 20_000                # labelled rows used for fitting, chosen by a hash of their id
VOTERS = 400
LEAST_TOXIC = 4                     # toxic documents that a voter must occur in
TRUST = 0.95                        # how often a given label is taken to be right
ACCEPT = 0.3


def beginnings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every distinct word beginning in every text."""
    data, offsets = words.text_bytes(texts)
    first, last, places = words.word_spans(data, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(places)).astype(np.uint64)
    out = []
    for width in BEGINNINGS:
        long = last - first >= width
        code = np.zeros(int(long.sum()), np.uint64)
        for i in range(width):
            code = words.mix(code * np.uint64(257) + words.LOWER[data[first[long] + i]])
        out.append(np.c_[row[long], code])
    found = np.concatenate(out)
    order = np.lexsort((found[:, 1], found[:, 0]))
    found = found[order]
    fresh = np.r_[True, (found[1:] != found[:-1]).any(axis=1)] if len(found) else np.zeros(0, bool)
    return found[fresh, 0].astype(np.int64), found[fresh, 1]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in words.slices(batch.column(0)):
            row, code = beginnings(batch.column(0)[start:end])
            label = batch.column(1)[start:end].to_numpy()[row]
            kinds, which = np.unique(code, return_inverse=True)
            toxic = np.bincount(which, label, len(kinds)).astype(np.int64)
            yield pa.record_batch([pa.array(kinds.view(np.int64)), pa.array(toxic), pa.array(np.bincount(which, minlength=len(kinds)) - toxic)], names=["code", "toxic", "other"])


def _votes(codes: np.ndarray):
    """(row, text) to the numbers of the voters that fire."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(codes)
        known = codes[order]
        maybe = np.zeros(1 << 16, bool)
        maybe[(known >> np.uint64(48)).astype(np.int64)] = True
        for batch in batches:
            for start, end in words.slices(batch.column(1)):
                row, code = fired(batch.column(1)[start:end], known, maybe)
                ends = np.searchsorted(row, np.arange(end - start + 1)).astype(np.int32)
                yield pa.record_batch([batch.column(0)[start:end], pa.ListArray.from_arrays(pa.array(ends), pa.array(order[code].astype(np.int32)))], names=["row", "votes"])
    return run


def fired(texts: pa.Array, known: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place in `known`) of word beginnings in the sorted table `known`."""
    data, offsets = words.text_bytes(texts)
    first, last, places = words.word_spans(data, offsets)
    code, out = np.zeros(len(first), np.uint64), []
    alive = np.arange(len(first))
    for i in range(max(BEGINNINGS)):
        alive = alive[last[alive] - first[alive] > i]
        code[alive] = words.mix(code[alive] * np.uint64(257) + words.LOWER[data[first[alive] + i]])
        if i + 1 in BEGINNINGS and len(known):
            hit = alive[maybe[(code[alive] >> np.uint64(48)).astype(np.int64)]]
            at = np.minimum(np.searchsorted(known, code[hit]), len(known) - 1)
            same = known[at] == code[hit]
            out.append(np.c_[np.searchsorted(places, hit[same], "right") - 1, at[same]])
    found = np.unique(np.concatenate(out), axis=0) if out else np.zeros((0, 2), np.int64)
    return found[:, 0], found[:, 1]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of label 1 for each row of a 0/1 vote matrix.

    The given labels start the estimates and stay on as one more voter of known accuracy. Where a voter fires, those that
    it is correlated with inside the classes are expected to fire too: its say is divided by
    their expected number (itself included), so that together they speak about once. A voter that
    does not fire abstains; that no voter fires counts as a voter of its own.
    """
    votes = np.c_[votes, votes.sum(1) == 0]
    posterior, n = labels.astype(float), len(labels)
    given = np.log(TRUST / (1 - TRUST)) * (2 * labels - 1)
    both = votes.T @ votes
    beside = both / np.maximum(np.diag(both), 1)[:, None]
    for _ in range(rounds):
        rates = []
        for share in (1 - posterior, posterior):
            rates.append((share @ votes + 0.05) / (share.sum() + 0.1))
        centred = votes - np.outer(posterior, rates[1]) - np.outer(1 - posterior, rates[0])
        scale = np.sqrt((centred ** 2).sum(0)) + 1e-9
        together = (beside * ((centred.T @ centred) / np.outer(scale, scale) > 0.1)).sum(1)
        say = 1 / np.maximum(together, 1)
        say *= np.log(rates[1] / rates[0])
        base = np.log((posterior.sum() + 1) / (n - posterior.sum() + 1))
        posterior = 1 / (1 + np.exp(-np.clip(base + given + votes @ say, -30, 30)))
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps: the weights, then the intercept."""
    rows = np.c_[votes, np.ones(len(votes))]
    weights, ridge = np.zeros(rows.shape[1]), np.r_[np.full(votes.shape[1], penalty), 1e-6]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + np.diag(ridge + 1e-9), rows.T @ (target - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, limit: int = LABEL_LIMIT) -> tuple[np.ndarray, np.ndarray]:
    """(voters, weights with the intercept last) learned from (doc_id, text) and (doc_id, label)."""
    chosen = labels.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("double").alias("label")).dropDuplicates(["text"])
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    rate = (toxic + 0.5) / (n + 1)
    constant = np.zeros(0, np.uint64), np.array([np.log(rate / (1 - rate))])
    if toxic in (0, n):
        return constant
    gain = F.expr(f"toxic * ln((toxic + 0.1) / {toxic} / ((other + 0.5) / {n - toxic}))")
    found = (rows.mapInArrow(_counts, "code long, toxic long, other long").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") / toxic > 8 * F.col("other") / (n - toxic))).orderBy(gain.desc(), "code").limit(VOTERS).toPandas())
    if found.empty:
        return constant
    codes = found["code"].to_numpy().view(np.uint64)
    seen = rows.select(F.struct("label").alias("row"), "text").mapInArrow(_votes(codes), "row struct<label: double>, votes array<int>").select("row.label", "votes").toPandas()  # at most `limit` rows
    votes = np.zeros((len(seen), len(codes)))
    for i, own in enumerate(seen["votes"]):
        votes[i, own] = 1
    return codes, linear_classifier(votes, label_model(votes, seen["label"].to_numpy()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document.

    Learns from labels whose id falls in three quarters of the crc32 classes. Null texts score as
    empty ones; repeated rows score alike; without labels every score is 0.5.
    """
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    known = labels.where("toxic is not null and doc_id is not null and crc32(cast(doc_id as string)) % 4 != 2").select("doc_id", F.col("toxic").alias("label"))
    codes, weights = fit(docs.select("doc_id", "text"), known)
    votes = docs.select(F.struct("doc_id").alias("row"), "text").mapInArrow(_votes(codes), "row struct<doc_id: long>, votes array<int>")
    table = F.array(*map(F.lit, weights.tolist()))
    total = F.aggregate("votes", F.lit(float(weights[-1])), lambda sum_, vote: sum_ + F.get(table, vote))
    return votes.select("row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"), (1 / (1 + F.exp(-total))).alias("score")).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
