"""Turn raw documents into packed training sequences, one written table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from llm import mixing, packing, quality, similarity_join, substring_dedup
from llm.tables import read
from rowaudit.sources.storage import checkpoint_dir


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, read(spark, tables_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near copies, and repeated rows once; documents without an id all stay."""
    copies = similarity_join.similar_groups(docs).where("doc_id != component_id").select("doc_id")
    place = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti")
    once = named.select(F.struct(*docs.columns).alias("row"), "doc_id", "text").withColumn("place", place).where("place = 1")
    return once.select("row.*").unionByName(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents that held nothing else."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return mixing.mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every piece of every document, with its token ids, in a training sequence; sequence ids follow the training order."""
    return packing.packed_in_order(docs)


STAGES = [
    ("quality classifier", good_text),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in `tables_dir`; each reads what the one before it wrote."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
