"""Stages that turn documents into training sequences, on small made-up rows."""

import zlib

import numpy as np

import corpus_pipeline
from llm import packing

DOCS = "doc_id long, text string"


def test_sequences_follow_the_written_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(packing, "LEAST_SPAN_ROWS", 50)
    rows = [((i * 37) % 400, f"word{i} " * (i % 90)) for i in range(400)] + [(None, None)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1).write.option("maxRecordsPerFile", 150)
    docs.parquet(f"{scratch}/docs")
    got = corpus_pipeline.sequences(spark, spark.read.parquet(f"{scratch}/docs"), scratch).collect()
    place = {doc_id: at for at, (doc_id, _) in enumerate(rows)}
    parts = [x for _, x in sorted((r.sequence_id, place[r.doc_id] * 8 // 401) for r in got)]
    assert parts == sorted(parts) and set(parts) == set(range(8))
    assert all(zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 and len(r.ids) == r.length for r in got)
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == list(range(400))


def test_rows_without_an_id_and_other_texts_of_an_id_stay(spark, scratch):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (1, "something else"), (2, text), (None, text), (None, text), (3, None)]
    got = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, DOCS), scratch).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, text), (1, "something else"), (None, text), (None, text), (3, None)]))
