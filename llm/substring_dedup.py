"""Remove passages that an earlier document already holds.

A passage is a window of consecutive words. Two documents share one where their suffixes, the
texts from some word on, run through the same node of a suffix tree at window depth. The tree
is never built whole: suffixes are split into groups by a word prefix, and each task builds the
subtrees of its own groups.

- The prefix of a suffix starts at an anchor, the 8-word phrase with the smallest hash among its
  first `window` words. Neighbouring suffixes with one anchor travel as one run of text, not as
  a text each.
- Prefixes vary in length. Groups are counted first; suffixes of a crowded one are split further
  by a prefix of the full window. So a short phrase in very many texts fills no task.
- Runs whose prefix no other document has are dropped before any text is sent.
- A subtree is built from the root down, with exact words, in levels of twice the depth. Nodes at
  window depth with suffixes of several documents are repeats, and chained ones the maximal ones.

Copies within a slice of a task are settled before the shuffle: only the smallest document
of a node needs to be sent, so a passage of very many documents arrives as one suffix per
slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from llm import words
from llm.tables import PARTITION_BYTES, partitions_for, read

PREFIX_WORDS = 8
HASHED_TEXT = 512 << 10              # bytes of text that are hashed at once
CROWD_RUNS = 2_000                   # a prefix with fewer runs is never split
MOST_CROWDS = 1_000_000              # prefixes that can be crowded at most; 8 bytes each are sent to the tasks


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out = np.minimum(out[:-step], out[step:])
        span += step
    return out


def first_owner(nodes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each entry the smallest owner among entries of the same node."""
    order = np.argsort(nodes)
    ranked = nodes[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    smallest = np.minimum.reduceat(owners[order], starts)
    out = np.empty(len(nodes), np.int64)
    out[order] = np.repeat(smallest, np.diff(np.r_[starts, len(nodes)]))
    return out


def spans_of(flags: np.ndarray, run_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last index of each stretch of set flags; stretches end with their run."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[run_starts] = edge[-1] = True
    begins = flags & np.r_[True, ~flags[:-1] | edge[1:-1]]
    ends = flags & np.r_[~flags[1:] | edge[1:-1], True]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


RUN_NAMES = ["prefix", "owner", "row_key", "begin", "n"]
RUN_SCHEMA = "prefix long, owner long, row_key long, begin int, n int"


def _windows(texts: pa.Array, window: int, short: int) -> tuple[np.ndarray, ...]:
    """Node, prefix, row and first word of each window. Texts are hashed a few at a time, as that takes far more memory than the result."""
    parts = [[np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int32, np.int32)]]
    for start, end in words.slices(texts, HASHED_TEXT):
        hashes, places = words.word_hashes(texts[start:end])
        at = np.flatnonzero(words.inside(places, window))
        if len(at):
            row = np.searchsorted(places, at, "right") - 1
            prefixes = sliding_min(words.rolling(hashes, short), window - short + 1)[at]
            parts.append([words.rolling(hashes, window)[at], prefixes, (start + row).astype(np.int32), (at - places[row]).astype(np.int32)])
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _suffix_runs(window: int, crowds: np.ndarray):
    """(id, key, text) rows to runs of suffixes with one prefix; runs that are settled here have a null prefix."""
    short = min(PREFIX_WORDS, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for start, end in words.slices(batch.column(2)):
                nodes, prefixes, row, begin = _windows(batch.column(2)[start:end], window, short)
                if not len(nodes):
                    continue
                if len(crowds):
                    prefixes = np.where(np.isin(prefixes, crowds), nodes, prefixes)
                owners = ids[start:end][row]
                starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (prefixes[1:] != prefixes[:-1])])
                settled = np.logical_and.reduceat(first_owner(nodes, owners) < owners, starts)
                columns = owners[starts], keys[start:end][row[starts]], begin[starts], np.diff(np.r_[starts, len(row)]).astype(np.int32)
                yield pa.record_batch([pa.array(prefixes[starts].view(np.int64), mask=settled), *map(pa.array, columns)], names=RUN_NAMES)
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of some prefixes to those whose prefix several documents have, and the settled ones."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).select(RUN_NAMES)
    yield from table.filter(pc.is_null(table["prefix"])).to_batches()
    table = table.filter(pc.is_valid(table["prefix"]))
    if len(table):
        prefix, owner = (table[name].to_numpy() for name in ("prefix", "owner"))
        yield from table.filter(pa.array((first_owner(prefix, owner) < owner) | (first_owner(prefix, -owner) < -owner))).to_batches()


def _with_words(window: int):
    """Texts with their runs to one row per run, with the words that its suffixes need."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, runs = batch.column(1)[i].as_py().encode().split(), batch.column(2)[i].values
                prefix, owner, begin, n = (runs.field(name) for name in ("prefix", "owner", "begin", "n"))
                text = [None if p is None else b" ".join(own[b: b + k + window - 1]) for p, b, k in zip(prefix.to_pylist(), begin.to_pylist(), n.to_pylist(), strict=True)]
                yield pa.record_batch([prefix, owner, pa.array(np.full(len(runs), batch.column(0)[i].as_py())), begin, n, pa.array(text, pa.binary())], names=[*RUN_NAMES, "words"])
    return run


def nodes_at(depth: int, text: np.ndarray) -> np.ndarray:
    """The suffix tree's node at `depth` for each suffix of the word numbers `text` that is so long.

    Suffixes share a node if their first `depth` words are equal. Levels are built from the root
    down: a node is known by its parent, and by the node where the parent's words end.
    """
    node, reach = text.astype(np.int64), 1
    while reach < depth:
        step = min(reach, depth - reach)
        node = np.unique(node[:-step] * (node.max() + 1) + node[step:], return_inverse=True)[1]
        reach += step
    return node


def _repeats(window: int):
    """All runs of some prefixes to the spans (in window starts) whose node a smaller document has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        names = ["row_key", "begin", "n"]
        yield from table.filter(pc.is_null(table["prefix"])).select(names).to_batches()
        table = table.filter(pc.is_valid(table["prefix"]))
        if not len(table):
            return
        owner, key, begin, n = (table[name].to_numpy() for name in RUN_NAMES[1:])
        split = pc.split_pattern(table["words"].cast(pa.large_binary()).combine_chunks(), b" ")
        text = split.flatten().dictionary_encode().indices.to_numpy()
        starts = np.r_[0, np.cumsum(n)[:-1]].astype(np.int64)
        suffix = np.arange(n.sum()) + np.repeat(np.arange(len(n)) * (window - 1), n)
        nodes, owners = nodes_at(window, text)[suffix], np.repeat(owner, n)
        first, last = spans_of(first_owner(nodes, owners) < owners, starts)
        at = np.searchsorted(starts, first, "right") - 1
        yield pa.record_batch([pa.array(key[at]), pa.array((begin[at] + first - starts[at]).astype(np.int32)), pa.array((last - first).astype(np.int32))], names=names)
    return run


def _cut(window: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, spans = batch.column(0), batch.column(1)
            text = row.field(text_col)
            kept, total, removed = [], np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i in range(len(batch)):
                own = (text[i].as_py() or "").encode().split()
                total[i] = len(own)
                if spans[i].is_valid:
                    change = np.zeros(len(own) + 1, np.int64)
                    pairs = spans[i].values
                    begin, n = (pairs.field(j).to_numpy() for j in (0, 1))
                    np.add.at(change, begin, 1)
                    np.add.at(change, np.minimum(begin + n + window - 1, len(own)), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed[i] = gone.sum()
                    own = [own[j] for j in np.flatnonzero(~gone)]
                kept.append(b" ".join(own))
            yield pa.record_batch([row, pa.array(total), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], names=["row", "n_words", "n_removed", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, crowd_runs: int = CROWD_RUNS) -> DataFrame:
    """One row per row of `docs`: `row` (its columns), `n_words`, `n_removed` and `kept`, the words left, joined by one space.

    A word goes if a window of `window` words around it also starts in a row with a smaller id.
    Windows are judged on the input, so a passage survives once, in its smallest document.
    Null or empty texts give no words; rows with a null id lose nothing and take nothing from
    others; repeated rows keep the same words as each other. Texts without any removal are
    returned with their white space normalised too. Prefixes with more than `crowd_runs` runs are
    split further, which changes the groups but not the result.
    """
    n = partitions_for(docs, text_col)
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("row_key"))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    runs = lambda crowds: texts.mapInArrow(_suffix_runs(window, crowds), RUN_SCHEMA)
    # A text has a run for every second byte at most, so fewer than MOST_CROWDS prefixes pass this limit.
    crowded = max(crowd_runs, n * PARTITION_BYTES // (2 * MOST_CROWDS))
    crowds = runs(np.zeros(0, np.uint64)).where("prefix is not null").groupBy("prefix").count().where(F.col("count") > crowded).select("prefix").toArrow()
    crowds = np.sort(crowds["prefix"].to_numpy().view(np.uint64))
    group = F.coalesce("prefix", "row_key")
    shared = (runs(crowds).repartition(n, group).mapInArrow(_shared, RUN_SCHEMA)
              .groupBy("row_key").agg(F.collect_set(F.struct("prefix", "owner", "begin", "n")).alias("runs")))
    spans = (keyed.join(shared, "row_key").select("row_key", f"row.`{text_col}`", "runs").mapInArrow(_with_words(window), f"{RUN_SCHEMA}, words binary")
             .repartition(n, group).mapInArrow(_repeats(window), "row_key long, begin int, n int")
             .groupBy("row_key").agg(F.collect_set(F.struct("begin", "n")).alias("spans")))
    joined = keyed.join(spans, "row_key", "left").select("row", "spans")
    schema = T.StructType([keyed.schema["row"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return joined.mapInArrow(_cut(window, text_col), schema)


def passage_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words that a smaller document holds are gone."""
    out = remove_repeated_passages(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
