"""Pack tokenised documents into sequences of bounded length, best fit first.

Best-fit decreasing looks only at lengths, and there are no more lengths than tokens in a
sequence. So the plan is made on the count of pieces per length: from the longest down, a
segment tree over remaining capacities finds the tightest open sequence, and sequences in the
same state are filled together. The plan says where the k-th piece of each length goes; the
pieces themselves are numbered and placed by Spark.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from llm import words
from llm.numbering import hash_order, running_total
from llm.tables import read, saved

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
REMEMBERED_WORDS = 600_000
MOST_SPANS = 32                      # parts of the training time that are packed apart
LEAST_SPAN_ROWS = 2_000

_MARK, _PLAIN = (np.isin(np.arange(256), np.frombuffer(own, np.uint8)) for own in (b",.;:!?", b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_tokenizers: dict[str, "WordTokens"] = {}


def stored_ids(vocabulary: int) -> str:
    """The smallest number type for the ids of a vocabulary, in which pieces are kept between steps."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different hashes in order, a place where each occurs, and which of them each entry is."""
    coded = pa.array(hashes).dictionary_encode()
    kinds, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order, example, rank = np.argsort(kinds), np.empty(len(kinds), np.int64), np.empty(len(kinds), np.int64)
    example[which], rank[order] = np.arange(len(which)), np.arange(len(kinds))
    return kinds[order], example[order], rank[which]


class WordTokens:
    """Token ids of texts, put together from those of their words.

    The vocabulary lower-cases, never joins across white space and parts letters from punctuation,
    so "Word," has the ids of "word" and of ",". Ids are remembered by the word's hash, in sorted
    arrays; when there are too many words, those that occurred in one slice only are forgotten.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.model, self.remembered = Tokenizer.from_file(path), remembered
        self.letters = Tokenizer(self.model.model)  # the same vocabulary without clean-up and splitting
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.stored = stored_ids(self.model.get_vocab_size())
        self.hashes, self.again = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def forget(self) -> None:
        """Keep only words that came up again after their first slice."""
        start, length = self.start[self.again], self.length[self.again]
        begins = np.cumsum(length) - length
        kept = self.ids[np.repeat(start - begins, length) + np.arange(length.sum())]
        self.ids[: len(kept)], self.used = kept, len(kept)
        self.hashes, self.start, self.length = self.hashes[self.again], begins, length
        self.again = np.zeros(len(begins), bool)

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        """The ids of each word. Clean-up and splitting leave words of small Latin-1 letters as they are, so these skip both."""
        plain = [x.isalpha() and x.islower() and max(x) <= "\xff" for x in texts]
        found = {kind: iter(model.encode_batch_fast([x for x, own in zip(texts, plain, strict=True) if own is kind], add_special_tokens=False))
                 for kind, model in ((True, self.letters), (False, self.model))}
        return [next(found[kind]).ids for kind in plain]

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Remember the ids of new words, given in order of their hashes."""
        found = self.ids_of(texts)
        length = np.fromiter(map(len, found), np.int64, len(found))
        end = self.used + int(length.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * end - self.used, np.uint32)])
        self.ids[self.used: end] = np.fromiter(chain.from_iterable(found), np.uint32, end - self.used)
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, self.used + np.cumsum(length) - length)
        self.hashes, self.length = np.insert(self.hashes, at, hashes), np.insert(self.length, at, length)
        self.again, self.used = np.insert(self.again, at, False), end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the n + 1 places where each text's ids begin."""
        data, offsets = words.text_bytes(texts)
        first, last, places = words.word_spans(data, offsets)
        marked = (last - first > 1) & _MARK[data[last - 1]] & _PLAIN[data[last - 2]]
        word_of = np.repeat(np.arange(len(first)), 1 + marked)
        tail = np.r_[False, word_of[1:] == word_of[:-1]][: len(word_of)]
        first = np.where(tail, last[word_of] - 1, first[word_of])
        last = last[word_of] - (marked[word_of] & ~tail)
        places = places + np.r_[0, np.cumsum(marked)][places]
        lower = words.LOWER[data]
        kinds, example, which = distinct(words.span_hashes(lower, first, last))
        if len(self.hashes) > self.remembered:
            self.forget()
        at = np.searchsorted(self.hashes, kinds)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == kinds[known]
        if not known.all():
            raw = lower.tobytes()
            self.learn(kinds[~known], [raw[first[j]: last[j]].decode() for j in example[~known].tolist()])
        at = np.searchsorted(self.hashes, kinds)
        self.again[at[known]] = True
        start, length = self.start[at][which], self.length[at][which]
        begins = np.r_[0, np.cumsum(length)]
        return self.ids[np.repeat(start - begins[:-1], length) + np.arange(begins[-1])], begins[places]


def _pieces(path: str, limit: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(path) or _tokenizers.setdefault(path, WordTokens(path))
        for batch in batches:
            for begin, end in words.slices(batch.column(1), 1 << 20):
                ids, places = tokenizer.encode(batch.column(1)[begin:end])
                rows, parts = [], []
                for row, (a, b) in enumerate(zip(places[:-1].tolist(), places[1:].tolist(), strict=True)):
                    own = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), limit)):
                        part = own[start: start + limit]
                        rows.append((row, piece, start, len(part), zlib.crc32(part)))
                        parts.append(part.astype(tokenizer.stored).tobytes() if with_ids else None)
                row, *columns = map(np.array, zip(*rows, strict=True))
                yield pa.record_batch([batch.column(0)[begin:end].take(pa.array(row)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:]), pa.array(parts, pa.binary())], names=["row", "piece", "start", "length", "ids_crc32", "ids"])
    return run


class TightestFit:
    """Segment tree over capacities 0 to n: which is the smallest occupied one that is at least as large as asked?"""

    def __init__(self, n: int):
        self.width = 1 << n.bit_length()
        self.used = [False] * (2 * self.width)

    def set(self, capacity: int, used: bool) -> None:
        at = capacity + self.width
        self.used[at] = used
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def find(self, least: int) -> int | None:
        at = least + self.width
        while not self.used[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.width:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        return at - self.width


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first piece, first sequence, pieces per sequence, offset) in order of length and piece.

    The pieces of a length, numbered from 0, fill the sequences of a row one after another until
    the next row begins.
    """
    open_, tree, plan, sequences = {}, TightestFit(capacity), [], 0
    for length in sorted(counts, reverse=True):
        left, placed = counts[length], 0
        while left:
            room = tree.find(length)
            first, n = open_[room].pop() if room is not None else (sequences, -(-left // (capacity // length)))
            if room is None:
                room, sequences = capacity, sequences + n
            elif not open_[room]:
                tree.set(room, False)
            each = room // length
            full = min(n, left // each)
            plan.append((length, placed, first, each, capacity - room))
            rest = min(left - full * each, each) if full < n else 0
            for begin, size, remains in ((first, full, room - each * length), (first + full, int(rest > 0), room - rest * length), (first + full + (rest > 0), n - full - (rest > 0), room)):
                if size > 0 and remains:
                    open_.setdefault(remains, []).append((begin, size))
                    tree.set(remains, True)
            placed += full * each + rest
            left -= full * each + rest
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _placed(plan: np.ndarray, stored: str):
    """Give each piece its sequence and offset by the rows of `plan`, in order of kind and first piece."""
    keys = plan[:, 0] << 40 | plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, kind, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "kind", "number"))
            _, begin, first, each, used = plan[np.searchsorted(keys, kind << 40 | number, "right") - 1].T
            place, at = number - begin, batch.schema.get_field_index("ids")
            ids = pa.array([None if x is None else np.frombuffer(x, stored).astype(np.int32) for x in batch.column(at).to_pylist()], pa.list_(pa.int32()))
            yield (batch.set_column(at, "ids", ids).drop_columns(["kind", "number"])
                   .append_column("sequence_id", pa.array(first + place // each)).append_column("offset", pa.array(used + place % each * length)))
    return run


def packed(docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",), limit: int = SEQUENCE_TOKENS,
           span: str | None = None, with_ids: bool = False) -> DataFrame:
    """One row per piece of each row of `docs`: `row` (the columns `keep`), piece, start, length, ids_crc32, ids, sequence_id, offset.

    Documents are their token ids and an end mark; only longer ones than `limit` are cut. Null and
    empty texts are the end mark alone. Repeated rows are packed as often as they occur.
    `span`, one of `keep`, numbers the parts of the training time from 0, at most MOST_SPANS: no
    sequence mixes parts, and sequence ids grow from part to part. `ids` is null unless `with_ids`.
    """
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    schema = T.StructType([rows.schema["row"]])
    for name, type_ in [("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("ids", "binary")]:
        schema = schema.add(name, type_)
    part = F.col(f"row.`{span}`") if span else F.lit(0)
    pieces = saved(rows.mapInArrow(_pieces(tokenizer_path, limit, with_ids), schema)).withColumn("kind", part.cast("long") * (limit + 1) + F.col("length"))
    parts: dict[int, dict[int, int]] = {}
    for x in pieces.groupBy("kind").count().collect():  # at most `limit` rows a part
        parts.setdefault(x.kind // (limit + 1), {})[x.kind % (limit + 1)] = x["count"]
    plans = [best_fit_plan(counts, limit) + np.array([at * (limit + 1), 0, at << 40, 0, 0]) for at, counts in sorted(parts.items())]
    numbered = running_total(pieces.withColumn("one", F.lit(1)), ["kind"], hash_order("row", "piece"), ["row", "piece"], "one", "number")
    numbered = numbered.select(*schema.names, "kind", "number")
    out = T.StructType([f if f.name != "ids" else T.StructField("ids", T.ArrayType(T.IntegerType())) for f in schema]).add("sequence_id", "long").add("offset", "long")
    from tokenizers import Tokenizer
    stored = stored_ids(Tokenizer.from_file(tokenizer_path).get_vocab_size())
    return numbered.mapInArrow(_placed(np.concatenate([np.zeros((0, 5), np.int64), *plans]), stored), out)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def file_spans(docs: DataFrame) -> DataFrame:
    """Append `span` to rows read from files written in training order: which part of that order a row is in.

    Parts have equally many rows, at least LEAST_SPAN_ROWS. Files follow each other by name.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    files = sorted((x["_file"], x["count"]) for x in placed.groupBy("_file").count().collect())  # one row a file
    total = sum(n for _, n in files)
    spans = max(1, min(MOST_SPANS, total // LEAST_SPAN_ROWS))
    begins = [(name, sum_before) for (name, _), sum_before in zip(files, np.cumsum([0, *(n for _, n in files)]).tolist())]
    before = docs.sparkSession.createDataFrame(begins, "_file string, _before long")
    return placed.join(F.broadcast(before), "_file").withColumn("span", F.floor((F.col("_before") + F.col("_at")) * spans / total).cast("long")).drop("_file", "_at", "_before")


def packed_in_order(docs: DataFrame) -> DataFrame:
    """Training sequences with their token ids, of documents read from files written in training order."""
    out = packed(file_spans(docs.select("doc_id", "text", "_metadata")).drop("_metadata"), default_tokenizer(), ("doc_id", "span"), span="span", with_ids=True)
    return out.select("row.doc_id", *out.columns[1:])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few training sequences as best-fit packing finds."""
    out = packed(read(spark, tables_dir, "documents"), default_tokenizer())
    return out.select("row.doc_id", *[c for c in out.columns[1:] if c != "ids"])
