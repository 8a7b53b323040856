"""Score texts with a hierarchical Pitman-Yor language model of the corpus.

Every word has a restaurant for the words that follow it, and the end of a text has one for first
words. Each table sends one customer to the parent restaurant, which serves all words with the same
ending (two bytes, in 63 classes), and its tables send theirs to the restaurant that all share.
Restaurants are seated by Gibbs sweeps, each word's tables given all others, and the seatings of
several sweeps are averaged.

Blocks of texts send each distinct pair of words once to the shard that keeps the second word, and
the shard answers in the same order. A pair seen once has one table at any seating, so sweeps only
visit pairs seen more often; the tables of their restaurants are summed over the shards each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm import words
from llm.tables import bundle, partitions_for, read, saved, saved_small

KINDS = 64                           # endings in 63 classes, and the end of a text
KIND_BIT = np.uint64(58)             # the upper bits of a word's key are its ending
END = np.uint64(0)
STRENGTH = 1.0
BURN_IN, SAMPLES = 2, 3
BLOCK_BYTES = 24 << 20
SHARD_BITS = 0x7FFFFFFF
MESSAGE = "shard int, context long, customers long, excess double"
TOTALS = -1                          # stands for a shard in rows that hold totals of a sweep


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word keys, places): A-Z count as a-z, and every text closes with an end token."""
    data, offsets = words.text_bytes(texts)
    first, last, _ = words.word_spans(data, offsets)
    hashes, places = words.word_hashes(texts, lower=True)
    n = len(texts)
    at = np.arange(len(hashes)) + np.repeat(np.arange(n), np.diff(places))
    ending = words.LOWER[data[last - 1]].astype(np.uint64) * np.uint64(257) + words.LOWER[data[np.maximum(last - 2, first)]]
    out = np.full(len(hashes) + n, END)
    out[at] = hashes >> np.uint64(6) | (np.uint64(1) + ending % np.uint64(KINDS - 1)) << KIND_BIT
    return out, places + np.arange(n + 1)


def _all_tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    parts = [tokens(chunk[start:end]) for chunk in texts.chunks for start, end in words.slices(chunk)]
    lengths = np.concatenate([[0], *(np.diff(x[1]) for x in parts)])
    return np.concatenate([x[0] for x in parts]), np.cumsum(lengths)


def shard_of(word: np.ndarray, shards: int) -> np.ndarray:
    return (word & np.uint64(SHARD_BITS)).astype(np.int32) % shards


def starts_of(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(new)


def numbered(starts: np.ndarray, n: int) -> np.ndarray:
    """The number of the run that each of n entries is in."""
    return np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))


def summed(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(x, starts) if len(starts) else x[:0]


def distinct_pairs(word: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word, word before) of each distinct pair by shard and keys, the order of tokens by pair, and where pairs start in it."""
    before = np.r_[END, word[:-1]]  # a text follows the end of another one
    order = np.lexsort((before, word, shard_of(word, shards)))
    word, before = word[order], before[order]
    starts = starts_of(word, before)
    return word[starts], before[starts], order, starts


def packed(x: np.ndarray) -> bytes:
    return x.nbytes.to_bytes(8, "little") + pa.compress(x.tobytes(), "zstd", asbytes=True)


def unpacked(x: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True), kind)


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the number of their block to one compressed row for each block."""
    for batch in batches:
        blocks = batch.column(0).unique()
        rows = batch.select(["learned", "id", "text"])
        yield pa.record_batch([blocks, pa.array([bundle(rows.filter(pa.compute.equal(batch.column(0), block))) for block in blocks], pa.binary())], names=["block", "texts"])


def _texts_of(bundles: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in bundles])


def _sent(shards: int):
    """Texts by block to one row for each block and shard, with the pairs of the block and how often they are learned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [x for x in batches if len(x)]
        table = pa.Table.from_batches(parts) if parts else None
        for block in table["block"].unique().to_pylist() if parts else []:
            own = _texts_of(table.filter(pa.compute.equal(table["block"], block))["texts"])
            key, places = _all_tokens(own["text"])
            learned = np.repeat(own["learned"].to_numpy(), np.diff(places))
            del own  # the texts are no longer needed, and sorting takes much memory
            word, before, order, starts = distinct_pairs(key, shards)
            n, shard = np.add.reduceat(learned[order], starts, dtype=np.int64), shard_of(word, shards)
            del key, order, learned
            cuts = np.r_[starts_of(shard), len(shard)]
            rows = [(int(shard[a]), packed(word[a:b]), packed(before[a:b]), packed(n[a:b])) for a, b in zip(cuts, cuts[1:])]
            yield pa.record_batch([pa.array(x, t) for x, t in zip([*zip(*rows), [block] * len(rows)], [pa.int32(), *[pa.binary()] * 3, pa.int32()], strict=True)], names=["shard", "word", "context", "n", "block"])
    return run


# What a shard keeps, also of words and pairs that blocks asked for but the model never learned.
SHARD = {"blocks": np.int32, "sizes": np.int64, "steps": np.int32, "word": np.uint64, "word_n": np.int64, "kind": np.uint8, "kind_word": np.int32,
         "kind_n": np.int64, "pair_kind": np.int32, "pair_n": np.int64, "contexts": np.uint64, "context": np.int32}


def _kept(table: pa.Table) -> pa.Table:
    """All rows sent to one shard to its words, their kinds and pairs, and the pairs of each block in order."""
    table = table.sort_by("block")
    word, context, n = (np.concatenate([unpacked(x, kind) for x in table[name].to_pylist()]) for name, kind in (("word", np.uint64), ("context", np.uint64), ("n", np.int64)))
    sizes = np.array([int.from_bytes(x[:8], "little") // 8 for x in table["n"].to_pylist()])
    order = np.lexsort((context, word))
    starts = starts_of(word[order], context[order])
    place = np.empty(len(word), np.int64)
    place[order] = numbered(starts, len(word))
    n, word, context = summed(n[order], starts), word[order[starts]], context[order[starts]]
    kind = (context >> KIND_BIT).astype(np.uint8)
    kinds, own = starts_of(word, kind), starts_of(word)
    contexts, before = np.unique(context[n > 1], return_inverse=True)
    shard = {"blocks": table["block"].to_numpy(), "sizes": sizes, "steps": np.diff(place, prepend=0), "word": word[own], "word_n": summed(n, own),
             "kind": kind[kinds], "kind_word": numbered(own, len(word))[kinds], "kind_n": summed(n, kinds), "pair_kind": np.diff(numbered(kinds, len(word)), prepend=0),
             "pair_n": n, "contexts": contexts, "context": before}
    return pa.table([pa.array([table["shard"][0].as_py()], pa.int32()), *(pa.array([packed(shard[name].astype(kind))], pa.binary()) for name, kind in SHARD.items())], names=["shard", *SHARD])


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables after seating all customers of each dish; `new_table` weighs opening one.

    Large parties are seated in groups that grow with the number already there.
    """
    tables, seated = np.minimum(customers, 1).astype(np.int64), np.ones(len(customers), np.int64)
    open_ = np.flatnonzero(customers > 1)
    while len(open_):
        group = np.minimum(np.maximum(seated[open_] // 8, 1), customers[open_] - seated[open_])
        weight = new_table[open_]
        tables[open_] += random.binomial(group, weight / (weight + seated[open_] - discount * tables[open_]))
        seated[open_] += group
        open_ = open_[seated[open_] < customers[open_]]
    return tables


class Seating:
    """Totals of one sweep: customers and tables of each kind, and tables of the restaurant they share.

    `pair_discount` holds in the restaurants of single words, `discount` above them.
    """

    def __init__(self, n_words: int, discount: float, pair_discount: float, customers: np.ndarray, tables: np.ndarray, shared_tables: float):
        self.n_words, self.discount, self.pair_discount = n_words, discount, pair_discount
        self.customers, self.tables, self.shared_tables = customers, tables, shared_tables

    def shared(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of words in the shared restaurant."""
        return (customers - self.discount * tables + self.new_word()) / (STRENGTH + self.tables.sum())

    def new_word(self) -> float:
        return (STRENGTH + self.discount * self.shared_tables) / (self.n_words + 1)

    def rest(self) -> np.ndarray:
        """What each kind leaves to the shared restaurant."""
        return (STRENGTH + self.discount * self.tables) / (STRENGTH + self.customers)

    def of_kind(self, kind: np.ndarray, customers: np.ndarray, tables: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return (customers - self.discount * tables) / (STRENGTH + self.customers[kind]) + self.rest()[kind] * shared


class Shard:
    """The dishes of one shard: its words, in the kinds of their words before, in the restaurants of these."""

    def __init__(self, row: dict):
        self.number = row["shard"]
        for name in row.keys() & SHARD.keys():
            setattr(self, name, unpacked(row[name], SHARD[name]))
        self.pair_kind = np.cumsum(self.pair_kind, dtype=np.int64)
        self.again = np.flatnonzero(self.pair_n > 1)
        self.before = self.contexts[self.context]

    def sweep(self, s: Seating, context_tables: np.ndarray, seed: int):
        """(tables of repeated pairs, customers and tables by kind, customers and tables of words in the shared restaurant)."""
        random = np.random.default_rng([seed, self.number])
        n, kind_of = self.pair_n[self.again], self.pair_kind[self.again]
        first = starts_of(self.kind_word)
        shared = s.shared(self.word_n * s.discount, self.word_n * s.discount ** 2)
        of_kind = s.of_kind(self.kind, self.kind_n * s.discount, self.kind_n * s.discount ** 2, shared[self.kind_word])
        for _ in range(2):
            tables = seat(n, (STRENGTH + s.pair_discount * context_tables) * of_kind[kind_of], s.pair_discount, random)
            customers = self.kind_n - np.bincount(kind_of, n - tables, len(self.kind)).astype(np.int64)
            kind_tables = seat(customers, (STRENGTH + s.discount * s.tables[self.kind]) * shared[self.kind_word], s.discount, random)
            sent = summed(kind_tables, first)
            above = seat(sent, np.full(len(sent), s.new_word()), s.discount, random)
            shared = s.shared(sent, above)
            of_kind = s.of_kind(self.kind, customers, kind_tables, shared[self.kind_word])
        return tables, customers, kind_tables, sent, above


def _message(shard: int, context: np.ndarray, customers: np.ndarray, excess: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.full(len(context), shard, np.int32)), pa.array(context.astype(np.uint64).view(np.int64)), pa.array(customers.astype(np.int64)), pa.array(excess.astype(float))], names=["shard", "context", "customers", "excess"])


def _introduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The restaurants that each shard has repeated pairs of, the size of each word's own one, and totals by kind."""
    for batch in batches:
        for row in batch.to_pylist():
            x = Shard(row)
            asked, known = x.contexts, x.word_n > 0
            yield _message(x.number, asked, np.zeros(len(asked)), np.zeros(len(asked)))
            yield _message(TOTALS - 1, x.word[known], x.word_n[known], np.zeros(known.sum()))
            kinds = np.bincount(x.kind, x.kind_n, KINDS)
            figures = [known.sum(), x.word_n.sum(), (x.word_n == 1).sum(), (x.word_n == 2).sum(), (x.pair_n == 1).sum(), (x.pair_n == 2).sum()]
            yield _message(TOTALS, np.arange(KINDS + len(figures)), np.zeros(KINDS + len(figures)), np.r_[kinds, figures])


def _swept(s: Seating, seed: int):
    def run(shard: pa.Table, told: pa.Table) -> pa.Table:
        x = Shard(shard.to_pylist()[0])
        told = told.sort_by("context")
        context, customers, excess = told["context"].to_numpy().view(np.uint64), told["customers"].to_numpy(), told["excess"].to_numpy()
        order = np.argsort(context)
        at = order[np.searchsorted(context, x.before, sorter=order)] if len(context) else np.zeros(0, np.int64)
        tables, kind_customers, kind_tables, _, above = x.sweep(s, (customers - excess)[at], seed)
        own = np.bincount(at, x.pair_n[x.again] - tables, len(context))
        totals = np.r_[np.bincount(x.kind, kind_customers, KINDS), np.bincount(x.kind, kind_tables, KINDS), above.sum()]
        return pa.Table.from_batches([_message(x.number, context, customers, own), _message(TOTALS, np.arange(len(totals)), np.zeros(len(totals)), totals)])
    return run


def _answered(samples: list[tuple[int, Seating, Seating]]):
    """One row for each block that asked the shard: figures of its words and pairs in the order it sent them."""
    def run(shard: pa.Table, told: pa.Table) -> pa.Table:
        x = Shard(shard.to_pylist()[0])
        seed_of, key, tables_of = told["seed"].to_numpy(), told["context"].to_numpy().view(np.uint64), told["customers"].to_numpy() - told["excess"].to_numpy()
        of_kind, value = 0, x.pair_n * (1 - samples[0][1].pair_discount)
        value[x.again] = 0
        for seed, before, after in samples:
            own = np.flatnonzero(seed_of == seed)
            own = own[np.argsort(key[own])]
            tables, customers, kind_tables, sent, shared_tables = x.sweep(before, tables_of[own][np.searchsorted(key[own], x.before)], seed)
            shared = after.shared(sent, shared_tables)
            of_kind = of_kind + after.of_kind(x.kind, customers, kind_tables, shared[x.kind_word]) / len(samples)
            value[x.again] += (x.pair_n[x.again] - after.pair_discount * tables) / len(samples)
        own = np.flatnonzero(seed_of == TOTALS)
        tables = x.word_n.astype(float)
        tables[np.searchsorted(x.word, key[own])] = tables_of[own]
        word_of = x.kind_word[x.pair_kind]
        rows, ends = np.cumsum(x.steps, dtype=np.int64), np.cumsum(x.sizes)
        out = []
        for block, a, b in zip(x.blocks.tolist(), ends - x.sizes, ends, strict=True):
            pair = rows[a:b]
            word, kind = (own[starts_of(own)] for own in (word_of[pair], x.pair_kind[pair]))
            out.append((block, x.number, packed(x.word_n[word]), packed(tables[word].astype(np.float32)), packed(value[pair].astype(np.float32)), packed(of_kind[kind].astype(np.float32))))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int32(), *[pa.binary()] * 4], strict=True)], names=["block", "shard", "n", "tables", "value", "of_kind"])
    return run


def _scores(shards: int, n_words: int, n_tokens: int, discount: float):
    def run(bundles: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _texts_of(bundles["texts"])
        key, places = _all_tokens(texts["text"])
        word, before, order, starts = distinct_pairs(key, shards)
        answers = answers.sort_by("shard")
        count, tables, value, of_kind = (np.concatenate([unpacked(x, kind) for x in answers[name].to_pylist()]) for name, kind in (("n", np.int64), ("tables", np.float32), ("value", np.float32), ("of_kind", np.float32)))
        of_kind = of_kind[numbered(starts_of(word, before >> KIND_BIT), len(word))]
        first = starts_of(word)
        by_key = np.argsort(word[first])
        context = by_key[np.searchsorted(word[first], before, sorter=by_key)]
        p = (value + (STRENGTH + discount * tables[context].astype(float)) * of_kind) / (STRENGTH + count[context])
        c = count[numbered(first, len(word))]
        figures = (c > 0).astype(np.int64), np.log10((c + 0.1) / (n_tokens + 0.1 * (n_words + 1))), np.log10(p)
        pair = np.empty(len(key), np.int64)
        pair[order] = numbered(starts, len(key))
        return pa.table([texts["id"], pa.array(np.diff(places)), *(pa.array(np.add.reduceat(x[pair], places[:-1])) for x in figures)], names=["id", "n_tokens", "n_known", "base_score", "score"])
    return run


def scored(docs: DataFrame, learn: str) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of each row of `docs` (id, text).

    The model learns from the rows that meet the SQL condition `learn`. base_score is that of
    smoothed word counts, score that of the model, both as log10 of the probability of the text.
    Null texts are an end token alone; repeated rows count and are scored as often as they occur.
    """
    shards, blocks = partitions_for(docs), partitions_for(docs, per_partition=BLOCK_BYTES)
    texts = docs.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int").alias("block"), F.coalesce(F.expr(learn), F.lit(False)).alias("learned"), "id", "text")
    texts = texts.mapInArrow(_bundled, "block int, texts binary").repartition(blocks, "block")
    sent = texts.mapInArrow(_sent(shards), "shard int, word binary, context binary, n binary, block int")
    table = saved(sent.groupBy("shard").applyInArrow(_kept, "shard int, " + ", ".join(f"{name} binary" for name in SHARD)))

    def totals(messages: DataFrame, n: int) -> np.ndarray:
        out = np.zeros(n)
        for x in messages.where(F.col("shard") == TOTALS).groupBy("context").agg(F.sum("excess").alias("n")).collect():
            out[x.context] = x.n
        return out

    def summed_up(messages: DataFrame) -> DataFrame:
        """Size and excess customers (those who opened no table) of each restaurant, and the shards that have repeated pairs of it."""
        return messages.where(F.col("shard") != TOTALS).groupBy("context").agg(F.max("customers").alias("customers"), F.sum("excess").alias("excess"), F.collect_set("shard").alias("shards"))

    def told(state: DataFrame, seed: int) -> DataFrame:
        return state.select(F.explode("shards").alias("shard"), "context", "customers", "excess", F.lit(seed).alias("seed")).where("shard >= 0")

    messages = saved_small(table.mapInArrow(_introduced, MESSAGE))
    known = totals(messages, KINDS + 6)
    customers, (n_words, n_tokens, *repeats) = known[:KINDS], known[KINDS:].astype(int).tolist()
    discount, pair_discount = (min(0.95, max(0.05, once / max(1, once + 2 * twice))) for once, twice in (repeats[:2], repeats[2:]))
    seating = Seating(n_words, discount, pair_discount, customers * pair_discount, customers * pair_discount * discount, n_words)
    states, samples = [summed_up(messages).withColumn("excess", F.col("customers") * (1 - pair_discount))], []
    dishes = table.drop("blocks", "sizes", "steps", "word")
    for seed in range(BURN_IN + SAMPLES):
        messages = saved_small(dishes.groupBy("shard").cogroup(told(states[-1], seed).groupBy("shard")).applyInArrow(_swept(seating, seed), MESSAGE))
        found = totals(messages, 2 * KINDS + 1)
        after = Seating(n_words, discount, pair_discount, found[:KINDS], found[KINDS:-1], found[-1])
        samples.append((seed, seating, after))
        states.append(summed_up(messages))
        seating = after

    samples = samples[-SAMPLES:]
    mean = reduce(DataFrame.unionByName, [states[seed + 1].drop("shards") for seed, _, _ in samples]).groupBy("context").agg(F.max("customers").alias("customers"), F.avg("excess").alias("excess"))
    owners = mean.select(F.expr(f"cast(pmod(context & {SHARD_BITS}, {shards}) as int)").alias("shard"), "context", "customers", "excess", F.lit(TOTALS).alias("seed"))
    news = reduce(DataFrame.unionByName, [told(states[seed], seed) for seed, _, _ in samples], owners)
    answers = table.groupBy("shard").cogroup(news.groupBy("shard")).applyInArrow(_answered(samples), "block int, shard int, n binary, tables binary, value binary, of_kind binary")
    result = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scores(shards, n_words, n_tokens, pair_discount), "id long, n_tokens long, n_known long, base_score double, score double")
    return result.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = "coalesce(crc32(cast(id as string)) % 10 = 0, false)"
    return scored(docs, f"not {held_out}").select(F.col("id").alias("doc_id"), F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
