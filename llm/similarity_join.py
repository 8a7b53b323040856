"""Link documents whose sets of word shingles overlap by a given Jaccard similarity, exactly.

The universe of shingle hashes is cut into equal ranges (segments), as many as suit a band of
set sizes. Two similar sets differ in a bounded number of shingles, hence in no more segments
than that, so among any (bound + 1) segments chosen in one global order at least one must be
equal on both sides. Each set is indexed under the contents of its cheapest segments: those
with contents seen in many documents come last. Bands of small sets have one shingle per
segment; the smallest sets are one segment, indexed with its one-deletion neighbourhood.

Equal sets count as one node. Candidate pairs are checked on the full shingle sets, the likeliest
first: pairs that earlier links already connect need no check. Nothing is
approximate but the order of segments, which changes the amount of work and not the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from llm import words
from llm.components import components
from llm.tables import partitions_for, read, saved

SHINGLE_WORDS = 5
PERCENT = 75
TINY, SMALL = 5, 127                # largest sets of one segment, and of one shingle per segment
FILL = 0.4                          # shingles per segment in the largest sets of a band
COMMON_LIMIT = 500_000              # entries of the table that puts common segments last
ALL_PAIRS_UP_TO = 8
CARRIED = 8                         # contents that tell where two nodes meet first
FILTER_SLOTS = 1 << 20
PART_MEMBERS = 200                  # sets that a task compares with one lead
PARITY_WORDS = 16
PARITIES = [f"p{i}" for i in range(PARITY_WORDS)]
PROFILE = ["id", "key", "n", "node", "fine", *PARITIES]
LARGE = 32 * PARITY_WORDS           # sets of more shingles have finer parities too, two classes a shingle or more


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text that has words; A-Z count as a-z."""
    for start, end in words.slices(texts):
        hashes, places = words.word_hashes(texts[start:end], lower=True)
        rolled = words.rolling(hashes, width)
        for i, (a, b) in enumerate(zip(places[:-1].tolist(), places[1:].tolist(), strict=True)):
            if b - a >= width:
                yield start + i, np.unique(rolled[a: b - width + 1])
            elif b > a:
                yield start + i, words.rolling(hashes[a:b], b - a) + np.uint64(b - a)


def node_of(shingles: np.ndarray) -> int:
    return int(words.mix(words.mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def _parities(shingles: np.ndarray, classes: int) -> np.ndarray:
    """Whether each class, by the last bits of the hash, has an odd number of shingles; eight to a byte."""
    counts = np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes)
    return np.packbits((counts & 1).astype(np.uint8))


def _indexed(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """(segment contents, number of them that must be indexed) for each size band a partner may share.

    A set meets smaller partners in their band and equal or larger ones in its own.
    """
    size = len(shingles)
    smallest = -(-size * PERCENT // 100)
    mixed = words.mix(shingles)
    if smallest <= TINY:
        whole = mixed.sum(keepdims=True)
        yield words.mix(np.r_[whole, whole - mixed] if size > 1 else whole), size + 1
    if size > TINY and smallest <= SMALL:
        yield shingles, size * (100 - PERCENT) // 100 + 1
    for band in sorted({smallest.bit_length(), size.bit_length()}):
        top = (1 << band) - 1
        if top > SMALL:
            segment = (shingles >> np.uint64(32)) * np.uint64(round((top + 1) / FILL)) >> np.uint64(32)
            begins = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            largest = min(top, size * 100 // PERCENT)
            differing = (100 - PERCENT) * (size + largest) // (100 + PERCENT)
            yield words.mix(np.add.reduceat(mixed, begins) + segment[begins] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(band)), differing + 1


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to (id, key, size, node) and the parities of 1,024 classes of their shingles, finer ones for large
    sets, and segment contents that several sets of a batch have to (null, -count, contents)."""
    for batch in batches:
        sizes, nodes, contents = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), {}
        odd, fine = np.zeros((len(batch), PARITY_WORDS), np.int64), [None] * len(batch)
        for i, own in shingle_sets(batch.column(1)):
            sizes[i], nodes[i] = len(own), node_of(own)
            if nodes[i] not in contents:
                contents[nodes[i]] = np.concatenate([x for x, _ in _indexed(own)])
            odd[i] = _parities(own, 64 * PARITY_WORDS).view(np.int64)
            if len(own) > LARGE:
                fine[i] = _parities(own, 2 << len(own).bit_length()).tobytes()
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes), pa.array(nodes, mask=sizes == 0), pa.array(fine, pa.binary()), *map(pa.array, odd.T)], names=PROFILE)
        if contents:
            every = np.concatenate(list(contents.values()))
            contents.clear()
            every.sort()
            first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
            count = np.diff(np.r_[first, len(every)])
            many = count > 1
            yield pa.record_batch([*[pa.nulls(int(many.sum()), pa.int64())] * 2, pa.array(-count[many]), pa.array(every[first[many]].view(np.int64)), pa.nulls(int(many.sum()), pa.binary()), *[pa.nulls(int(many.sum()), pa.int64())] * PARITY_WORDS], names=PROFILE)


def _index(common):
    """Documents to (contents, node, size) of the segments that each is indexed under."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, rank = common.value
        for batch in batches:
            for start, end in words.slices(batch.column(0)):
                seen, out = set(), []
                for _, own in shingle_sets(batch.column(0)[start:end]):
                    node = node_of(own)
                    if node in seen:
                        continue
                    seen.add(node)
                    for contents, n in _indexed(own):
                        if n < len(contents):
                            cost = contents >> np.uint64(20)
                            if len(value):
                                at = np.minimum(np.searchsorted(value, contents), len(value) - 1)
                                cost = np.where(value[at] == contents, rank[at], cost)
                            contents = contents[np.argpartition(cost, n - 1)[:n]]
                        out.append((contents, node, len(own)))
                if out:
                    counts = [len(x[0]) for x in out]
                    yield pa.record_batch([pa.array(np.concatenate([x[0] for x in out]).view(np.int64)), pa.array(np.repeat([x[1] for x in out], counts)),
                                           pa.array(np.repeat([x[2] for x in out], counts).astype(np.int32))], names=["contents", "node", "size"])
    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of whole contents to candidate pairs (a, b, null), and members (node, size, contents) of large groups."""
    parts = [[batch.column(i).to_numpy() for i in range(3)] for batch in batches]
    if not parts:
        return
    contents, node, size = (np.concatenate([part[i] for part in parts]) for i in range(3))
    parts.clear()
    order = np.argsort(contents, kind="stable")
    same = contents[order][1:] == contents[order][:-1]
    order = order[np.r_[False, same] | np.r_[same, False]]
    order = order[np.lexsort((node[order], size[order], contents[order]))]
    contents, node, size = contents[order], node[order], size[order].astype(np.int64)
    fresh = np.r_[True, (contents[1:] != contents[:-1]) | (node[1:] != node[:-1])] if len(node) else np.zeros(0, bool)
    contents, node, size = contents[fresh], node[fresh], size[fresh]
    if not len(node):
        return
    first = np.flatnonzero(np.r_[True, contents[1:] != contents[:-1]])
    count = np.diff(np.r_[first, len(node)])
    large, lead = np.repeat(count > ALL_PAIRS_UP_TO, count), np.repeat(first, count)
    found = [np.c_[lead, np.arange(len(node))][large]]
    for step in range(1, ALL_PAIRS_UP_TO):
        at = np.flatnonzero((contents[step:] == contents[:-step]) & ((step == 1) | ~large[step:]))
        found.append(np.c_[at, at + step])
    a, b = np.concatenate(found).T
    close = (node[a] != node[b]) & (size[a] * 100 >= size[b] * PERCENT)
    pairs = np.unique(np.sort(np.c_[node[a[close]], node[b[close]]], axis=1), axis=0)
    yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.nulls(len(pairs), pa.int64())], names=["a", "b", "contents"])
    yield pa.record_batch([pa.array(node[large]), pa.array(size[large]), pa.array(contents[large])], names=["a", "b", "contents"])


def _placed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, node, places) to one row per place with the node's shingles, a few megabytes at a time."""
    for batch in batches:
        rows, held = [], 0
        nodes, places = batch.column(1).to_numpy(), batch.column(2).to_pylist()
        for i, own in shingle_sets(batch.column(0)):
            if node_of(own) == nodes[i]:  # several texts may share an id
                rows += [(x["lead"], x["part"], x["first"], int(nodes[i]), own.tobytes()) for x in places[i]]
                held += own.nbytes * len(places[i])
            if held > words.SLICE_BYTES:
                yield _placed(rows)
                rows, held = [], 0
        yield _placed(rows)


def _placed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.binary()]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["lead", "part", "first", "node", "shingles"])


def _may_link() -> Column:
    """No more classes can differ in parity than shingles differ, which similar sets bound."""
    differing = sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITIES), F.lit(0))
    return differing * (100 + PERCENT) <= (F.col("size_a") + F.col("size_b")) * (100 - PERCENT)


def _side(sets: DataFrame, side: str, *columns: str) -> DataFrame:
    return sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets sorted by lead, each lead's own set first, to the pairs (a, b) of leads and similar sets."""
    lead, leading = None, np.zeros(0, np.uint64)
    for batch in batches:
        found = []
        for at, first, node, own in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), batch.column(4), strict=True):
            own = np.frombuffer(own.as_buffer(), np.uint64)
            if first:
                lead, leading = at, own.copy()
            elif at == lead:
                both = np.r_[leading, own]
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= PERCENT * (len(both) - shared):
                    found.append((lead, node))
        yield pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _comparisons(pairs: DataFrame) -> DataFrame:
    """(node, places) for each node of `pairs`: the leads it is compared with, or leads itself.

    Of a pair, the node with more pairs leads. So a node is sent to no more leads than the square
    root of twice the pairs, and mostly to one. Leads with many partners are split into parts.
    """
    pairs = saved(pairs.select("a", "b"))
    degree = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(degree.select(F.col("node").alias(side), F.struct("n", "node").alias(f"rank_{side}")), side)
    ranked = saved(pairs.select(F.greatest("rank_a", "rank_b")["node"].alias("lead"), F.least("rank_a", "rank_b")["node"].alias("node")))
    parts = ranked.groupBy("lead").agg(F.ceil(F.count("*") / PART_MEMBERS).cast("int").alias("parts"))
    place = lambda part, first: F.struct("lead", part.alias("part"), F.lit(first).alias("first")).alias("place")
    members = ranked.join(parts, "lead").select("node", place(F.pmod(F.xxhash64("node"), "parts").cast("int"), False))
    leads = parts.select("lead", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select(F.col("lead").alias("node"), place(F.col("part"), True))
    return members.union(leads).groupBy("node").agg(F.collect_list("place").alias("places"))


def _close_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, their sizes, their finer parities) to the pairs that may link; the finer of two is folded to the other's classes."""
    for batch in batches:
        keep = np.ones(len(batch), bool)
        sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
        for i, both in enumerate(zip(batch.column(4), batch.column(5), strict=True)):
            one, two = sorted((np.frombuffer(x.as_buffer(), np.uint8) for x in both), key=len)
            differing = int(np.unpackbits(one ^ np.bitwise_xor.reduce(two.reshape(-1, len(one)), axis=0)).sum())
            keep[i] = differing * (100 + PERCENT) <= sizes[i] * (100 - PERCENT)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _not_too_different(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """`pairs` (a, b) without those of large sets that differ in more classes than similar sets can."""
    pairs = saved(pairs.select("a", "b"))
    large = rows.where("fine is not null").select("node", "n", "fine").dropDuplicates(["node"])
    known = large.select("node")
    both = pairs.join(_side(known, "a"), "a", "left_semi").join(_side(known, "b"), "b", "left_semi")
    judged = (both.join(_side(large, "b", "n", "fine"), "b").join(_side(large, "a", "n", "fine"), "a")
              .select("a", "b", "n_a", "n_b", "fine_a", "fine_b").mapInArrow(_close_parities, "a long, b long"))
    return judged.union(pairs.join(both, ["a", "b"], "left_anti").select("a", "b"))


def _verified(pairs: DataFrame, rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that link, by their full sets; each set is sent straight to its leads' tasks.

    A node's set comes from one text that has it, with an id if there is one.
    """
    chosen = saved(rows.groupBy("node").agg(F.coalesce(F.min("id"), F.min("key")).alias("key")).join(_comparisons(_not_too_different(pairs, rows)), "node"))
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_SLOTS))
    slots = chosen.select(slot("key").alias("slot")).distinct()  # at most FILTER_SLOTS rows
    near = texts.join(F.broadcast(slots), slot(texts["key"]) == slots["slot"], "left_semi")
    sets = near.join(chosen, "key").select("text", "node", "places").mapInArrow(_placed_sets, "lead long, part int, first boolean, node long, shingles binary")
    return sets.repartition("lead", "part").sortWithinPartitions("lead", "part", F.desc("first")).mapInArrow(_similar, "a long, b long")


def _commonest(contents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted contents (node) with the largest counts (n), at most COMMON_LIMIT, and their ranks by count.

    The least count is read off a histogram of eight classes per doubling, so that no task or
    driver sorts more than the result.
    """
    level = F.floor(F.log2("n") * 8).cast("int")
    counted = saved(contents.groupBy("node").agg((-F.sum("n")).alias("n")).withColumn("level", level))
    total, least = 0, 1 << 30
    for row in sorted(counted.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > COMMON_LIMIT:
            break
        least = row.level
    common = counted.where(F.col("level") >= least).select("node", "n").toArrow()
    value, n = common["node"].to_numpy().view(np.uint64), common["n"].to_numpy().astype(np.uint64)
    order = np.argsort(value)
    return value[order], np.uint64(1 << 50) + n[order] * np.uint64(COMMON_LIMIT) + np.arange(len(order), dtype=np.uint64)


def _best_partners(pairs: DataFrame) -> DataFrame:
    """For each node the pair with the partner it met most often."""
    both = pairs.union(pairs.select("b", "a", "meetings"))
    best = both.groupBy("a").agg(F.max_by("b", F.struct("meetings", "b")).alias("b"))
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _with_roots(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    for side in "ab":
        own = groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        pairs = pairs.join(own, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    return pairs


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two groups that pairs lie between, the pair that met most often: one link joins them."""
    apart = _with_roots(pairs, groups).where("root_a != root_b")
    both = apart.groupBy(F.least("root_a", "root_b").alias("low"), F.greatest("root_a", "root_b").alias("high"))
    return both.agg(F.max_by(F.struct("a", "b"), F.struct("meetings", "a", "b")).alias("pair")).select("pair.a", "pair.b")


def _apart_in_crowds(crowds: DataFrame, groups: DataFrame, brief: DataFrame) -> DataFrame:
    """Pairs of different groups that share contents indexed by many nodes and may link.

    Each node carries its few smallest contents. A pair is compared only at the smallest that
    both carry, and at each shared one in the rare case that they carry none in common.
    """
    crowd = crowds.join(groups, "node", "left").select("contents", "node", F.coalesce("root", "node").alias("root"))
    split = crowd.groupBy("contents").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("contents")
    held = (crowd.join(split, "contents", "left_semi").groupBy("node", "root").agg(F.sort_array(F.collect_set("contents")).alias("held"))
            .withColumn("first", F.slice("held", 1, CARRIED)))
    held = saved(held.join(brief, "node"))
    one, two = (held.select(F.explode("held").alias("contents"), *[F.col(c).alias(f"{c}_{side}") for c in held.columns if c != "held"]) for side in "ab")
    meeting = F.coalesce(F.array_min(F.array_intersect("first_a", "first_b")), one["contents"])
    return (one.join(two, (one["contents"] == two["contents"]) & (F.col("root_a") < F.col("root_b")) & _may_link() & (one["contents"] <= meeting))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of `docs`: the smallest id reachable over links, itself included.

    Two rows link when their sets of 5-word shingles have a Jaccard similarity of 0.75 or more;
    a text of fewer words is one shingle. Null, empty and blank texts have no shingles and
    link with nothing. Repeated rows link with each other. A row with a null id joins groups
    but gives none its id; alone it has a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("key", F.coalesce("id", F.xxhash64("text")))
    profile = saved(texts.mapInArrow(_profile, f"id long, key long, n long, node long, fine binary, {' long, '.join(PARITIES)} long"))
    rows = profile.where("n >= 0")
    shared = docs.sparkSession.sparkContext.broadcast(_commonest(profile.where("n < 0").select("node", "n")))
    index = texts.select("text").mapInArrow(_index(shared), "contents long, node long, size int")
    met = saved(index.repartition(partitions_for(texts), "contents").mapInArrow(_meet, "a long, b long, contents long"))

    brief = saved(rows.where("node is not null").select("node", F.col("n").alias("size"), *PARITIES).dropDuplicates(["node"]))
    sides = ["size", *PARITIES]
    crowds = met.where("contents is not null").select("contents", F.col("a").alias("node"))
    pairs = saved(met.where("contents is null").groupBy("a", "b").agg(F.count("*").alias("meetings"))
                  .join(_side(brief, "a", *sides), "a").join(_side(brief, "b", *sides), "b").where(_may_link()).select("a", "b", "meetings"))
    groups = components(_verified(_best_partners(pairs), rows, texts))
    merged = lambda more: components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    likely = saved(_between_groups(pairs, groups))
    groups = merged(_verified(likely, rows, texts))
    left = _with_roots(pairs, groups).where("root_a != root_b").join(likely, ["a", "b"], "left_anti")
    groups = merged(_verified(left, rows, texts))
    apart = saved(_apart_in_crowds(crowds, groups, brief))
    if apart.limit(1).count():
        groups = merged(_verified(apart, rows, texts))
    labelled = rows.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.groupBy("root").agg(F.min("id").alias("component_id"))
    return labelled.join(least.where("root is not null"), "root", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(read(spark, tables_dir, "documents"))
