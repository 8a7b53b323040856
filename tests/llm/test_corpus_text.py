"""Operators on document texts, on small rows that the tests build. All texts are made up."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import language_model, mixing, packing, quality, similarity_join, substring_dedup, tables, toxicity

DOCS = "doc_id long, text string, lang string, source string, row string, spans int, key string"


def frame(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, source(i or 0), "r", 1, "k") for i, t in texts], DOCS)


def words_of(seed, n, vocabulary=5000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def odd_texts():
    base, passage = words_of(1, 160), words_of(2, 70)
    edited = base[:80] + ["changed"] + base[81:]
    return [(1, " ".join(base)), (2, " ".join(base)), (3, "\n".join(edited)), (4, None), (5, ""), (6, " \t\n "), (7, "one two"), (8, "One  TWO"),
            (9, " ".join(words_of(3, 40) + passage)), (10, " ".join(passage + words_of(4, 90))), (11, "é ü " * 60), (12, " ".join(words_of(5, 9000))),
            (12, " ".join(words_of(5, 9000))), (None, " ".join(base)), (13, " ".join(words_of(6, 49)))]


def crowd_of_texts():
    """Texts with one short phrase each in common, some with a longer passage around it."""
    phrase, passage = words_of(20, 40), words_of(21, 30)
    return [(i, " ".join(words_of(1000 + i, 30) + phrase + (passage if i % 5 == 0 else words_of(2000 + i, 30)))) for i in range(20, 140)]


@pytest.mark.parametrize("crowd_runs", [2000, 20])
def test_repeated_passages_match_a_plain_search(spark, crowd_runs):
    texts = odd_texts() + crowd_of_texts()
    split = {(i, t): (t or "").encode().split() for i, t in texts}
    first = {}
    for (i, _), own in split.items():
        for p in range(len(own) - 49):
            if i is not None:
                node = tuple(own[p: p + 50])
                first[node] = min(first.get(node, i), i)
    want = []
    for i, t in texts:
        own = split[i, t]
        gone = [False] * len(own)
        for p in range(len(own) - 49):
            if i is not None and first[tuple(own[p: p + 50])] < i:
                gone[p: p + 50] = [True] * 50
        want.append((i, len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode()))
    got = substring_dedup.remove_repeated_passages(frame(spark, texts), crowd_runs=crowd_runs).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_search_for_passages_takes_little_memory():
    """The arrays made of a large batch stay small beside it, whatever the number of its texts."""
    import tracemalloc
    import pyarrow as pa
    texts = pa.array([" ".join(words_of(i % 50, 400)) for i in range(4000)])
    ids = pa.array(range(len(texts)))
    batch = pa.record_batch([ids, ids, texts], names=["id", "row_key", "text"])
    tracemalloc.start()
    runs = sum(len(x) for x in substring_dedup._suffix_runs(50, np.zeros(0, np.uint64))(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs and peak < 70 << 20, peak


def brute_groups(texts):
    sets = {}
    for i, t in texts:
        own = "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()
        sets[i] = {tuple(own[p: p + 5]) for p in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies():
    """Copies with one to many changed words, from 3 to 400 words long, and a crowd around one text."""
    out, pick = [], random.Random(9)
    for length in (3, 5, 6, 8, 9, 10, 11, 12, 20, 60, 130, 135, 180, 260, 400):
        base = words_of(length, length)
        for changes in (0, 1, 1, 2, 4):
            own = list(base)
            for _ in range(changes * max(1, length // 60)):
                own[pick.randrange(length)] = f"x{pick.random()}"
            out.append(" ".join(own[: length - changes % 3]))
    base = words_of(77, 150)
    for _ in range(25):
        own = list(base)
        for at in pick.sample(range(150), 4):
            own[at] = f"y{pick.random()}"
        out.append(" ".join(own))
    return list(enumerate(out, 100))


def test_similar_groups_match_all_pairs(spark):
    texts = [x for x in odd_texts() if x[0] is not None] + near_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_groups(frame(spark, texts)).collect()}
    assert got == brute_groups(texts)


def test_mixture_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 7 * 5)), None if i % 10 == 0 else f"s{min(i % 10, 4)}") for i in range(400)] + [(None, "a b", "s1"), (9999, None, "s2"), (10000, "tiny", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixture(mixing.sized(docs)).collect()
    sources = {}
    for r in got:
        own = sources.setdefault((r.no_source, r.source), [r.source_size, r.target, 0, 0, r.weight])
        own[2] += r.taken
        own[3] = max(own[3], r["size"])
        assert r.taken <= 3 * r["size"] and all(0 <= m <= 1 for m in r.moments)
    total = sum(x[0] for x in sources.values())
    assert sum(x[1] for x in sources.values()) == pytest.approx(total)
    assert [sources[k][4] for k in sorted(sources)] == [1, 2, 3, 1, 2, 3][: len(sources)]
    assert all(abs(taken - target) <= largest and target <= 3 * size + 1e-6 for size, target, taken, largest, _ in sources.values())
    assert mixing.mixed_documents(docs).count() == sum(len(r.moments) for r in got)


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts()
    got = packing.packed(frame(spark, texts), path, keep=("doc_id", "text"), limit=512).collect()
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path)
    want = []
    for i, t in texts:
        ids = np.array([*model.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, start // 512, start, len(ids[start: start + 512]), zlib.crc32(ids[start: start + 512])) for start in range(0, len(ids), 512)]
    assert sorted(str((r.row.doc_id, r.piece, r.start, r.length, r.ids_crc32)) for r in got) == sorted(map(str, want))
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 512


def test_remembered_words_keep_their_ids():
    """Every text has the ids of the vocabulary itself, also after words were forgotten and come back."""
    import pyarrow as pa
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = packing.WordTokens(path, remembered=40)
    odd = ["It's, it'S. don't! a.. b.) (c). 3, x3. 3x. É, é. e\u0301, a.\u0301 ,", None, "", ",", "Word, word WORD. w?", "\U0001f600. \U0001f600a."]
    for round_ in range(6):
        texts = odd + [" ".join(words_of(round_ % 3, 60))]
        ids, places = tokens.encode(pa.array(texts))
        got = [ids[a:b].tolist() for a, b in zip(places[:-1], places[1:], strict=True)]
        assert got == [tokens.model.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_only_words_that_need_it_are_cleaned_and_split():
    import pyarrow as pa
    tokens = packing.WordTokens(packing.default_tokenizer())
    whole, asked = tokens.model, []

    class Recorded:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    tokens.model = Recorded()
    text = "Plain words, na\u00efve \u00c9t\u00e9 it's x3 \u01c6 \u00aa\u00b5\u00df e\u0301a"
    ids, _ = tokens.encode(pa.array([text]))
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sorted(asked) == sorted([",", "\u00c9t\u00e9", "it's", "x3", "\u01c6", "e\u0301a"])


def test_best_fit_plan_uses_as_many_sequences_as_placing_one_by_one():
    pick = random.Random(3)
    for _ in range(20):
        lengths = [pick.randint(1, 60) for _ in range(300)]
        rooms, opened = [], 0
        for n in sorted(lengths, reverse=True):
            fit = min((r for r in rooms if r >= n), default=None)
            if fit is None:
                opened += 1
                fit = 60
            else:
                rooms.remove(fit)
            rooms.append(fit - n)
        plan = packing.best_fit_plan({n: lengths.count(n) for n in set(lengths)}, 60)
        used = set()
        for k, (length, begin, first, each, _) in enumerate(plan):
            end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else lengths.count(length)
            used |= {first + (i - begin) // each for i in range(begin, end)}
        assert len(used) == opened


def test_classifiers_on_held_out_rows(spark):
    pick = random.Random(5)
    good = lambda: " ".join(words_of(pick.random(), 60))
    junk = lambda: " ".join(w.upper() + "!!" for w in words_of(pick.random(), 60))
    rows = [(i, junk() if i % 5 == 0 else good() + (" insultword" if i % 3 == 0 else "")) for i in range(900)]
    docs = spark.createDataFrame([*rows, (9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 3 == 0 and i % 5 != 0)) for i in range(900)], "doc_id long, quality int, toxic int")
    scored = {r.row.doc_id: r.score for r in quality.scored(docs, labels).collect()}
    assert len(scored) == 902 and all(0 <= s <= 1 for s in scored.values())
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scored[i] >= quality.ACCEPT) == (i % 5 != 0) for i in held]) > 0.97
    voters, weights = toxicity.fit(docs.where("doc_id < 600"), labels.select("doc_id", F.col("toxic").alias("label")))
    assert len(voters) and weights[:-1].max() > 1
    empty = labels.limit(0)
    assert {r.score for r in quality.scored(docs, empty).collect()} == {0.5}
    assert len(toxicity.fit(docs, empty.select("doc_id", F.col("toxic").alias("label")))[0]) == 0


def test_scoring_hands_each_text_to_a_task_once(spark):
    docs = frame(spark, [(1, "some text"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    good = quality.good_documents(docs, labels)
    plan = good._jdf.queryExecution().analyzed().toString()
    assert "MapInArrow run(row#" in plan and not re.search(r"MapInArrow run\(row#\d+, text#", plan)
    assert sorted(good.collect(), key=str) == sorted(docs.collect(), key=str)


def test_a_text_without_id_joins_its_neighbours(spark):
    """Each of the outer texts is near the middle one, which has no id, but not near the other."""
    base = words_of(21, 200)
    left, right = (base[:at] + [f"x{at + i}" for i in range(16)] + base[at + 16:] for at in (20, 150))
    docs = frame(spark, [(1, " ".join(left)), (None, " ".join(base)), (3, " ".join(right))])
    assert {r.component_id for r in similarity_join.similar_groups(docs).collect()} == {1}
    apart = similarity_join.similar_groups(docs.where("doc_id is not null"))
    assert {r.component_id for r in apart.collect()} == {1, 3}


def test_language_model_counts_and_gain(spark):
    texts = [(i, " ".join(words_of(i, 80, 50))) for i in range(300)] + [(1000, None), (1001, ""), (1002, "never seen before")]
    docs = spark.createDataFrame(texts, "id long, text string")
    got = {r.id: r for r in language_model.scored(docs, "id < 200").collect()}
    learned = [w for i, t in texts if i < 200 for w in [*t.split(), None]]
    kinds = len(set(learned))
    for i, t in texts:
        own = [*(t or "").split(), None]
        base = sum(np.log10((learned.count(w) + 0.1) / (len(learned) + 0.1 * (kinds + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in learned for w in own), len(learned))
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score <= 0
    assert language_model.scored(docs, "false").count() == len(texts)


def test_language_model_sends_texts_compressed(spark):
    """Texts are dealt out in blocks as compressed rows, never as plain ones."""
    docs = spark.createDataFrame([(i, " ".join(words_of(i, 30, 50))) for i in range(20)] + [(None, None)], "id long, text string")
    plan = language_model.scored(docs, "id < 10")._jdf.queryExecution().analyzed().toString()
    dealt = re.findall(r"RepartitionByExpression \[block#\d+\].*\n(.*)", plan)
    assert dealt and all("MapInArrow _bundled" in child for child in dealt)


def test_rows_saved_small_come_back(spark):
    rows = spark.range(1000).selectExpr("cast(id % 7 as int) as shard", "nullif(id, 3) as context", "id / 2 as excess")
    assert sorted(tables.saved_small(rows).collect(), key=str) == sorted(rows.collect(), key=str)
    assert tables.saved_small(rows.limit(0)).count() == 0


def test_language_model_learns_which_word_follows(spark):
    """Words with the same ending are followed by different ones; only the whole word before tells which."""
    pick = random.Random(8)
    line = lambda: " ".join(f"{i}same {i}next" for i in (pick.randrange(40) for _ in range(30)))
    swapped = lambda: " ".join(f"{i}same {(i + 7) % 40}next" for i in (pick.randrange(40) for _ in range(30)))
    docs = spark.createDataFrame([(i, line()) for i in range(250)] + [(i, swapped()) for i in range(250, 300)], "id long, text string")
    got = {r.id: r.score / r.n_tokens for r in language_model.scored(docs, "id < 200").collect()}
    right, wrong = (np.mean([got[i] for i in ids]) for ids in (range(200, 250), range(250, 300)))
    assert right > -1.0 and right - wrong > 0.5


def test_empty_tables(spark):
    none = frame(spark, [])
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert similarity_join.similar_groups(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert packing.packed(none, packing.default_tokenizer()).count() == 0
    assert language_model.scored(none.select(F.col("doc_id").alias("id"), "text"), "true").count() == 0


def test_digest_of_untouched_text(spark, scratch):
    frame(spark, [(1, "a  b\nc")]).write.parquet(f"{scratch}/documents.parquet")
    assert substring_dedup.passage_digest(spark, scratch).first().kept_sha256 == hashlib.sha256(b"a b c").hexdigest()
