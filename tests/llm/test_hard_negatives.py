"""The hard negative miner against all pairs, on small rows that the tests build."""

import numpy as np

from llm.hard_negatives import RTree, hard_negatives

SCHEMA = "vec_id long, label int, weights array<long>"


def plain(anchors, rows, positives, negatives, low, high):
    out = set()
    for i, label, q in anchors:
        score = lambda r: int(np.dot(q, r[2]))
        order = sorted((r for r in rows if r[0] != i), key=lambda r: (-score(r), r[0]))
        for p in [r for r in order if r[1] == label][:positives]:
            near = [r for r in order if r[1] != label and low * score(p) <= 100 * score(r) <= high * score(p)][:negatives]
            out |= {(i, p[0], n, r[0], score(p), score(r)) for n, r in enumerate(near, 1)}
    return out


def rows_of(n, labels, width=6, spread=40):
    random = np.random.default_rng(n)
    return [(i, int(random.integers(labels)), random.integers(-spread, spread, width).tolist()) for i in range(n)]


def test_negatives_match_all_pairs(spark):
    rows = rows_of(1500, 4) + [(5000 + i, 1, [39] * 6) for i in range(30)] + [(6000 + i, 2, [39] * 6) for i in range(30)]
    odd = [(None, 1, [1] * 6), (7000, None, [1] * 6), (7100, 1, None), (7200, 1, [None] * 6)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    for low, high in ((80, 100), (95, 130)):
        got = [tuple(r) for r in hard_negatives(table.where("vec_id % 100 = 0"), table, 5, 5, low, high).collect()]
        want = plain([r for r in rows if r[0] % 100 == 0], rows, 5, 5, low, high)
        assert len(got) == len(set(got)) and set(got) == want


def test_negatives_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("llm.hard_negatives.BLOCK_ROWS", 60)
    monkeypatch.setattr("llm.hard_negatives.ANCHORS_AT_ONCE", 7)
    rows = [(i, 0 if i % 3 else label, w) for i, label, w in rows_of(500, 5, 3, 9)]  # many ties, one common label
    table = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in hard_negatives(table.where("vec_id % 20 = 0"), table).collect()}
    assert got == plain([r for r in rows if r[0] % 20 == 0], rows, 5, 5, 80, 100)


def test_few_rows_and_repeated_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, none).count() == 0
    few = spark.createDataFrame([(0, 1, [2, 1]), (1, 1, [2, 0]), (2, 3, [2]), (3, 1, [])], SCHEMA)
    one = few.where("vec_id = 0")
    got = {tuple(r) for r in hard_negatives(one.union(one), few).collect()}
    assert got == {(0, 1, 1, 2, 4, 4)}  # the empty array scores 0, which no other label reaches


def test_boxes_hold_their_rows():
    random = np.random.default_rng(1)
    rows, labels = random.integers(-50, 50, (3000, 5)), random.integers(0, 3, 3000)
    tree = RTree(rows, labels, leaf=64)
    assert sorted(tree.order) == list(range(3000))
    least, most = tree.bounds(rows[:9])
    for (a, b), low, high in zip(tree.spans, least.T, most.T, strict=False):
        scores = rows[:9] @ tree.rows[a:b].T
        assert (scores.min(1) >= low).all() and (scores.max(1) <= high).all()
    assert len(tree.children[-1]) > 1 and (most[:, -1] >= most.max(1)).all()
