"""Exact k-means against a plain version, on small rows that the tests build."""

import hashlib

import numpy as np

from llm import centroids


def plain(rows, start, rounds):
    places = [list(c) for c in start]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(places))
    for _ in range(rounds):
        found = [nearest(v)[1] for v in rows]
        for i in range(len(places)):
            own = [v for v, f in zip(rows, found) if f == i]
            if own:
                places[i] = [sum(x) // len(own) for x in zip(*own)]
    return [nearest(v) for v in rows], places


def grouped(n, width=5, seed=3):
    random = np.random.default_rng(seed)
    middles = random.integers(-200, 200, (9, width))
    return [(middles[i % 9] + random.integers(-40, 40, width)).tolist() for i in range(n)]


def test_clusters_match_plain_rounds(spark):
    rows = grouped(600) + [[0] * 5] * 40  # one group of copies
    start = np.array(rows[:7] + [[9000] * 5])  # the last one stays empty
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, weights array<long>")
    for rounds in (0, 1, 6):
        found, places = centroids.clustered(table, start, rounds)
        want, want_places = plain(rows, start.tolist(), rounds)
        assert places.tolist() == want_places
        assert [(r.distance, r.cluster) for r in found.orderBy("vec_id").collect()] == want


def test_bounds_hold_and_fall_less_than_the_way_moved():
    random = np.random.default_rng(8)
    saved = 0.0
    for _ in range(300):
        centre, old = random.normal(size=(2, 4)) * 10
        new, radius = old + random.normal(size=4), abs(random.normal()) * 5
        points = random.normal(size=(400, 4))
        points = centre + radius * points / np.linalg.norm(points, axis=1, keepdims=True)
        closer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound, way = centroids.approach(centre, radius, old, new), np.linalg.norm(new - old)
        assert closer.max() <= bound + 1e-9 and bound <= way + 1e-9
        saved += way - bound
    assert saved > 30


def test_few_vectors_are_scanned_again():
    rows = np.array(grouped(900))
    start = rows[:9].astype(np.int64)
    squares = centroids.squared_distances(rows, start)
    assert (squares == ((rows[:, None] - start) ** 2).sum(2)).all()
    nearest, second = squares.argmin(1), np.sqrt(np.sort(squares, axis=1)[:, 1])
    radii = np.array([np.sqrt(squares[nearest == i, i].max()) for i in range(9)])
    moved = start + 2
    fall = centroids.loosening(radii, start.astype(float), moved.astype(float))
    own = np.sqrt(centroids.squared_distances(rows, moved)[np.arange(900), nearest])
    assert (own < second - fall[nearest]).mean() > 0.6


def test_embedding_digest(spark, scratch):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=4).tolist(), 1) for i in range(90)]
    odd = [(100, None, 1), (101, [], 1), (102, [1.0] * 3, 1), (103, [None, 1.0, 1.0, 1.0], 1), (104, [float("nan")] * 4, 1), (105, [float("inf")] * 4, None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    got = centroids.embedding_clusters(spark, scratch, k=6, rounds=3, width=4).orderBy("vec_id").collect()
    whole = [np.floor(np.array(v, np.float32).astype(float) * 64).astype(int).tolist() for _, v, _ in rows]
    drawn = sorted(range(90), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]
    want, places = plain(whole, [whole[i] for i in drawn], 3)
    total = [sum(d for d, c in want if c == i) for i in range(6)]
    assert [tuple(r) for r in got] == [(i, c, d, total[c], sum(total), hashlib.sha256(",".join(map(str, places[c])).encode()).hexdigest()) for i, (d, c) in enumerate(want)]


def test_no_vectors(spark, scratch):
    spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert centroids.embedding_clusters(spark, scratch).count() == 0
