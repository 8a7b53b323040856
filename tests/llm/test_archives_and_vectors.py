"""WARC round trips and vector searches against plain numpy, on small rows that the tests build."""

import hashlib

import numpy as np

from llm import exact_search, neighbour_search, warc


def test_archives_round_trip(spark, scratch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a.example/x?y#z", long), (2, None, long), (7, "http://a.example/", long), (3, "http://b.example/", "short"), (4, "u", "short"), (5, "u\r\nbad: header", None), (6, "u", ""), (None, "v", "no id")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: tuple(r)[1:5] for r in warc.archived_pages(spark, scratch).collect()}
    want = {}
    for i, _, html in pages:
        payload = (html or "").encode()
        again = html == long and i != 7
        want[i] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", 7 if again else None)
    assert got == want


def vectors(n):
    random = np.random.default_rng(4)
    rows = [(i, [float(x) for x in random.normal(size=8)]) for i in range(n)]
    return rows + [(i, rows[0][1]) for i in range(n, n + 30)]


ODD = [(9000, None), (9020, [0.0] * 8), (9040, [1.0, None] + [0.0] * 6), (9060, [float("nan")] * 8), (9080, [float("inf")] * 8), (9100, [])]


def plain(rows, queries, k, score):
    out = []
    for i, q in queries:
        best = sorted((-score(q, v), j) for j, v in rows if j != i)[:k]
        out += [(i, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    return sorted(out)


def test_best_products_match_all_pairs(spark, scratch):
    rows = vectors(300)
    spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(i, np.floor(np.array(v, np.float32).astype(float) * 64).astype(int)) for i, v in rows + [ODD[1]]]
    got = sorted(tuple(r) for r in exact_search.best_products(spark, scratch).collect())
    assert got == plain(whole, [x for x in whole if x[0] % 20 == 0], 20, lambda a, b: int(a @ b))


def test_neighbours_reach_their_recall(spark):
    rows = vectors(3000)
    table = spark.createDataFrame(rows + ODD, "vec_id long, vector array<float>")
    got = neighbour_search.nearest_neighbours(table.where("vec_id % 50 = 0"), table, 5).collect()
    exact = [(i, np.array(v, np.float32).astype(float)) for i, v in rows]
    want = plain(exact, [x for x in exact if x[0] % 50 == 0], 5, lambda a, b: round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12))
    assert len(got) == len(want)
    found = {(r.query_id, r.vec_id) for r in got}
    assert np.mean([(i, j) in found for i, _, j, _ in want]) >= 0.9
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [3000, 3001, 3002, 3003, 3004]


def test_repeated_queries_search_once(spark):
    rows = [(i, [float(i % 7 + 1), float(i)]) for i in range(40)]
    table = spark.createDataFrame(rows + [rows[20]] * 30, "vec_id long, vector array<float>")
    queries = table.where("vec_id = 20")
    products = sorted(tuple(r) for r in exact_search.top_products(queries.withColumnRenamed("vector", "weights"), table.withColumnRenamed("vector", "weights"), 10).collect())
    assert products == plain([(i, np.array(v)) for i, v in rows], [(20, np.array(rows[20][1]))], 10, lambda a, b: int(a @ b))
    near = neighbour_search.nearest_neighbours(queries, table, 10).collect()
    assert sorted(r["rank"] for r in near) == list(range(1, 11)) and len({r.vec_id for r in near} - {20}) == 10
    two = spark.createDataFrame([(20, [1.0, 0.0]), (20, [0.0, 1.0])], "vec_id long, weights array<float>")
    assert exact_search.top_products(two, table.withColumnRenamed("vector", "weights"), 10).count() == 20


def test_vector_searches_with_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (50, [1.0, 1.0])], "vec_id long, vector array<float>")
    assert neighbour_search.nearest_neighbours(few, few, 5).count() == 2
    assert neighbour_search.nearest_neighbours(few.limit(0), few.limit(0), 5).count() == 0
    none = few.limit(0).withColumnRenamed("vector", "weights")
    assert exact_search.top_products(none, none, 3).count() == 0
