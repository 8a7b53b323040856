"""Document fingerprints, on small texts that the tests build. All texts are made up."""

import random

import pyarrow as pa

from llm.fingerprints import changed_paragraphs, fingerprint, fingerprints, likeness, paragraphs_changed, share_in_common


def lines(seed, n, words=30):
    pick = random.Random(seed)
    return [" ".join(f"w{pick.randrange(5000)}" for _ in range(words)) for _ in range(n)]


def trees(*texts):
    return fingerprints(pa.array(texts, pa.string())).to_pylist()


def test_equal_texts_alone_have_equal_roots():
    whole = "\n".join(lines(1, 30))
    texts = [whole, None, whole, "", whole + " ", " " + whole, whole.replace("\n", " ", 1), "é", "é", " ", "\n", "\n\n", whole]
    found = trees(*texts)
    assert found[0] == found[2] == found[12] and found[1] == found[3]
    roots = {x[:64] for x in found}
    assert len(roots) == len({t or "" for t in texts})
    assert [trees(t)[0] for t in texts] == found  # neighbours in a batch change nothing


def test_an_edit_changes_its_own_branches_only():
    before = lines(2, 60)
    after = [*before[:20], "a new line", *before[20:40], before[40] + " and more", *before[41:]]
    a, b = trees("\n".join(before), "\n".join(after))
    assert paragraphs_changed(a, b) == [20, 41]
    assert 0.97 < share_in_common(a, b) < 1
    sections = lambda tree: set(tree.split("/")[1:])
    assert len(sections(b) - sections(a)) <= 3


def test_likeness_follows_the_text_in_common():
    one, other = " ".join(lines(3, 20)), " ".join(lines(4, 20))  # a single long line
    half = one[: len(one) // 2] + other[: len(one) // 2]
    a, b, c, none = trees(one, half, other, "")
    assert abs(share_in_common(a, b) - 0.5) < 0.1 and share_in_common(a, c) < 0.02
    assert share_in_common(none, none) == 1 and share_in_common(a, none) == share_in_common(none, a) == 0
    assert share_in_common(a, b) == share_in_common(b, a)


def test_columns(spark):
    texts = [(1, "a b c", "a b c"), (2, None, ""), (3, "x" * 300_000, "y"), (4, "one\ntwo", "one\n2")]
    made = spark.createDataFrame(texts, "id long, a string, b string").select("id", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    got = [tuple(r) for r in made.select("id", likeness("a", "b"), changed_paragraphs("a", "b")).orderBy("id").collect()]
    assert got == [(1, 1.0, []), (2, 1.0, []), (3, 0.0, [0]), (4, 0.5, [1])]
    missing = made.limit(1).selectExpr("cast(null as string) as a", "b").select(likeness("a", "b"), changed_paragraphs("a", "b"))
    assert tuple(missing.first()) == (None, None)
    assert made.limit(0).select(likeness("a", "b")).count() == 0
