"""Contraction of link tables against a plain search, in one task and in several."""

import random

import pytest

from llm import components


def reachable(links):
    root = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.mark.parametrize("rows_per_task", [200_000, 40])
def test_components_match_a_plain_search(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(components, "ROWS_PER_TASK", rows_per_task)
    pick = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    star = [(5000, 5000 - i) for i in range(40)]
    links = [(pick.randrange(90), pick.randrange(90)) for _ in range(45)] + chain + star + [(7, 7), (8000, 8000), (-5, 3)] + chain[:5]
    pick.shuffle(links)
    found = components.components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == reachable(links)


def test_no_links_give_no_components(spark):
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
