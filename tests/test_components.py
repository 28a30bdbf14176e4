"""Connected components on built graphs, against a union-find."""

from __future__ import annotations

import random

from takedown_lens.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def components(spark, links, kind="string"):
    frame = spark.createDataFrame(links, f"a {kind}, b {kind}")
    rows = connected_components(frame, "a", "b").collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_long_chain_with_falling_names_is_one_component(spark):
    names = ["a"] + [f"n{i:04d}" for i in range(999, 0, -1)]
    found = components(spark, list(zip(names, names[1:])))
    assert set(found.values()) == {"a"} and len(found) == 1000


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    expected = union_find([x for x in links if x[0] != x[1]])
    assert components(spark, links, "long") == expected


def test_hub_repeats_self_links_and_nulls(spark):
    links = [(0, i) for i in range(1, 300)] * 2 + [(7, 7), (None, 3), (500, 500)]
    found = components(spark, links, "long")
    assert set(found.values()) == {0} and len(found) == 300


def test_no_links(spark):
    assert components(spark, [], "long") == {}
