"""Fingerprints and groups against a plain reading of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from takedown_lens.llm import simhash
from takedown_lens.operators.components import connected_components
from tests.test_components import union_find


def plain_simhash(text: str | None) -> int:
    found = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_reading():
    for text in (None, "", "One", "one Two", "É a b É a b c", "x y\nz " * 50):
        assert simhash.simhash(None if text is None else text.encode()) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("k", [1, 2, 3])
@pytest.mark.parametrize("dense_key", [0, 1000])
def test_links_connect_what_all_pairs_connect(spark, k, dense_key):
    rng = random.Random(k)
    prints = set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(6 if k < 3 else 3):
            prints.add(value)
            for _ in range(rng.randint(1, k + 1)):
                value ^= 1 << rng.randrange(64)
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= k]
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = simhash.close_links(frame, k, dense_key)
    assert {tuple(sorted(r)) for r in links.collect()} <= set(near)
    found = {r["node"]: r["component"] for r in connected_components(links, "print", "other").collect()}
    assert found == union_find(near)


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text), (3, text), (8, None), (9, ""), (None, " \n"), (1, "alone in the world")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, PRINT string")
    found = sorted(simhash.near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in found] == sorted([(1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8), (None, 8)], key=lambda r: f"Row(doc_id={r[0]}, component_id={r[1]})")
    assert simhash.near_duplicates(docs.where(F.lit(False))).count() == 0
