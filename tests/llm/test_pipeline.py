"""Mixing to targets, and every stage of the pipeline on odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from takedown_lens.llm import mixing


def test_raking_meets_all_margins():
    rng = np.random.default_rng(0)
    codes = np.array([(i, j, k) for i in range(4) for j in range(3) for k in range(5)])
    targets = [mixing.tempered(rng.random(n), 1.0) for n in (4, 3, 5)]
    fitted = mixing.rake(rng.random(len(codes)) + 0.01, codes, targets)
    for column, target in enumerate(targets):
        assert np.allclose(np.bincount(codes[:, column], fitted), target, atol=1e-8)


def test_sample_has_the_target_shares(spark):
    rng = random.Random(1)
    rows = [(i, "word " * rng.randint(5, 30) + f"t{i % 40}", rng.choice(["a", "a", "a", "b"]), rng.choice(["x", "y"])) for i in range(6000)]
    rows += [(7000, None, "a", "x"), (7001, "", None, None), (7002, "some words", None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("TOKENS", F.lit("x"))
    found = mixing.sample(frame, {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.3, "y": 0.7}})
    for name, wanted in (("source", {"a": 0.5, "b": 0.5}), ("lang", {"x": 0.3, "y": 0.7})):
        shares = dict(found.groupBy(f"row.{name}").agg(F.sum("tokens")).collect())
        for value, share in wanted.items():
            assert shares[value] / sum(shares.values()) == pytest.approx(share, abs=0.04)


@pytest.mark.parametrize("in_memory", [100_000, 0])
def test_each_of_many_sources_has_its_own_target(spark, monkeypatch, in_memory):
    monkeypatch.setattr(mixing, "LOCAL_CELLS", in_memory)
    rows = [(f"s{i}", lang, "", 1000 + 7 * i + 300 * (lang == "x")) for i in range(300) for lang in ("x", "y")]
    profiles = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    tokens = {row[:2]: row[3] for row in rows}
    wanted = {f"s{i}": 1.0 + (i % 3) for i in range(300)}
    taken = dict.fromkeys(wanted, 0.0)
    for row in mixing.sampling_rates(profiles, {"source": wanted}).collect():
        taken[row["source"]] += row["rate"] * tokens[row["source"], row["lang"]]
    assert sum(taken.values()) == pytest.approx(sum(tokens.values()) / 4)
    for source, share in wanted.items():
        assert taken[source] / sum(taken.values()) == pytest.approx(share / sum(wanted.values()), rel=1e-5)


def test_stages_on_odd_rows(spark, data_root):
    source = str(data_root / "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("PRINT", F.lit(1)).withColumn("found", F.lit("x"))
    docs = docs.unionByName(docs.limit(5)).checkpoint()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), source).count() == 0
        kept = stage(spark, docs, source).checkpoint()
        assert kept.columns[: len(docs.columns)] == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.where("not decodes_exactly").count() == 0
    assert docs.groupBy("doc_id", "text").count().where("count > 1").count() == 0
