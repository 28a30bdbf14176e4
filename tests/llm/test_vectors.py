"""Links and components against all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from takedown_lens.llm.vectors import near_vectors
from tests.test_components import union_find


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size, spread in [(1, 0)] * 150 + [(2, 0.02), (3, 0.03)] * 20 + [(90, 0.025), (40, 0.036)]:
        base = rng.standard_normal(24) / np.sqrt(24)
        rows += [base + spread * rng.standard_normal(24) for _ in range(size)]
    units = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = (units @ units.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    assert near.sum() > 5000
    expected = union_find(list(zip(*np.nonzero(near))))
    frame = spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(rows)], "vec_id long, embedding array<double>, UNIT string")
    for row in near_vectors(frame).collect():
        i = row["vec_id"]
        assert (row["n_links"], row["component_id"]) == (near[i].sum(), expected.get(i, i))
        assert row["kept"] == (row["component_id"] == i)


def test_odd_vectors_link_with_nothing(spark):
    good, inf, nan = [1.0, 2.0], float("inf"), float("nan")
    rows = [(1, good), (2, [2.0, 4.0]), (2, [2.0, 4.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, []), (9, [1.0, 2.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(frame).collect()}
    assert found == {1: (1, 1), 2: (1, 1), **{i: (0, i) for i in range(3, 10)}}
    assert near_vectors(frame.where(F.lit(False))).count() == 0


def test_edges_of_a_large_group_join_it(spark, tmp_path):
    """Vectors whose only links lead to a few of 3,000 members."""
    rng = np.random.default_rng(1)
    centre = np.eye(32)[0]

    def around(cosine, count):
        side = rng.standard_normal((count, 32)) * (1 - centre)
        return cosine * centre + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1)[:, None]

    group, far = around(0.985, 3000), around(0.93, 3000)
    nearest = (far @ group.T).max(1)
    edges = far[(nearest >= 0.951) & (nearest < 0.957)][:200]
    assert len(edges) == 200
    pq.write_table(pa.table({"vec_id": range(3200), "embedding": np.vstack([group, edges]).tolist()}), tmp_path / "vectors.parquet")
    rows = near_vectors(spark.read.parquet(str(tmp_path / "vectors.parquet"))).collect()
    assert sum(row["component_id"] == 0 for row in rows) >= 3198
