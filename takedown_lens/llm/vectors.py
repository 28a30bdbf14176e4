"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key of concatenated random hashes (the signs
of random projections), sorts by it, and compares each vector with a bounded
window of those before it.  Close vectors agree on most signs, so over
several passes they meet in some window.  The verified pairs of all passes
are united into components.  Passes with new hashes go on until they join
almost no more components, however many vectors or large groups there are.

Links are then counted exactly within each component.  Vectors within half
the allowed angle of the component's centre are all linked to each other, so
a dense group is counted without comparing its pairs; only members further
out are compared one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.llm.common import read_table
from takedown_lens.operators.components import connected_components
from takedown_lens.session import checkpoint_dir

LEAST_COSINE = 0.95
PASSES = 12
# Rounds of passes end with one that joins less than one vector in this many.
JOINED_SHARE = 20_000
WINDOW = 32
HASHES, HASH_BITS = 8, 8


def unit(vector: str) -> Column:
    """The vector scaled to length 1 in double precision; null for a vector
    that is null, empty or zero or holds a null or non-finite component."""

    @F.arrow_udf("array<double>")
    def scaled(vectors: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
        largest = np.zeros(len(sizes))
        np.maximum.at(largest, row, np.abs(values))
        sound = np.isfinite(largest) & (largest > 0)
        values = values / np.where(sound, largest, 1)[row]
        length = np.sqrt(np.bincount(row, np.where(sound[row], values, 0) ** 2, len(sizes)))
        values /= np.where(sound, length, 1)[row]
        starts = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.ListArray.from_arrays(starts, pa.array(values), mask=pa.array(~sound))

    return scaled(vector)


def dot(one: str, other: str) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _with_keys(batches, turn: int):
    """One row per vector and pass with the key to sort by; every ``turn`` has
    hashes of its own."""
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        ids, vectors = batch.column(0), batch.column(1)
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes).tolist():
            if size not in planes:
                planes[size] = np.random.default_rng([size, turn]).standard_normal((size, PASSES * HASHES * HASH_BITS))
            rows = pa.array(np.flatnonzero(sizes == size))
            own, table = ids.take(rows), vectors.take(rows)
            signs = np.array(table.flatten().to_numpy()).reshape(-1, size) @ planes[size] > 0
            keys = np.packbits(signs, axis=1).reshape(len(rows), PASSES, HASHES)
            for i in range(PASSES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size * PASSES + i] * len(rows), pa.int64()), pa.array([k.tobytes() for k in keys[:, i]], pa.binary()), own, table],
                    ["pass", "key", "id", "unit"],
                )


def _window_links(least: float):
    def links(batches):
        before_ids, before = np.zeros(0, np.int64), np.zeros((0, 0))
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1)])
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes)) + 1):
                if not len(rows):
                    continue
                part = batch.slice(int(rows[0]), len(rows))
                ids, units = part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(len(rows), -1)
                if before.shape[1] == units.shape[1]:
                    ids, units = np.append(before_ids, ids), np.vstack([before, units])
                group = np.arange(len(ids))
                pairs = [
                    np.flatnonzero(np.einsum("ij,ij->i", units[step:], units[:-step]) >= least)[:, None] + [step, 0]
                    for step in range(1, min(WINDOW, len(ids) - 1) + 1)
                ]
                high, low = np.concatenate([np.zeros((0, 2), np.int64), *pairs]).T
                # Each linked row points at the first row it can reach, which
                # keeps the component with one link per row.
                while len(high) and (group[high] != group[low]).any():
                    smaller = np.minimum(group[high], group[low])
                    np.minimum.at(group, group[high], smaller)
                    np.minimum.at(group, group[low], smaller)
                    group = group[group]
                linked = np.flatnonzero(group != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[group[linked]])], ["id", "other"])
                before_ids, before = ids[-WINDOW:], units[-WINDOW:]

    return links


def pass_links(units: DataFrame, least: float, turn: int) -> DataFrame:
    """Links ``(id, other)`` that join what one round of passes found together."""
    keyed = units.mapInArrow(lambda batches: _with_keys(batches, turn), "pass long, key binary, id long, unit array<double>")
    ordered = keyed.repartitionByRange("pass", "key", "id").sortWithinPartitions("pass", "key", "id")
    return ordered.select("id", "unit").mapInArrow(_window_links(least), "id long, other long")


def near_components(units: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(node, component)`` of the vectors that some pass linked."""
    enough = units.count() / JOINED_SHARE
    found = connected_components(pass_links(units, least, 0), "id", "other").checkpoint()
    joined, turn = enough + 1, 0
    while joined > enough:
        turn += 1
        # What a further round links, as links between the components so far.
        links = pass_links(units, least, turn)
        for end in ("id", "other"):
            known = found.select(F.col("node").alias(end), "component")
            links = links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        links = links.where("id != other").distinct().checkpoint()
        joined = links.count()
        if joined:
            merged = connected_components(links, "id", "other").select(F.col("node").alias("component"), F.col("component").alias("whole"))
            single = merged.join(found, "component", "left_anti").select(F.col("component").alias("node"), F.col("whole").alias("component"))
            found = found.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
            found = found.unionAll(single).checkpoint()
    return found


def link_counts(members: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(id, n_links)``: per member of a component, how many other members
    have a cosine of at least ``least`` with it."""
    centres = members.groupBy("component").agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("centre"))
    centres = centres.select("component", unit("centre").alias("centre"))
    half_angle = math.cos(math.acos(least) / 2) + 1e-9
    placed = members.join(centres, "component").select(
        "id", "component", "unit", F.coalesce(dot("unit", "centre") >= half_angle, F.lit(False)).alias("inner")
    )
    inner = placed.where("inner").groupBy("component").agg((F.count(F.lit(1)) - 1).alias("n_links"))
    outer = placed.where("not inner").select("component", F.col("id").alias("outer"), F.col("unit").alias("outer_unit"))
    pairs = placed.join(outer, "component").where((F.col("id") != F.col("outer")) & (dot("unit", "outer_unit") >= least))
    counted = (
        placed.where("inner").join(inner, "component").select("id", "n_links")
        .unionAll(pairs.groupBy("outer").count())
        .unionAll(pairs.where("inner").groupBy("id").count())
    )
    return counted.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = LEAST_COSINE) -> DataFrame:
    """``(key, n_links, component_id, kept)`` per vector.

    Of rows that share a key the one with the smallest vector stands.  A
    vector without a direction (see ``unit``) links with nothing.
    """
    checkpoint_dir(rows.sparkSession)
    single = rows.groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("vector"))
    units = single.select("id", unit("vector").alias("unit")).checkpoint()
    usable = units.where("unit is not null and id is not null")
    found = near_components(usable, least).withColumnRenamed("node", "id").checkpoint()
    counts = link_counts(usable.join(found, "id"), least)
    component = F.coalesce("component", "id")
    return units.select("id").join(found, "id", "left").join(counts, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return near_vectors(read_table(spark, source_dir, "embeddings"))
