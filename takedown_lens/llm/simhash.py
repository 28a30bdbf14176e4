"""SimHash near-duplicates by pigeonring filtering.

Two fingerprints that differ in at most k of 64 bits are found by cutting
the bits into 2k + 1 segments on a ring.  Somewhere on the ring a chain of
segments starts whose summed differences stay within the proportional
budget (l segments: l * k / (2k + 1), rounded down) at every length.  The
budget of the first two segments is zero, so their bits are the join key;
the longer chains prune the rest, and the full ring is the Hamming check.

A key shared by very many fingerprints would make pairs by the square of
their number.  Those fingerprints meet at halfway points instead: two of
them are within k bits exactly if changing half of k bits of each can give
the same value, which takes a fixed number of rows per fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.llm.common import read_table, words
from takedown_lens.operators.components import connected_components
from takedown_lens.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
DENSE_KEY = 200


def simhash(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash over word shingles; 0 for a text without words."""
    found = words(text)
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(size))) if len(found) >= size else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(text.as_py(), size) for text in texts), pa.int64())

    return prints(F.col(text).cast("binary"))


def _ring(k: int) -> list[list[int]]:
    """Per start on the ring, the bit masks of its chains of 2, 3, ... segments."""
    count = 2 * k + 1
    cuts = [64 * i // count for i in range(count + 1)]
    segments = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [
        [signed(sum(segments[(start + i) % count] for i in range(length))) for length in range(2, count + 1)]
        for start in range(count)
    ]


def _meeting_points(prints: DataFrame, k: int) -> DataFrame:
    """Links among fingerprints that share a halfway point; exact for any
    number of them.  An odd k leaves one bit out before halving."""
    bits = F.explode(F.sequence(F.lit(0), F.lit(63)))
    flip = lambda bit: F.expr(f"shiftleft(1L, {bit})")
    if k % 2:
        points = prints.select("print", bits.alias("open")).withColumn("point", F.col("print").bitwiseAND(F.bitwise_not(flip("open"))))
    else:
        points = prints.select("print", F.lit(-1).alias("open"), F.col("print").alias("point"))
    for _ in range(k // 2):
        moved = points.withColumn("bit", bits).select("print", "open", F.col("point").bitwiseXOR(flip("bit")).alias("point"))
        points = points.unionAll(moved).distinct()
    nearest = F.min("print").over(Window.partitionBy("open", "point"))
    return points.select("print", nearest.alias("other")).where("print != other").distinct()


def close_links(prints: DataFrame, k: int = MAX_DISTANCE, dense_key: int = DENSE_KEY) -> DataFrame:
    """Links ``(print, other)`` that join exactly the distinct fingerprints
    connected by steps of at most ``k`` differing bits.

    ``dense_key`` only chooses between the two exact ways: keys with more
    fingerprints go by halfway points.
    """
    if k == 0:
        return prints.select("print", F.col("print").alias("other")).limit(0)
    ring = _ring(k)
    starts = F.explode(F.array(*[
        F.struct(
            F.lit(start).alias("start"),
            F.col("print").bitwiseAND(F.lit(masks[0])).alias("key"),
            F.array(*[F.lit(mask) for mask in masks[1:]]).alias("chains"),
        )
        for start, masks in enumerate(ring)
    ]))
    keyed = prints.select("print", starts.alias("s")).select("print", "s.*")
    sizes = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = keyed.join(sizes, ["start", "key"])
    sparse = shared.where(F.col("members") <= dense_key)
    differ = F.col("print").bitwiseXOR(F.col("other"))
    within = F.lit(True)
    for i in range(len(ring[0]) - 1):
        within = within & (F.bit_count(differ.bitwiseAND(F.col("chains")[i])) <= (i + 3) * k // len(ring))
    partner = sparse.select("start", "key", F.col("print").alias("other"))
    pairs = sparse.join(partner, ["start", "key"]).where((F.col("print") > F.col("other")) & within).select("print", "other")
    dense = shared.where(F.col("members") > dense_key).select("print").distinct()
    return pairs.unionAll(_meeting_points(dense, k)).distinct()


def clusters(firsts: DataFrame, k: int = MAX_DISTANCE) -> DataFrame:
    """``(print, first, cluster)`` for distinct fingerprints with any ``first``:
    fingerprints connected by steps of at most ``k`` bits share a cluster."""
    firsts = firsts.checkpoint()
    reached = connected_components(close_links(firsts.select("print"), k), "print", "other")
    return firsts.join(reached.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("cluster")
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = SHINGLE_WORDS, k: int = MAX_DISTANCE
) -> DataFrame:
    """``(key, print, cluster, component_id)`` per row: its SimHash, the
    cluster reached by steps of at most ``k`` bits, and the smallest key in it.

    Texts without words share fingerprint 0 and are linked like any other.
    Repeated keys keep their rows; a cluster with only null keys has a null
    ``component_id``.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key), fingerprint(text, size).alias("print")).checkpoint()
    clustered = clusters(rows.groupBy("print").agg(F.min(key).alias("first")), k)
    smallest = clustered.groupBy("cluster").agg(F.min("first").alias("component_id"))
    return rows.join(clustered.select("print", "cluster").join(smallest, "cluster"), "print").select(
        key, "print", "cluster", "component_id"
    )


def simhash_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
