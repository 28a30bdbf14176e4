"""Reading corpus tables and the word rules that several operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.session import checkpoint_dir
from takedown_lens.sources.tables import table_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back.  The
    planner then knows their size, and broadcasts them only if they are small."""
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def hash_part(key: str, parts: int) -> Column:
    """A stable part number of a row: crc32 of its key as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string")) % parts


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: A-Z lower-cased, split at ASCII white space.

    On bytes, ``lower`` changes A-Z only and ``split`` cuts at exactly space
    and the codes 9 to 13.
    """
    return (text or b"").lower().split()


def sampled_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those whose key hashes lowest: the same rows on
    every run, whatever the partitioning."""
    return rows.orderBy(F.xxhash64(F.col(key), F.lit(7)), key).limit(most)
