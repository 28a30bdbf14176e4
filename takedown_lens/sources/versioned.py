"""Versioned outputs that replace each other without deleting anything.

Every write lands in a new folder ``<path>/version=<id>``; only after it has
been written is its id appended to the small log ``<path>/_versions``.
Readers take the newest committed version, so a new export or report
replaces the previous one for every reader, a write stopped half-way is
never seen, and no existing file is removed or overwritten.  Old versions
stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


WRITES_AT_ONCE = 4


def read_log(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The rows of a commit log; none before its first commit, which is only
    when its folder does not exist.  Any failure is raised."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def new_version() -> str:
    """A fresh version id that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def version_path(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/version={version}"


def commit(spark: SparkSession, path: str, *versions: str) -> None:
    """Record ``versions`` as committed, all at once (an append of one file to the
    version log)."""
    log = spark.createDataFrame([(version,) for version in versions], "version string").coalesce(1)
    log.write.mode("append").parquet(f"{path.rstrip('/')}/_versions")


def latest_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None before the first."""
    newest = read_log(spark, f"{path.rstrip('/')}/_versions", "version string").agg(F.max("version")).first()[0]
    return version_path(path, newest) if newest else None


def committed_paths(spark: SparkSession, path: str) -> list[str]:
    """Folders of all committed versions, for outputs whose versions add up."""
    log = read_log(spark, f"{path.rstrip('/')}/_versions", "version string").distinct()
    return sorted(version_path(path, row.version) for row in log.collect())


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                  partition_by: tuple[str, ...] = (), **counts: Column) -> dict[str, int]:
    """Write ``df`` to the new folder ``path`` and return aggregates of its rows
    that are taken while they are written (by default the number of ``rows``)."""
    counts = counts or {"rows": F.count(F.lit(1))}
    seen = Observation()
    observed = df.observe(seen, *[value.alias(name) for name, value in counts.items()])
    observed.write.format(fmt).options(**(options or {})).partitionBy(*partition_by).save(path)
    return {name: seen.get.get(name) or 0 for name in counts}


def write_together(tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write several small results to ``<folder>/<name>`` and return their rows.
    Some run at the same time, so that one's last tasks leave no executor idle."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        counts = pool.map(lambda item: write_counted(item[1], f"{folder}/{item[0]}")["rows"], tables.items())
        return dict(zip(tables, counts))


def write_versioned(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``path`` and commit it; returns the
    version's folder."""
    version = new_version()
    target = version_path(path, version)
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    commit(df.sparkSession, path, version)
    return target
