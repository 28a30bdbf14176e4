"""Session settings and lineage cuts shared by the jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, join conversion) and a UTC session zone, so that
# any zoned conversion is stable across hosts.  Identification times are
# kept as timestamp_ntz and never pass through the zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

def build_session(
    app_name: str = "takedown-lens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is required.  In
    local mode, where it is often unset, a fresh folder is made for the
    session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for lineage cuts"
        )
    folder = tempfile.mkdtemp(prefix="takedown-lens-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def default_output_dir(spark: SparkSession, source_dir: str, kind: str) -> str:
    """Default folder for a job's persistent output over ``source_dir``:
    ``spark.takedown_lens.output_dir`` when set, else a folder of the shared
    checkpoint location; one sub-folder per source and kind of output."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    root = spark.conf.get("spark.takedown_lens.output_dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/outputs"
    return f"{root.rstrip('/')}/{kind}/{tag}"
