"""Versioned outputs replace each other for readers and delete nothing."""

from __future__ import annotations

from pathlib import Path

from takedown_lens.sources import ingest
from takedown_lens.sources.versioned import latest_path, write_versioned


def test_newest_version_wins_and_old_ones_stay(spark, scratch_dir):
    path = str(scratch_dir / "table")
    assert latest_path(spark, path) is None
    first = write_versioned(spark.range(3), path)
    second = write_versioned(spark.range(5), path)
    assert latest_path(spark, path) == second
    assert spark.read.parquet(latest_path(spark, path)).count() == 5
    assert Path(first).exists() and spark.read.parquet(first).count() == 3


def test_ingest_job_writes_findings_and_quarantine(spark, data_root, scratch_dir):
    source = str(data_root / "sf0.001")
    out = str(scratch_dir / "out")
    written = ingest.ingest_findings_job(spark, source, out)
    assert written.count() == ingest.ingest_findings(spark, source).count()
    stored = latest_path(spark, f"{out}/uploads")
    rejects, again = ingest.read_stored_rejects(spark, stored), ingest.ingest_rejects_job(spark, source)
    assert rejects.exceptAll(again).isEmpty() and again.exceptAll(rejects).isEmpty() and not rejects.isEmpty()
    sheets = {p.name for p in Path(stored, "outcome=kept").iterdir() if p.is_dir()}
    assert sheets <= {f"sheet={s}" for s in ("Infringing_urls", "Source_urls", "Telegram",
                                             "SocialMediaPlatforms", "MobileApplications")}
