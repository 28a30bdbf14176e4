"""The scheduled run from uploads to report.

One pass over the raw tables stores the findings and the quarantine; the report
and the export are then computed from the stored findings.  All outputs of a run
lie in one new version folder, which is committed when they are complete:

* ``uploads``: findings partitioned by sheet, and the quarantine,
* ``report/<dataset>``: the eleven report datasets,
* ``export``: all findings as CSV with a header row,
* ``manifest``: how many rows each output holds, counted while they were written.

Readers switch from one run to the next at once, and a run that stopped half-way
is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takedown_lens.plans.reports import report_tables
from takedown_lens.session import default_output_dir
from takedown_lens.sources.export import CSV_OPTIONS
from takedown_lens.sources.ingest import KEPT, REJECTED, read_stored_findings, store_uploads
from takedown_lens.sources.versioned import commit, new_version, version_path, write_counted, write_together


def run_uploads(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Run everything over the uploads of ``source_dir`` and commit it as the
    current run of ``output_dir``; returns the run's folder."""
    version = new_version()
    folder = version_path(output_dir, version)
    loaded = store_uploads(spark, source_dir, f"{folder}/uploads")
    findings = read_stored_findings(spark, f"{folder}/uploads")
    rows = {"ingest_findings": loaded[KEPT], "ingest_rejects": loaded[REJECTED]}
    rows["export_findings"] = write_counted(findings, f"{folder}/export", "csv", CSV_OPTIONS)["rows"]
    rows |= write_together(report_tables(findings), f"{folder}/report")
    spark.createDataFrame(list(rows.items()), "output string, rows bigint").write.parquet(f"{folder}/manifest")
    commit(spark, output_dir, version)
    return folder


def upload_to_report_run_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The manifest of a new run: one row per output, also when it is empty."""
    folder = run_uploads(spark, source_dir, output_dir or default_output_dir(spark, source_dir, "runs"))
    return spark.read.parquet(f"{folder}/manifest")
