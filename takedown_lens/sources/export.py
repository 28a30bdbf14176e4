"""Export of the filtered findings as one CSV table with a header row.

Each export is a new version of the export folder and replaces the
previous one for readers; nothing already written is deleted.  Cells are written as
cleaned: outer spaces are kept (Spark's CSV writer trims them by default),
quotes are doubled, and texts with line breaks are quoted whole, so the
table reads back to the same rows.  Each task writes its own part file, packed
with gzip, as typed tables shrink to a fraction; no single task gathers the whole
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takedown_lens.operators.filters import FindingsFilter
from takedown_lens.schema import FINDINGS_COLUMNS, FINDINGS_SCHEMA
from takedown_lens.session import default_output_dir
from takedown_lens.sources.versioned import latest_path, write_versioned

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "compression": "gzip",
}


def export_findings(findings: DataFrame, path: str) -> str:
    """Write ``findings`` as CSV with a header row and no index as the new
    current export of ``path``; returns the folder written."""
    return write_versioned(findings.select(*FINDINGS_COLUMNS), path, fmt="csv", options=CSV_OPTIONS)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export of ``path``."""
    current = latest_path(spark, path)
    if current is None:
        return spark.createDataFrame([], FINDINGS_SCHEMA)
    return spark.read.schema(FINDINGS_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true").csv(current)


def export_findings_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Export the filtered findings and return the rows as written."""
    from takedown_lens.sources.ingest import load_findings

    path = output_dir or default_output_dir(spark, source_dir, "export")
    export_findings(load_findings(spark, source_dir, flt), path)
    return read_export(spark, path)


def _export_sql() -> str:
    from takedown_lens.sources.ingest_sql import INGEST_FINDINGS_SQL

    return INGEST_FINDINGS_SQL


# With no filter the export holds every finding (DuckDB SQL).
EXPORT_FINDINGS_SQL = _export_sql()
