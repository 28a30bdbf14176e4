"""Where loading by tab position and by tab name disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import duckdb_sql as q
from takedown_lens.schema import NAMED_TABS, SHEET_LABELS, SHEET_TABLES
from takedown_lens.sources.ingest import annotate_rows, is_named_tab
from takedown_lens.sources.tables import read_sheet_rows, read_workbooks


def loader_differences(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Raw rows and their workbooks per ``source`` table, ``sheet`` that the
    positional load files them under (null if it leaves them out) and whether the
    load by name reads them.  ``misfiled`` marks rows filed under the sheet of
    another kind, as happens when the tabs of a workbook are in another order."""
    own_label = F.create_map(*[F.lit(x) for pair in zip(SHEET_TABLES, SHEET_LABELS) for x in pair])
    judged = annotate_rows(rows, workbooks).select(
        "source", "file_id",
        F.when(F.col("reason").isNull(), F.col("sheet")).alias("sheet"),
        F.coalesce(is_named_tab() & F.col("admitted"), F.lit(False)).alias("by_name"),
    )
    counts = judged.groupBy("source", "sheet", "by_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("workbooks")
    )
    misfiled = F.coalesce(F.col("sheet") != F.element_at(own_label, F.col("source")), F.lit(False))
    return counts.select("source", "sheet", "by_name", misfiled.alias("misfiled"), "rows", "workbooks")


def loader_differences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loader_differences(read_sheet_rows(spark, source_dir), read_workbooks(spark, source_dir))


def _tables_sql() -> str:
    parts = [
        f"SELECT '{table}' AS source, '{label}' AS own, '{tab}' AS named, file_id, tab_pos, tab_name, identification_timestamp FROM {table}"
        for table, label, tab in zip(SHEET_TABLES, SHEET_LABELS, NAMED_TABS)
    ]
    return " UNION ALL ".join(parts)


# What the job returns, as DuckDB SQL over the raw tables.
LOADER_DIFFERENCES_SQL = (
    "SELECT source, sheet, by_name, coalesce(sheet <> own, false) AS misfiled, count(*) AS rows, count(DISTINCT file_id) AS workbooks FROM ("
    f"SELECT source, own, r.file_id, coalesce(admitted AND lower(tab_name) = named, false) AS by_name, "
    f"CASE WHEN admitted AND tabs >= 5 AND {q.parse_time(q.null_placeholder('identification_timestamp'))} IS NOT NULL "
    f"THEN {q.sheet_label('tab_pos')} END AS sheet FROM ({_tables_sql()}) r LEFT JOIN "
    "(SELECT file_id, len(tab_names) AS tabs, file_name ILIKE '%.xlsx' AS admitted FROM workbooks) w ON w.file_id = r.file_id) GROUP BY ALL"
)
