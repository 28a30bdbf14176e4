"""Uploaded-file admission and per-workbook checks.

The loaders read a file only when its last extension is ``xlsx`` in any
case; positional mode also needs at least five tabs.  These jobs list what
each loader admits, validate every upload, find re-uploads and summarise
what each workbook contributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import null_placeholder, parse_identification_time
from takedown_lens.schema import NAMED_TABS, SHEET_LABELS, SHEET_TABLES
from takedown_lens.sources.ingest_sql import FINDINGS_SQL
from takedown_lens.sources.tables import read_sheet_rows, read_sheet_table, read_workbooks

DUPLICATE_UPLOADS_SQL = """
SELECT file_name, byte_size, count(*) AS copies,
       arg_min(file_id, (uploaded_at, file_id)) AS first_file_id,
       list_sort(list(file_id)) AS file_ids
FROM workbooks
GROUP BY file_name, byte_size, tab_names
HAVING count(*) > 1
"""


def is_admitted(file_name: Column | str = "file_name") -> Column:
    """True when the last dot-separated extension is ``xlsx`` in any case."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.coalesce(
        name.contains(".") & (F.lower(F.substring_index(name, ".", -1)) == "xlsx"),
        F.lit(False),
    )


def with_workbook_flags(workbooks: DataFrame) -> DataFrame:
    """Add ``admitted``, ``readable``, ``tab_count``, ``positional_ok``,
    ``missing_named`` and ``named_found`` to the workbooks table."""
    tabs = F.col("tab_names")
    readable = tabs.isNotNull()
    tab_count = F.when(readable, F.size(tabs)).cast("int")
    wanted = F.array(*[F.lit(t) for t in NAMED_TABS])
    missing = F.filter(
        wanted,
        lambda t: ~F.coalesce(F.exists(tabs, lambda x: F.lower(x) == t), F.lit(False)),
    )
    admitted = is_admitted("file_name")
    positional_ok = admitted & readable & F.coalesce(tab_count >= 5, F.lit(False))
    return workbooks.select(
        "*",
        admitted.alias("admitted"),
        readable.alias("readable"),
        tab_count.alias("tab_count"),
        positional_ok.alias("positional_ok"),
        missing.alias("missing_named"),
        (F.lit(len(NAMED_TABS)) - F.size(missing)).cast("int").alias("named_found"),
    )


def scan_workbook_files(workbooks: DataFrame) -> DataFrame:
    """The uploaded files the loaders admit, with readability and tab count."""
    return (
        with_workbook_flags(workbooks)
        .where(F.col("admitted"))
        .select("file_id", "file_name", "uploaded_at", "readable", "tab_count")
    )


def rows_per_file(sheet_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw rows per file_id in each sheet table, one column per table.

    Each table is pre-aggregated on its own (partial counts before the
    shuffle), then the per-file counts are combined by a union and one
    more aggregation instead of four joins.
    """
    parts = []
    for name, df in sheet_tables.items():
        counts = [
            (F.col("n") if other == name else F.lit(0).cast("bigint")).alias(other)
            for other in SHEET_TABLES
        ]
        parts.append(df.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).select("file_id", *counts))
    merged = reduce(DataFrame.unionByName, parts)
    return merged.groupBy("file_id").agg(*[F.sum(t).alias(t) for t in SHEET_TABLES])


def workbook_validation(workbooks: DataFrame, sheet_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per upload: admission, readability, tab checks for both
    loaders and the number of raw rows it holds."""
    counts = rows_per_file({k: v.select("file_id") for k, v in sheet_tables.items()})
    counts = counts.select("file_id", sum((F.col(t) for t in SHEET_TABLES), F.lit(0)).alias("rows"))
    flags = with_workbook_flags(workbooks)
    return (
        flags.join(counts, "file_id", "left")
        .select(
            "file_id", "file_name", "admitted", "readable", "tab_count", "positional_ok",
            "named_found", "missing_named",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def duplicate_uploads(workbooks: DataFrame) -> DataFrame:
    """Groups of uploads with the same name, size and tab list (re-uploads)."""
    return (
        workbooks.groupBy("file_name", "byte_size", "tab_names")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("first_file_id"),
            F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        )
        .where(F.col("copies") > 1)
        .select("file_name", "byte_size", "copies", "first_file_id", "file_ids")
    )


def first_uploads(workbooks: DataFrame) -> DataFrame:
    """``file_id`` of the first upload of every workbook: per group of equal
    name, size and tab list, the earliest upload (ties: smaller id)."""
    return workbooks.groupBy("file_name", "byte_size", "tab_names").agg(
        F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id")
    ).select("file_id")


def without_reuploads(findings: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Findings of first uploads only, so a re-uploaded workbook's rows are
    not counted twice."""
    return findings.join(first_uploads(workbooks), "file_id", "left_semi")


def workbook_contents(workbooks: DataFrame, rows: DataFrame) -> DataFrame:
    """Per admitted workbook: raw rows per sheet table, findings loaded and
    the span of their identification times.

    ``rows`` are the raw rows of all sheet tables.  One pass counts those that
    could load; whether they do depends on their workbook's tabs only.
    """
    time = parse_identification_time(null_placeholder("identification_timestamp"))
    timed = F.when(F.col("tab_pos").between(0, len(SHEET_LABELS) - 1), time)
    counts = rows.select("file_id", "source", timed.alias("time")).groupBy("file_id").agg(
        *[F.count_if(F.col("source") == table).alias(table) for table in SHEET_TABLES],
        F.count("time").alias("findings"), F.min("time").alias("earliest"), F.max("time").alias("latest"),
    )
    files = with_workbook_flags(workbooks).where("admitted").select("file_id", "file_name", "uploaded_at", "positional_ok")
    number = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    loaded = lambda name: F.when(F.col("positional_ok"), F.col(name))
    return files.join(counts, "file_id", "left").select(
        "file_id", "file_name", "uploaded_at",
        number("infringing_urls").alias("infringing"),
        number("source_urls").alias("source"),
        number("telegram_findings").alias("telegram"),
        number("social_findings").alias("social"),
        number("app_findings").alias("apps"),
        number(loaded("findings")).alias("findings"),
        loaded("earliest").alias("earliest"), loaded("latest").alias("latest"),
    )


def _sheet_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_sheet_table(spark, source_dir, name) for name in SHEET_TABLES}


def scan_workbook_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_workbook_files(read_workbooks(spark, source_dir))


def workbook_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return workbook_validation(read_workbooks(spark, source_dir), _sheet_tables(spark, source_dir))


def duplicate_uploads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_uploads(read_workbooks(spark, source_dir))


def workbook_contents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return workbook_contents(read_workbooks(spark, source_dir), read_sheet_rows(spark, source_dir))


def _flags_sql() -> str:
    wanted = ", ".join(f"'{t}'" for t in NAMED_TABS)
    return (
        "SELECT *, "
        "coalesce(contains(file_name, '.') AND lower(split_part(file_name, '.', -1)) = 'xlsx', false) AS admitted, "
        "tab_names IS NOT NULL AS readable, CAST(len(tab_names) AS INTEGER) AS tab_count, "
        f"list_filter([{wanted}], lambda t: NOT coalesce(list_contains(list_transform(tab_names, lambda x: lower(x)), t), false)) "
        "AS missing_named FROM workbooks"
    )


def _rows_per_file_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT file_id, '{t}' AS src FROM {t}" for t in SHEET_TABLES
    )
    cols = ", ".join(f"count(*) FILTER (WHERE src = '{t}') AS {t}" for t in SHEET_TABLES)
    return f"SELECT file_id, count(*) AS rows, {cols} FROM ({parts}) GROUP BY file_id"


SCAN_WORKBOOK_FILES_SQL = (
    f"SELECT file_id, file_name, uploaded_at, readable, tab_count FROM ({_flags_sql()}) WHERE admitted"
)

WORKBOOK_VALIDATION_SQL = (
    "SELECT w.file_id, w.file_name, w.admitted, w.readable, w.tab_count, "
    "w.admitted AND w.readable AND coalesce(w.tab_count >= 5, false) AS positional_ok, "
    "CAST(5 - len(w.missing_named) AS INTEGER) AS named_found, w.missing_named, "
    "coalesce(c.rows, 0) AS rows "
    f"FROM ({_flags_sql()}) w LEFT JOIN ({_rows_per_file_sql()}) c ON w.file_id = c.file_id"
)


def _workbook_contents_sql() -> str:
    return (
        "SELECT w.file_id, w.file_name, w.uploaded_at, "
        "coalesce(c.infringing_urls, 0) AS infringing, coalesce(c.source_urls, 0) AS source, "
        "coalesce(c.telegram_findings, 0) AS telegram, coalesce(c.social_findings, 0) AS social, "
        "coalesce(c.app_findings, 0) AS apps, coalesce(f.findings, 0) AS findings, f.earliest, f.latest "
        f"FROM ({_flags_sql()}) w LEFT JOIN ({_rows_per_file_sql()}) c ON w.file_id = c.file_id "
        "LEFT JOIN (SELECT file_id, count(*) AS findings, min(identified_at) AS earliest, "
        f"max(identified_at) AS latest FROM ({FINDINGS_SQL}) GROUP BY file_id) f ON w.file_id = f.file_id "
        "WHERE w.admitted"
    )


WORKBOOK_CONTENTS_SQL = _workbook_contents_sql()
