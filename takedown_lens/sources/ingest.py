"""Load raw sheet rows into the cleaned findings table.

Positional mode (the dashboard loader) reads tabs 0-4 of every admitted
workbook with at least five tabs and labels each row by tab position,
nulls placeholder cells, fills defaults, parses the identification time
and drops rows without one.  Every row it leaves out lands in a
quarantine table with its reason, so the two outputs account for every
input row exactly once.

Name mode reads tabs by lower-cased name, normalises property and fixture
values and keeps everything else as written.

Both are single-pass, shuffle-free jobs over the five sheet tables: the
only join is against the workbook lookup (one row per file).  It carries
no broadcast hint: the planner broadcasts it while its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-checks the measured size at run time); beyond that it is a shuffle
join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takedown_lens.functions import null_placeholder, parse_identification_time
from takedown_lens.functions.text import normalise_text
from takedown_lens.schema import (
    CLEAN_NAMES,
    PLACEHOLDER_TEXTS,
    UNKNOWN,
    FINDINGS_COLUMNS,
    FINDINGS_SCHEMA,
    NAMED_TABS,
    NORMALISED_COLUMNS,
    RAW_CELL_COLUMNS,
    SHEET_LABELS,
    SHEET_TABLES,
)
from takedown_lens.sources.ingest_sql import (  # DuckDB statements of the same loads
    DEFAULTS,
    FINDINGS_SQL,
    INGEST_FINDINGS_NORMALISED_SQL,
    INGEST_FINDINGS_SQL,
    INGEST_REJECTS_SQL,
    NORMALISED_SQL,
    TEXT_CELLS,
)
from takedown_lens.session import default_output_dir
from takedown_lens.sources.tables import files_state, read_sheet_rows, read_workbooks
from takedown_lens.sources.versioned import (
    commit,
    latest_path,
    new_version,
    version_path,
    write_counted,
    write_versioned,
)
from takedown_lens.sources.workbooks import with_workbook_flags

__all__ = [
    "FINDINGS_SQL", "INGEST_FINDINGS_NORMALISED_SQL", "INGEST_FINDINGS_SQL", "INGEST_REJECTS_SQL",
    "NORMALISED_SQL", "ingest_findings", "ingest_findings_normalised", "load_findings",
]


def sheet_label(tab_pos: Column) -> Column:
    """Positional sheet label for tab positions 0-4, else null."""
    labels = F.array(*[F.lit(s) for s in SHEET_LABELS])
    return F.when(tab_pos.between(0, len(SHEET_LABELS) - 1), F.element_at(labels, tab_pos + 1))


def clean_cell(name: str) -> Column:
    """A raw cell with placeholders nulled (text cells only)."""
    return null_placeholder(name) if name in TEXT_CELLS else F.col(name)


@lru_cache(maxsize=1)
def identified_at_column() -> Column:
    """The parsed identification time of a raw row (built once and reused;
    a Column is only an unresolved expression)."""
    return parse_identification_time(null_placeholder("identification_timestamp"))


@lru_cache(maxsize=1)
def cleaned_columns() -> dict[str, Column]:
    """The cleaned cell columns of a positional finding by clean name
    (built once and reused)."""
    out = {}
    for raw in RAW_CELL_COLUMNS:
        if raw == "identification_timestamp":
            continue
        value = clean_cell(raw)
        if raw in DEFAULTS:
            value = F.coalesce(value, F.lit(DEFAULTS[raw]))
        out[CLEAN_NAMES[raw]] = value.alias(CLEAN_NAMES[raw])
    return out


def annotate_rows(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Attach the positional-load decision to every raw row.

    Adds ``sheet``, ``identified_at``, ``uploaded_at`` and ``reason``: null
    for a row the positional load keeps, else the first failing check of
    unknown_workbook, not_admitted, positional_tabs, no_time.
    """
    lookup = with_workbook_flags(workbooks).select(
        "file_id", "uploaded_at", "admitted", "positional_ok", F.lit(True).alias("known")
    )
    joined = rows.join(lookup, "file_id", "left")
    identified_at = identified_at_column()
    reason = (
        F.when(F.col("known").isNull(), "unknown_workbook")
        .when(~F.col("admitted"), "not_admitted")
        .when(~F.col("positional_ok") | sheet_label(F.col("tab_pos")).isNull(), "positional_tabs")
        .when(F.col("identified_at").isNull(), "no_time")
    )
    return (
        joined.withColumn("sheet", sheet_label(F.col("tab_pos")))
        .withColumn("identified_at", identified_at)
        .withColumn("reason", reason)
    )


def findings_from_rows(rows: DataFrame, workbooks: DataFrame, keep_upload_time: bool = False) -> DataFrame:
    """Positional findings from wide raw rows (see ``read_sheet_rows``).

    Only workbooks that pass the positional checks are looked up, so the
    lookup side is already filtered; rows of other workbooks fall out in
    the inner join.
    """
    lookup = (
        with_workbook_flags(workbooks)
        .where(F.col("positional_ok"))
        .select("file_id", "uploaded_at")
    )
    kept = F.col("tab_pos").between(0, len(SHEET_LABELS) - 1) & identified_at_column().isNotNull()
    joined = rows.where(kept).join(lookup, "file_id", "inner")
    by_name = dict(cleaned_columns())
    by_name.update({
        "file_id": F.col("file_id"),
        "sheet": sheet_label(F.col("tab_pos")).alias("sheet"),
        "row_no": F.col("row_no"),
        "identified_at": identified_at_column().alias("identified_at"),
    })
    extra = [F.col("uploaded_at")] if keep_upload_time else []
    return joined.select(*[by_name[c] for c in FINDINGS_COLUMNS], *extra)


def ingest_findings(spark: SparkSession, source_dir: str, sheet: str | None = None,
                    keep_upload_time: bool = False, raw_filter: Column | None = None) -> DataFrame:
    """The cleaned findings table built from the raw tables in ``source_dir``.

    ``sheet`` restricts the load to one positional sheet; the matching tab
    position is pushed into every Parquet scan, as is ``raw_filter``.
    """
    tab_pos = SHEET_LABELS.index(sheet) if sheet is not None else None
    rows = read_sheet_rows(spark, source_dir, tab_pos=tab_pos, raw_filter=raw_filter)
    return findings_from_rows(rows, read_workbooks(spark, source_dir), keep_upload_time)


def _raw_value_filter(raw: str, values: tuple[str, ...]) -> Column:
    """Raw rows whose cleaned ``raw`` cell can equal one of ``values``.

    Cleaning only turns null and placeholder cells into ``Unknown``, so a
    cleaned value ``v`` comes from the raw text ``v`` itself, or, for
    ``Unknown``, also from a null or placeholder cell.  A placeholder text
    never survives cleaning.
    """
    col = F.col(raw)
    texts = [v for v in values if v not in PLACEHOLDER_TEXTS]
    pred = col.isin(*texts) if texts else F.lit(False)
    if UNKNOWN in values:
        pred = pred | col.isNull() | col.isin(*PLACEHOLDER_TEXTS)
    return pred


def raw_prefilter(flt) -> Column | None:
    """A predicate on raw cells implied by the filter's property and
    fixture conditions, so they reach the Parquet scans (the exact filter is
    still applied to the cleaned rows)."""
    parts = []
    if flt.property is not None:
        parts.append(_raw_value_filter("propertyname", (flt.property,)))
    if flt.fixtures:
        parts.append(_raw_value_filter("fixtures", tuple(flt.fixtures)))
    if not parts:
        return None
    pred = parts[0]
    for p in parts[1:]:
        pred = pred & p
    return pred


def load_findings(spark: SparkSession, source_dir: str, flt=None, keep_upload_time: bool = False) -> DataFrame:
    """Findings of ``source_dir`` narrowed by an optional ``FindingsFilter``.

    The sheet, property and fixture conditions are also pushed into the raw
    scans; the filter itself then runs on the cleaned rows.
    """
    if flt is None:
        return ingest_findings(spark, source_dir, keep_upload_time=keep_upload_time)
    findings = ingest_findings(spark, source_dir, sheet=flt.view or flt.sheet, keep_upload_time=keep_upload_time,
                               raw_filter=raw_prefilter(flt))
    return flt.apply(findings)


def ingest_rejects_from_rows(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Every raw row the positional load leaves out, with its reason."""
    return (
        annotate_rows(rows, workbooks)
        .where(F.col("reason").isNotNull())
        .select("source", "file_id", "row_no", "reason",
                F.col("identification_timestamp").alias("raw_time"))
    )


def is_named_tab() -> Column:
    """Whether a raw row lies in the tab that the name-mode load reads for its table."""
    tab_of_table = F.create_map(*[x for pair in zip(SHEET_TABLES, NAMED_TABS) for x in (F.lit(pair[0]), F.lit(pair[1]))])
    return F.lower(F.col("tab_name")) == F.element_at(tab_of_table, F.col("source"))


def normalised_from_rows(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Name-mode rows: tabs matched by exact lower-cased name per table,
    placeholders nulled, property and fixture lower-cased and stripped,
    nothing else changed."""
    admitted = with_workbook_flags(workbooks).where(F.col("admitted")).select("file_id")
    picked = rows.where(is_named_tab()).join(admitted, "file_id", "left_semi")
    cells = []
    for raw in RAW_CELL_COLUMNS:
        value = clean_cell(raw)
        if raw in ("propertyname", "fixtures"):
            value = normalise_text(value)
        cells.append(value.alias(raw))
    return picked.select("file_id", F.lower(F.col("tab_name")).alias("sheet"), "row_no", *cells).select(
        *NORMALISED_COLUMNS
    )


def ingest_findings_normalised(spark: SparkSession, source_dir: str, kind: str | None = None) -> DataFrame:
    """Name-mode table of ``source_dir``; ``kind`` (a name-mode tab name such
    as ``telegram``) reads only that sheet table."""
    tables = SHEET_TABLES if kind is None else (SHEET_TABLES[NAMED_TABS.index(kind)],)
    rows = read_sheet_rows(spark, source_dir, tables=tables)
    return normalised_from_rows(rows, read_workbooks(spark, source_dir))


def write_findings(findings: DataFrame, path: str) -> None:
    """Write a findings table partitioned by sheet to a new folder ``path``
    (an existing folder is an error, never replaced)."""
    findings.write.partitionBy("sheet").parquet(path)


def read_findings(spark: SparkSession, path: str) -> DataFrame:
    """Read a findings table written by ``write_findings``."""
    return spark.read.schema(FINDINGS_SCHEMA).parquet(path).select(*FINDINGS_COLUMNS)


# Every raw row as one load stores it: the cells of a finding, or where a
# rejected row came from, why it was left out and its time as typed.
STORED_SCHEMA = T.StructType([
    *FINDINGS_SCHEMA.fields,
    T.StructField("source", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_time", T.StringType()),
    T.StructField("outcome", T.StringType()),
])
KEPT, REJECTED = "kept", "rejected"


def store_uploads(spark: SparkSession, source_dir: str, path: str) -> dict[str, int]:
    """Load all uploads in one pass and write them to the new folder ``path``:
    findings partitioned by sheet, and the quarantine of all other rows, each
    under its ``outcome``.  Returns the rows written by outcome."""
    judged = annotate_rows(read_sheet_rows(spark, source_dir), read_workbooks(spark, source_dir))
    kept = F.col("reason").isNull()
    cells = cleaned_columns() | {"sheet": F.col("sheet"), "identified_at": F.col("identified_at")}
    rows = judged.select(
        "file_id", "row_no",
        *[F.when(kept, value).alias(name) for name, value in cells.items()],
        F.when(~kept, F.col("source")).alias("source"), "reason",
        F.when(~kept, F.col("identification_timestamp")).alias("raw_time"),
        F.when(kept, KEPT).otherwise(REJECTED).alias("outcome"),
    )
    counts = {name: F.count_if(F.col("outcome") == name) for name in (KEPT, REJECTED)}
    return write_counted(rows, path, partition_by=("outcome", "sheet"), **counts)


def read_stored_findings(spark: SparkSession, path: str) -> DataFrame:
    """The findings of a folder written by ``store_uploads``; a filter on the
    sheet reads only its partition."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.where(F.col("outcome") == KEPT).select(*FINDINGS_COLUMNS)


def read_stored_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine of a folder written by ``store_uploads``."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.where(F.col("outcome") == REJECTED).select("source", "file_id", "row_no", "reason", "raw_time")


def _store_dir(spark: SparkSession, source_dir: str, output_dir: str | None) -> str:
    """By default a folder of its own for the present state of the source files,
    so that findings of replaced files are never taken for theirs."""
    base = output_dir or f"{default_output_dir(spark, source_dir, 'ingest')}/{files_state(spark, source_dir)}"
    return f"{base.rstrip('/')}/uploads"


def stored_findings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The findings that the last ``ingest_findings_job`` stored; they are stored
    first if there are none."""
    path = latest_path(spark, _store_dir(spark, source_dir, output_dir))
    return read_stored_findings(spark, path) if path else ingest_findings_job(spark, source_dir, output_dir)


def ingest_findings_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Positional ingest.  One pass stores the findings, partitioned by sheet, and
    the quarantine of all other rows as the new current version in ``output_dir``
    (by default the session's output folder) and returns the stored findings."""
    base = _store_dir(spark, source_dir, output_dir)
    version = new_version()
    store_uploads(spark, source_dir, version_path(base, version))
    commit(spark, base, version)
    return read_stored_findings(spark, version_path(base, version))


def ingest_rejects_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine of the positional load, written to ``output_dir`` like the findings."""
    rejects = ingest_rejects_from_rows(read_sheet_rows(spark, source_dir), read_workbooks(spark, source_dir))
    base = (output_dir or default_output_dir(spark, source_dir, "ingest")).rstrip("/")
    return spark.read.parquet(write_versioned(rejects, f"{base}/rejects"))


def ingest_findings_normalised_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Name-mode ingest, written to ``output_dir`` partitioned by sheet."""
    table = ingest_findings_normalised(spark, source_dir)
    base = (output_dir or default_output_dir(spark, source_dir, "ingest")).rstrip("/")
    written = write_versioned(table, f"{base}/findings_normalised", partition_by=["sheet"])
    return spark.read.parquet(written).select(*NORMALISED_COLUMNS)
