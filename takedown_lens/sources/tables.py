"""Read the uploaded-file table and the five raw sheet tables.

Every table is read with its declared schema, so a missing or retyped
column fails at read time instead of deep inside a job, and no job pays
for schema inference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.schema import RAW_CELL_COLUMNS, RAW_CELL_TYPES, RAW_SCHEMAS, SHEET_TABLES, WORKBOOKS_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def files_state(spark: SparkSession, source_dir: str) -> str:
    """A short text that changes when any file of the raw tables is added,
    removed or replaced.  Only the file listing is read, never the contents."""
    paths = [table_path(source_dir, name) for name in ("workbooks", *SHEET_TABLES)]
    listed = spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "modificationTime", "length").alias("file"))
    files, state = listed.agg(F.count("file"), F.bit_xor("file")).first()
    return f"{files}-{(state or 0) % 2**64:016x}"


def read_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per uploaded file."""
    return spark.read.schema(WORKBOOKS_SCHEMA).parquet(table_path(source_dir, "workbooks"))


def read_sheet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw sheet table: one row per extracted sheet row, cells as typed."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_sheet_rows(
    spark: SparkSession,
    source_dir: str,
    tables: tuple[str, ...] = SHEET_TABLES,
    tab_pos: int | None = None,
    raw_filter: F.Column | None = None,
) -> DataFrame:
    """All rows of the given sheet tables in one wide frame (union all by
    name; a cell column a table lacks is null).

    ``tab_pos`` narrows every scan to one tab position and ``raw_filter``
    (a predicate on the common raw columns) narrows it further; both are
    pushed into each Parquet scan.
    """
    preds = []
    if tab_pos is not None:
        preds.append(F.col("tab_pos") == tab_pos)
    if raw_filter is not None:
        preds.append(raw_filter)
    parts = {}
    for name in tables:
        raw = read_sheet_table(spark, source_dir, name)
        parts[name] = raw.where(reduce(lambda a, b: a & b, preds)) if preds else raw
    return union_sheet_rows(parts)


def union_sheet_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of sheet tables, given by name, in one wide frame."""
    parts = [raw.withColumn("source", F.lit(name)) for name, raw in tables.items()]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    present = set(union.columns)
    cells = [
        F.col(c) if c in present else F.lit(None).cast(RAW_CELL_TYPES[c]).alias(c)
        for c in RAW_CELL_COLUMNS
    ]
    return union.select("source", "file_id", "tab_pos", "tab_name", "row_no", *cells)
