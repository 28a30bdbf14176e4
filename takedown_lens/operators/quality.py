"""Cell-level reads of the raw sheet tables and the data-quality report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import (
    coerce_number,
    null_placeholder,
    parse_identification_time,
    strip_text,
    trailing_number,
    truncate_number,
)
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.operators.trends import matchday_label
from takedown_lens.schema import RAW_SCHEMAS, SHEET_TABLES
from takedown_lens.sources.tables import read_sheet_rows, read_sheet_table

KEY_COLUMNS = ("file_id", "tab_pos", "tab_name", "row_no")


def parse_identification_times(rows: DataFrame) -> DataFrame:
    """Every raw row's typed identification time read as ``timestamp_ntz``."""
    return rows.select(
        "source", "file_id", "row_no",
        F.col("identification_timestamp").alias("raw"),
        parse_identification_time(null_placeholder("identification_timestamp")).alias("identified_at"),
    )


def coerce_audience_numbers(telegram_raw: DataFrame) -> DataFrame:
    """Typed Telegram views and subscribers as numbers and whole parts."""
    return telegram_raw.select(
        "file_id", "row_no",
        F.col("views").alias("views_raw"),
        coerce_number("views").alias("views"),
        truncate_number("views").alias("views_whole"),
        F.col("channelsubscribers").alias("subscribers_raw"),
        coerce_number("channelsubscribers").alias("subscribers"),
        truncate_number("channelsubscribers").alias("subscribers_whole"),
    )


def matchday_labels(rows: DataFrame) -> DataFrame:
    """Each distinct matchday text with its normalised label and round
    number.  Texts are de-duplicated before the label is computed."""
    texts = rows.select(null_placeholder("matchday").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", matchday_label("raw").alias("label")).withColumn("number", trailing_number("label"))


def _issues(name: str, column: str, is_text: bool) -> dict[str, F.Column]:
    raw = F.col(column)
    missing = null_placeholder(column).isNull() if is_text else raw.isNull()
    present = ~missing
    issues = {"missing": missing}
    if is_text:
        issues["padded"] = present & (strip_text(raw) != raw)
    if column == "identification_timestamp":
        issues["unparsed_time"] = present & parse_identification_time(raw).isNull()
    if column in ("views", "channelsubscribers"):
        issues["not_numeric"] = present & coerce_number(raw).isNull()
    if column == "matchday":
        issues["no_matchday_number"] = present & trailing_number(strip_text(raw)).isNull()
    return issues


def quality_counts(name: str, raw: DataFrame) -> DataFrame:
    """Issue counts of one raw sheet table: one scan, one global aggregate,
    then the single result row is unpivoted to (column, issue, rows)."""
    schema = RAW_SCHEMAS[name]
    sums, labels = [], []
    for field in schema.fields:
        if field.name in KEY_COLUMNS:
            continue
        is_text = field.dataType.typeName() == "string"
        for issue, flag in _issues(name, field.name, is_text).items():
            alias = f"{field.name}__{issue}"
            sums.append(F.count_if(flag).alias(alias))
            labels.append((field.name, issue, alias))
    totals = raw.agg(F.count(F.lit(1)).alias("__rows"), *sums)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("issue"), F.col(a).alias("rows"))
        for c, i, a in labels
    ]))
    return (
        totals.select(F.col("__rows"), stacked.alias("x"))
        .select(
            F.lit(name).alias("source"), "x.column", "x.issue", "x.rows",
            (F.col("x.rows") / F.col("__rows")).alias("share"),
        )
        .where(F.col("rows") > 0)
    )


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, padded, unparseable and non-numeric cells per sheet table and
    column, with their share of the table's rows."""
    return reduce(DataFrame.unionByName, [quality_counts(n, df) for n, df in tables.items()])


def parse_identification_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_identification_times(read_sheet_rows(spark, source_dir))


def coerce_audience_numbers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return coerce_audience_numbers(read_sheet_table(spark, source_dir, "telegram_findings"))


def matchday_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return matchday_labels(read_sheet_rows(spark, source_dir))


def data_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_quality_report({n: read_sheet_table(spark, source_dir, n) for n in SHEET_TABLES})


# ---------------------------------------------------------------------------
# What the jobs above return, stated as DuckDB SQL over the raw tables.

def _raw_union_sql(columns: str) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS source, {columns} FROM {t}" for t in SHEET_TABLES)


PARSE_IDENTIFICATION_TIMES_SQL = (
    "SELECT source, file_id, row_no, identification_timestamp AS raw, "
    f"{q.parse_time(q.null_placeholder('identification_timestamp'))} AS identified_at "
    f"FROM ({_raw_union_sql('file_id, row_no, identification_timestamp')})"
)

COERCE_AUDIENCE_NUMBERS_SQL = (
    f"SELECT file_id, row_no, views AS views_raw, {q.coerce_number('views')} AS views, "
    f"{q.truncate_number('views')} AS views_whole, channelsubscribers AS subscribers_raw, "
    f"{q.coerce_number('channelsubscribers')} AS subscribers, "
    f"{q.truncate_number('channelsubscribers')} AS subscribers_whole FROM telegram_findings"
)

MATCHDAY_LABELS_SQL = (
    f"SELECT raw, label, {q.trailing_number('label')} AS number FROM "
    f"(SELECT raw, {q.title_case(q.strip_text('raw'))} AS label FROM "
    f"(SELECT DISTINCT {q.null_placeholder('matchday')} AS raw FROM ({_raw_union_sql('matchday')})) "
    "WHERE raw IS NOT NULL)"
)


def _quality_sql() -> str:
    parts = []
    for name in SHEET_TABLES:
        for field in RAW_SCHEMAS[name].fields:
            c = field.name
            if c in KEY_COLUMNS:
                continue
            text = field.dataType.typeName() == "string"
            missing = f"{q.null_placeholder(c)} IS NULL" if text else f"{c} IS NULL"
            present = f"NOT ({missing})"
            issues = {"missing": missing}
            if text:
                issues["padded"] = f"{present} AND {q.strip_text(c)} <> {c}"
            if c == "identification_timestamp":
                issues["unparsed_time"] = f"{present} AND {q.parse_time(c)} IS NULL"
            if c in ("views", "channelsubscribers"):
                issues["not_numeric"] = f"{present} AND {q.coerce_number(c)} IS NULL"
            if c == "matchday":
                issues["no_matchday_number"] = f"{present} AND {q.trailing_number(q.strip_text(c))} IS NULL"
            for issue, cond in issues.items():
                parts.append(
                    f"SELECT '{name}' AS source, '{c}' AS \"column\", '{issue}' AS issue, "
                    f"count(*) FILTER (WHERE {cond}) AS rows, "
                    f"count(*) FILTER (WHERE {cond}) / count(*) AS share FROM {name}"
                )
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE rows > 0"


DATA_QUALITY_REPORT_SQL = _quality_sql()
