"""Time series: monthly totals and trends, removal rates per month, new
urls per month, and matchday totals ordered by round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import (
    coerce_number,
    count_removed,
    is_removed,
    month_label,
    month_start,
    safe_pct,
    strip_text,
    title_case,
    trailing_number,
)
from takedown_lens.operators.common import ranked
from takedown_lens.operators.filters import FindingsFilter, for_sheet
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.schema import SHEET_LABELS, TELEGRAM
from takedown_lens.sources.ingest import load_findings
from takedown_lens.sources.ingest_sql import with_findings

# Output column per sheet label in the month-by-sheet matrix.
SHEET_COLUMNS = {
    "Infringing_urls": "infringing_urls",
    "Source_urls": "source_urls",
    "Telegram": "telegram",
    "SocialMediaPlatforms": "social_media_platforms",
    "MobileApplications": "mobile_applications",
}


def monthly_counts(findings: DataFrame, *keys: str) -> DataFrame:
    """Rows and removed rows per (keys, calendar month)."""
    return (
        findings.select(*keys, month_start("identified_at").alias("month"), "status")
        .groupBy(*keys, "month")
        .agg(F.count(F.lit(1)).alias("total_urls"), count_removed("status").alias("removed_count"))
    )


def monthly_totals(findings: DataFrame) -> DataFrame:
    """Rows and removed rows per month having rows, ranked by volume."""
    return ranked(monthly_counts(findings), F.col("total_urls").desc(), F.col("month").asc())


def fill_months(counts: DataFrame, measures: list[str], *keys: str) -> DataFrame:
    """``counts`` with a zero row for every empty month between each key's
    first and last month.

    Each month brings the empty months up to the next one with rows, so the
    counts are computed once.  The window sees one row per key and month.
    """
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    step = F.expr("INTERVAL 1 MONTH")
    filled = counts.withColumn("until", F.coalesce(following - step, F.col("month"))).select(
        *keys, F.col("month").alias("counted"), *measures, F.explode(F.sequence("month", "until", step)).alias("month")
    )
    value = lambda m: F.when(F.col("month") == F.col("counted"), F.coalesce(F.col(m), F.lit(0))).otherwise(0)
    return filled.select(*keys, "month", *[value(m).cast("bigint").alias(m) for m in measures])


def monthly_trend(findings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows and removed rows for every month from the first to the last,
    empty months as zero, in time order, labelled ``Jan 2024``; each value of
    ``by`` from its own first to last month."""
    filled = fill_months(monthly_counts(findings, *by), ["total_urls", "removed_count"], *by)
    return filled.select(*by, "month", month_label("month").alias("label"), "total_urls", "removed_count")


def monthly_trend_by_property(findings: DataFrame) -> DataFrame:
    """``monthly_trend`` per property, each from its own first to last month."""
    return monthly_trend(findings, by=("property",)).drop("label")


def monthly_removal_rate(findings: DataFrame) -> DataFrame:
    """Per month from first to last: distinct urls, those with a completed
    takedown in the month, and their share."""
    flags = (
        findings.select(month_start("identified_at").alias("month"), "url", is_removed("status").alias("removed"))
        .groupBy("month", "url")
        .agg(F.bool_or("removed").alias("removed_any"))
    )
    counts = flags.groupBy("month").agg(
        F.count(F.lit(1)).alias("urls"), F.count_if("removed_any").alias("removed_urls")
    )
    filled = fill_months(counts, ["urls", "removed_urls"])
    return filled.withColumn("removal_pct", safe_pct(F.col("removed_urls"), F.col("urls")))


def sheet_monthly_matrix(findings: DataFrame) -> DataFrame:
    """Month-by-sheet matrix of rows, every month from first to last, one
    column per sheet and their total."""
    counts = (
        findings.select(month_start("identified_at").alias("month"), "sheet")
        .groupBy("month")
        .pivot("sheet", list(SHEET_LABELS))
        .agg(F.count(F.lit(1)))
    )
    names = list(SHEET_COLUMNS.values())
    counts = counts.select("month", *[F.col(s).alias(SHEET_COLUMNS[s]) for s in SHEET_LABELS])
    filled = fill_months(counts, names)
    total: Column = sum((F.col(n) for n in names), F.lit(0).cast("bigint"))
    return filled.withColumn("total", total)


def new_urls_per_month(findings: DataFrame) -> DataFrame:
    """Per month having rows: distinct urls seen, and distinct urls seen for
    the first time.  The window sees each url at most once a month."""
    pairs = findings.select(month_start("identified_at").alias("month"), "url").distinct()
    first = F.min("month").over(Window.partitionBy("url"))
    return pairs.withColumn("first", first).groupBy("month").agg(
        F.count(F.lit(1)).alias("urls"), F.count_if(F.col("month") == F.col("first")).alias("new_urls")
    )


def matchday_label(raw: Column | str) -> Column:
    """Matchday text stripped and title-cased: `` matchday 12 `` gives
    ``Matchday 12``."""
    return title_case(strip_text(raw))


def _label_counts(findings: DataFrame, *keys: str) -> DataFrame:
    # Count per raw text first: the label expression then runs once per
    # distinct text instead of once per row.
    per_text = (
        findings.where(F.col("matchday").isNotNull())
        .groupBy(*keys, "matchday")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_text.select(*keys, matchday_label("matchday").alias("label"), "n")
        .groupBy(*keys, "label")
        .agg(F.sum("n").cast("bigint").alias("total_urls"))
        .withColumn("matchday_num", trailing_number("label"))
    )


def matchday_totals(findings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per normalised matchday label, ranked by round number (nulls
    last), then label, so Matchday 2 precedes Matchday 10; separately for each
    value of ``by``."""
    counts = _label_counts(findings, *by)
    return ranked(counts, F.col("matchday_num").asc_nulls_last(), F.col("label").asc(), by=by).select(
        *by, "label", "total_urls", "matchday_num", "rank"
    )


def matchday_totals_by_property(findings: DataFrame) -> DataFrame:
    """``matchday_totals`` computed per property, ranked within it."""
    return matchday_totals(findings, by=("property",))


def channel_audience_trend(telegram: DataFrame) -> DataFrame:
    """Per Telegram channel handle and month: findings and the largest
    numeric subscriber figure reported (null when none is numeric), to see
    which channels keep growing despite takedowns."""
    return (
        telegram.select("domain", month_start("identified_at").alias("month"),
                        coerce_number("subscribers").alias("s"))
        .groupBy("domain", "month")
        .agg(F.count(F.lit(1)).alias("findings"), F.max("s").alias("max_subscribers"))
    )



def monthly_totals_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return monthly_totals(load_findings(spark, source_dir, flt))


def telegram_monthly_totals_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return monthly_totals(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)))


def monthly_trend_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return monthly_trend(load_findings(spark, source_dir, flt))


def telegram_monthly_trend_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return monthly_trend(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)))


def monthly_trend_by_property_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return monthly_trend_by_property(load_findings(spark, source_dir, flt))


def monthly_removal_rate_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return monthly_removal_rate(load_findings(spark, source_dir, flt))


def sheet_monthly_matrix_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return sheet_monthly_matrix(load_findings(spark, source_dir, flt))


def new_urls_per_month_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return new_urls_per_month(load_findings(spark, source_dir, flt))


def channel_audience_trend_job(spark: SparkSession, source_dir: str,
                               flt: FindingsFilter | None = None) -> DataFrame:
    return channel_audience_trend(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)))


def monthly_totals_without_reuploads_job(spark: SparkSession, source_dir: str,
                                         flt: FindingsFilter | None = None) -> DataFrame:
    """Monthly totals with the rows of re-uploaded workbooks counted once."""
    from takedown_lens.sources.tables import read_workbooks
    from takedown_lens.sources.workbooks import without_reuploads

    findings = without_reuploads(load_findings(spark, source_dir, flt), read_workbooks(spark, source_dir))
    return monthly_totals(findings)


def matchday_totals_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return matchday_totals(load_findings(spark, source_dir, flt))


def matchday_totals_by_property_job(spark: SparkSession, source_dir: str,
                                    flt: FindingsFilter | None = None) -> DataFrame:
    return matchday_totals_by_property(load_findings(spark, source_dir, flt))


# ---------------------------------------------------------------------------
# What the jobs above return, stated as DuckDB SQL over the raw tables.

_R = q.is_removed()
_M = q.month_start("identified_at")


def _spine_sql(counts: str, keys: str = "") -> str:
    """Every month from first to last of ``counts`` (per ``keys``)."""
    sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return (
        f"SELECT {sel}CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), "
        f"INTERVAL 1 MONTH)) AS DATE) AS month FROM {counts} {group}"
    )


def _monthly_totals_sql(where: str) -> str:
    return with_findings(
        f"SELECT {_M} AS month, count(*) AS total_urls, count(*) FILTER (WHERE {_R}) AS removed_count, "
        f"row_number() OVER (ORDER BY count(*) DESC, {_M}) AS rank FROM findings {where} GROUP BY 1"
    )


def _monthly_trend_sql(where: str) -> str:
    return with_findings(
        "SELECT s.month, strftime(s.month, '%b %Y') AS label, coalesce(c.total_urls, 0) AS total_urls, "
        "coalesce(c.removed_count, 0) AS removed_count FROM spine s LEFT JOIN counts c ON s.month = c.month",
        ("counts", f"SELECT {_M} AS month, count(*) AS total_urls, count(*) FILTER (WHERE {_R}) AS removed_count "
                   f"FROM findings {where} GROUP BY 1"),
        ("spine", _spine_sql("counts")),
    )


MONTHLY_TOTALS_SQL = _monthly_totals_sql("")
TELEGRAM_MONTHLY_TOTALS_SQL = _monthly_totals_sql("WHERE sheet = 'Telegram'")
MONTHLY_TREND_SQL = _monthly_trend_sql("")
TELEGRAM_MONTHLY_TREND_SQL = _monthly_trend_sql("WHERE sheet = 'Telegram'")

MONTHLY_TREND_BY_PROPERTY_SQL = with_findings(
    "SELECT s.property, s.month, coalesce(c.total_urls, 0) AS total_urls, "
    "coalesce(c.removed_count, 0) AS removed_count FROM spine s LEFT JOIN counts c "
    "ON s.property = c.property AND s.month = c.month",
    ("counts", f"SELECT property, {_M} AS month, count(*) AS total_urls, "
               f"count(*) FILTER (WHERE {_R}) AS removed_count FROM findings GROUP BY 1, 2"),
    ("spine", _spine_sql("counts", "property")),
)

MONTHLY_REMOVAL_RATE_SQL = with_findings(
    "SELECT s.month, coalesce(c.urls, 0) AS urls, coalesce(c.removed_urls, 0) AS removed_urls, "
    f"{q.safe_pct('coalesce(c.removed_urls, 0)', 'coalesce(c.urls, 0)')} AS removal_pct "
    "FROM spine s LEFT JOIN counts c ON s.month = c.month",
    ("counts", f"SELECT {_M} AS month, count(DISTINCT url) AS urls, "
               f"count(DISTINCT CASE WHEN {_R} THEN url END) AS removed_urls FROM findings GROUP BY 1"),
    ("spine", _spine_sql("counts")),
)

SHEET_MONTHLY_MATRIX_SQL = with_findings(
    "SELECT s.month, " + ", ".join(f"coalesce(c.{c}, 0) AS {c}" for c in SHEET_COLUMNS.values())
    + ", " + " + ".join(f"coalesce(c.{c}, 0)" for c in SHEET_COLUMNS.values())
    + " AS total FROM spine s LEFT JOIN counts c ON s.month = c.month",
    ("counts", f"SELECT {_M} AS month, "
     + ", ".join(f"count(*) FILTER (WHERE sheet = '{s}') AS {c}" for s, c in SHEET_COLUMNS.items())
     + " FROM findings GROUP BY 1"),
    ("spine", _spine_sql("counts")),
)

NEW_URLS_PER_MONTH_SQL = with_findings(
    "SELECT m.month, m.urls, coalesce(n.new_urls, 0) AS new_urls FROM "
    f"(SELECT {_M} AS month, count(DISTINCT url) AS urls FROM findings GROUP BY 1) m LEFT JOIN "
    f"(SELECT first_month AS month, count(*) AS new_urls FROM (SELECT url, min({_M}) AS first_month "
    "FROM findings GROUP BY url) GROUP BY 1) n ON m.month = n.month"
)

_LABEL = q.title_case(q.strip_text("matchday"))

MATCHDAY_TOTALS_SQL = with_findings(
    "SELECT label, total_urls, matchday_num, "
    "row_number() OVER (ORDER BY matchday_num ASC NULLS LAST, label) AS rank FROM "
    f"(SELECT label, count(*) AS total_urls, {q.trailing_number('label')} AS matchday_num FROM "
    f"(SELECT {_LABEL} AS label FROM findings WHERE matchday IS NOT NULL) GROUP BY label)"
)

MATCHDAY_TOTALS_BY_PROPERTY_SQL = with_findings(
    "SELECT property, label, total_urls, matchday_num, "
    "row_number() OVER (PARTITION BY property ORDER BY matchday_num ASC NULLS LAST, label) AS rank FROM "
    f"(SELECT property, label, count(*) AS total_urls, {q.trailing_number('label')} AS matchday_num FROM "
    f"(SELECT property, {_LABEL} AS label FROM findings WHERE matchday IS NOT NULL) GROUP BY property, label)"
)

CHANNEL_AUDIENCE_TREND_SQL = with_findings(
    f"SELECT domain, {_M} AS month, count(*) AS findings, max({q.coerce_number('subscribers')}) AS max_subscribers "
    "FROM findings WHERE sheet = 'Telegram' GROUP BY 1, 2"
)

MONTHLY_TOTALS_WITHOUT_REUPLOADS_SQL = with_findings(
    f"SELECT {_M} AS month, count(*) AS total_urls, count(*) FILTER (WHERE {_R}) AS removed_count, "
    f"row_number() OVER (ORDER BY count(*) DESC, {_M}) AS rank FROM findings "
    "WHERE file_id IN (SELECT arg_min(file_id, (uploaded_at, file_id)) FROM workbooks "
    "GROUP BY file_name, byte_size, tab_names) GROUP BY 1"
)
