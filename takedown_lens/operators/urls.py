"""Per-url histories: sightings, removals, re-appearances, the open
backlog, duplicates and late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import is_removed
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.operators.filters import FindingsFilter
from takedown_lens.sources.ingest import load_findings
from takedown_lens.sources.ingest_sql import with_findings
from takedown_lens.schema import UNKNOWN


def url_history(findings: DataFrame) -> DataFrame:
    """One row per url: rows, distinct sheets, sites and properties, first
    and last sighting, and the first completed takedown.

    Rows are first combined per url, sheet, site and property.  What is left of a
    url is then brought together once and its different values are counted there.
    """
    removed = is_removed("status")
    combined = findings.groupBy("url", "sheet", "domain", "property").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("identified_at").alias("first"),
        F.max("identified_at").alias("last"),
        F.min(F.when(removed, F.col("identified_at"))).alias("first_removed"),
    )
    different = lambda name: F.size(F.collect_set(name)).cast("bigint")
    return combined.repartition("url").groupBy("url").agg(
        F.sum("n").alias("findings"),
        different("sheet").alias("sheets"),
        different("domain").alias("domains"),
        different("property").alias("properties"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.min("first_removed").isNotNull().alias("removed_any"),
        F.min("first_removed").alias("first_removed_at"),
    )


def repeat_infringers(findings: DataFrame) -> DataFrame:
    """Urls found again after their first completed takedown, with the rows
    strictly after it and the last sighting.

    Rows are first combined per (url, time), which folds repeats; the first
    removal then follows each url's times in order, one row at a time.
    """
    so_far = Window.partitionBy("url").orderBy("identified_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        findings.where(F.col("url") != UNKNOWN)
        .select("url", "identified_at", is_removed("status").alias("removed"))
        .groupBy("url", "identified_at")
        .agg(F.count(F.lit(1)).alias("n"), F.bool_or("removed").alias("removed_any"))
        .withColumn("first_removed_at", F.min(F.when(F.col("removed_any"), F.col("identified_at"))).over(so_far))
        .where(F.col("identified_at") > F.col("first_removed_at"))
        .groupBy("url", "first_removed_at")
        .agg(F.sum("n").cast("bigint").alias("findings_after"), F.max("identified_at").alias("last_seen"))
    )


def open_takedowns(findings: DataFrame) -> DataFrame:
    """Per (sheet, url) never removed in that sheet: rows, first and last
    sighting and the latest status (ties: smallest status text).

    Two levels: rows are first combined per (sheet, url, time), keeping the
    smallest status at that time, so the second level picks the status of
    the latest time without ties.
    """
    per_time = (
        findings.where(F.col("url") != UNKNOWN)
        .select("sheet", "url", "identified_at", "status", is_removed("status").alias("removed"))
        .groupBy("sheet", "url", "identified_at")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("status").alias("status"),
            F.bool_or("removed").alias("removed_any"),
        )
    )
    return (
        per_time.groupBy("sheet", "url")
        .agg(
            F.bool_or("removed_any").alias("removed_any"),
            F.sum("n").cast("bigint").alias("findings"),
            F.min("identified_at").alias("first_seen"),
            F.max("identified_at").alias("last_seen"),
            F.max_by("status", "identified_at").alias("latest_status"),
        )
        .where(~F.col("removed_any"))
        .select("sheet", "url", "findings", "first_seen", "last_seen", "latest_status")
    )


def duplicate_findings(findings: DataFrame) -> DataFrame:
    """Groups of rows with equal sheet, url and identification time holding
    more than one row, with their files and distinct statuses."""
    return (
        findings.groupBy("sheet", "url", "identified_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct("status").alias("statuses"),
        )
        .where(F.col("copies") > 1)
    )


def late_findings(findings_with_upload: DataFrame, lag_days: float = 30) -> DataFrame:
    """Rows uploaded more than ``lag_days`` days after identification, with
    the fractional lag in days.  Needs ``uploaded_at`` on the findings."""
    micros = F.timestamp_diff("MICROSECOND", F.col("identified_at"), F.col("uploaded_at"))
    lag = micros.cast("double") / 86_400_000_000.0
    return (
        findings_with_upload.select("file_id", "sheet", "row_no", "url", "identified_at", "uploaded_at",
                                    lag.alias("lag_days"))
        .where(F.col("lag_days") > F.lit(float(lag_days)))
    )



def url_history_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return url_history(load_findings(spark, source_dir, flt))


def repeat_infringers_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return repeat_infringers(load_findings(spark, source_dir, flt))


def open_takedowns_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return open_takedowns(load_findings(spark, source_dir, flt))


def duplicate_findings_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return duplicate_findings(load_findings(spark, source_dir, flt))


def late_findings_job(spark: SparkSession, source_dir: str, lag_days: float = 30,
                      flt: FindingsFilter | None = None) -> DataFrame:
    return late_findings(load_findings(spark, source_dir, flt, keep_upload_time=True), lag_days)


# ---------------------------------------------------------------------------
# What the jobs above return, stated as DuckDB SQL over the raw tables.

_R = q.is_removed()

URL_HISTORY_SQL = with_findings(
    "SELECT url, count(*) AS findings, count(DISTINCT sheet) AS sheets, count(DISTINCT domain) AS domains, "
    "count(DISTINCT property) AS properties, min(identified_at) AS first_seen, max(identified_at) AS last_seen, "
    f"bool_or({_R}) AS removed_any, min(CASE WHEN {_R} THEN identified_at END) AS first_removed_at "
    "FROM findings GROUP BY url"
)

REPEAT_INFRINGERS_SQL = with_findings(
    "SELECT f.url, t.t0 AS first_removed_at, count(*) FILTER (WHERE f.identified_at > t.t0) AS findings_after, "
    "max(f.identified_at) AS last_seen FROM findings f JOIN "
    f"(SELECT url, min(identified_at) AS t0 FROM findings WHERE {_R} AND url <> 'Unknown' GROUP BY url) t "
    "ON f.url = t.url GROUP BY f.url, t.t0 HAVING count(*) FILTER (WHERE f.identified_at > t.t0) > 0"
)

OPEN_TAKEDOWNS_SQL = with_findings(
    "SELECT sheet, url, count(*) AS findings, min(identified_at) AS first_seen, max(identified_at) AS last_seen, "
    "first(status ORDER BY identified_at DESC, status ASC) AS latest_status FROM findings "
    f"WHERE url <> 'Unknown' GROUP BY sheet, url HAVING NOT bool_or({_R})"
)

DUPLICATE_FINDINGS_SQL = with_findings(
    "SELECT sheet, url, identified_at, count(*) AS copies, count(DISTINCT file_id) AS files, "
    "count(DISTINCT status) AS statuses FROM findings GROUP BY sheet, url, identified_at HAVING count(*) > 1"
)

LATE_FINDINGS_SQL = with_findings(
    "SELECT * FROM (SELECT file_id, sheet, row_no, url, identified_at, uploaded_at, "
    "(epoch_us(uploaded_at) - epoch_us(identified_at)) / 86400000000.0 AS lag_days FROM findings) "
    "WHERE lag_days > 30"
)
