"""Links that are new, taken down or back since the last report."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import is_removed
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.operators.filters import ntz_literal
from takedown_lens.schema import UNKNOWN
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings
from takedown_lens.sources.tables import read_workbooks

REPORT_DAYS = 30


def changes_since(findings: DataFrame, since: datetime) -> DataFrame:
    """Urls that changed by workbooks uploaded after ``since``; ``findings`` carry
    their workbook's ``uploaded_at``.

    ``change`` is ``new`` for a url never reported before, ``removed`` when its
    first completed takedown came since, and ``returned`` when it had one before
    and was identified again later than in all earlier rows.  One pass compares
    both sides, so a url found in most rows is combined before the shuffle.
    """
    later = F.col("uploaded_at") > ntz_literal(since)
    rows = findings.where(F.col("url") != UNKNOWN).select("url", "identified_at", is_removed("status").alias("removed"), later.alias("later"))
    sides = rows.groupBy("url").agg(
        F.count_if("later").alias("later_findings"),
        F.max(F.when(~F.col("later"), F.col("identified_at"))).alias("seen_before"),
        F.max(F.when(F.col("later"), F.col("identified_at"))).alias("seen_later"),
        F.bool_or(~F.col("later") & F.col("removed")).alias("removed_before"),
        F.bool_or("removed").alias("removed_now"),
        F.max("identified_at").alias("last_seen"),
    )
    change = (
        F.when(F.col("later_findings") == 0, None)
        .when(F.col("seen_before").isNull(), "new")
        .when(~F.col("removed_before") & F.col("removed_now"), "removed")
        .when(F.col("removed_before") & (F.col("seen_later") > F.col("seen_before")), "returned")
    )
    return sides.select("url", change.alias("change"), "removed_now", "later_findings", "last_seen").where("change IS NOT NULL")


def changes_since_last_report_job(spark: SparkSession, source_dir: str, since: datetime | None = None) -> DataFrame:
    """Changes by workbooks uploaded after ``since``, by default thirty days before
    the latest upload that has findings."""
    uploads = read_workbooks(spark, source_dir).select("file_id", "uploaded_at")
    findings = stored_findings(spark, source_dir).join(uploads, "file_id")
    if since is None:
        latest = uploads.join(findings.select("file_id").distinct(), "file_id", "left_semi").agg(F.max("uploaded_at")).first()[0]
        since = (latest or datetime.min + timedelta(days=REPORT_DAYS)) - timedelta(days=REPORT_DAYS)
    return changes_since(findings, since)


# What the job returns by default, as DuckDB SQL over the raw tables.
_R = q.is_removed()
CHANGES_SINCE_LAST_REPORT_SQL = with_findings(
    "SELECT url, CASE WHEN NOT earlier THEN 'new' WHEN NOT removed_before AND removed_later THEN 'removed' ELSE 'returned' END AS change, "
    "removed_before OR removed_later AS removed_now, later_findings, last_seen FROM sides "
    "WHERE later_findings > 0 AND (NOT earlier OR (NOT removed_before AND removed_later) OR (removed_before AND seen_later > seen_before))",
    ("sides", "SELECT url, bool_or(NOT later) AS earlier, count(*) FILTER (WHERE later) AS later_findings, "
     f"count(*) FILTER (WHERE later AND {_R}) > 0 AS removed_later, count(*) FILTER (WHERE NOT later AND {_R}) > 0 AS removed_before, "
     "max(identified_at) FILTER (WHERE later) AS seen_later, max(identified_at) FILTER (WHERE NOT later) AS seen_before, "
     "max(identified_at) AS last_seen FROM (SELECT *, uploaded_at > (SELECT max(uploaded_at) FROM findings) - INTERVAL 30 DAY AS later "
     "FROM findings WHERE url <> 'Unknown') GROUP BY url"),
)
