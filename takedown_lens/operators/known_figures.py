"""How the figures of a month moved as later workbooks came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import duckdb_sql as q
from takedown_lens.functions import is_removed, month_start, safe_pct
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings
from takedown_lens.sources.tables import read_workbooks


def monthly_figures_as_known(findings: DataFrame) -> DataFrame:
    """Per month and month of upload (``known_in``) that brought rows of it: the
    month's findings, urls, removed urls and removal share as known by then.
    ``findings`` carry their workbook's ``uploaded_at``.

    A url adds to the figures in the upload month that first brought it, and again
    in the one that first brought its takedown, so no url is counted twice.
    """
    per_url = findings.select(
        month_start("identified_at").alias("month"), month_start("uploaded_at").alias("known_in"), "url", is_removed("status").alias("removed")
    ).groupBy("month", "url", "known_in").agg(F.count(F.lit(1)).alias("findings"), F.bool_or("removed").alias("removed"))
    link = Window.partitionBy("month", "url")
    added = (
        per_url.withColumn("first", F.min("known_in").over(link))
        .withColumn("first_removed", F.min(F.when(F.col("removed"), F.col("known_in"))).over(link))
        .groupBy("month", "known_in").agg(
            F.sum("findings").alias("findings"),
            F.count_if(F.col("known_in") == F.col("first")).alias("urls"),
            F.count_if(F.col("known_in") == F.col("first_removed")).alias("removed_urls"),
        )
    )
    so_far = Window.partitionBy("month").orderBy("known_in")
    known = added.select("month", "known_in", *[F.sum(name).over(so_far).alias(name) for name in ("findings", "urls", "removed_urls")])
    return known.withColumn("removal_pct", safe_pct(F.col("removed_urls"), F.col("urls")))


def monthly_figures_as_known_job(spark: SparkSession, source_dir: str) -> DataFrame:
    uploads = read_workbooks(spark, source_dir).select("file_id", "uploaded_at")
    return monthly_figures_as_known(stored_findings(spark, source_dir).join(uploads, "file_id"))


# What the job returns, as DuckDB SQL over the raw tables: every figure is
# counted anew over all rows known by then.
MONTHLY_FIGURES_AS_KNOWN_SQL = with_findings(
    "SELECT p.month, p.known_in, count(*) AS findings, count(DISTINCT url) AS urls, count(DISTINCT url) FILTER (WHERE removed) AS removed_urls, "
    "100.0 * count(DISTINCT url) FILTER (WHERE removed) / count(DISTINCT url) AS removal_pct "
    "FROM (SELECT DISTINCT month, known_in FROM known) p JOIN known k ON k.month = p.month AND k.known_in <= p.known_in GROUP BY ALL",
    ("known", f"SELECT {q.month_start('identified_at')} AS month, {q.month_start('uploaded_at')} AS known_in, url, {q.is_removed()} AS removed FROM findings"),
)
