"""Sites whose new links jump far above their usual number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import duckdb_sql as q
from takedown_lens.functions import site_name
from takedown_lens.schema import UNKNOWN
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings

USUAL_WEEKS = 8
MIN_URLS = 10
SURGE_FACTOR = 3


def surging_sites(findings: DataFrame, weeks: int = USUAL_WEEKS, min_urls: int = MIN_URLS, factor: float = SURGE_FACTOR) -> DataFrame:
    """Weeks in which a site, channel or platform of a sheet had at least
    ``min_urls`` new urls and ``factor`` times its ``usual`` number, the mean of the
    ``weeks`` before.

    A url is new in the week that it was first found there.  Weeks without new
    urls count as zero, so a site never seen before surges with its first urls.
    """
    first_seen = (
        findings.where((F.col("domain") != UNKNOWN) & (F.col("url") != UNKNOWN))
        .select("sheet", site_name("domain").alias("domain"), "url", "identified_at")
        .groupBy("sheet", "domain", "url").agg(F.min("identified_at").alias("first"))
    )
    monday = F.to_date(F.date_trunc("week", "first"))
    counts = first_seen.groupBy("sheet", "domain", monday.alias("week")).agg(F.count(F.lit(1)).alias("new_urls"))
    before = Window.partitionBy("sheet", "domain").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -7)
    recent = counts.withColumn("recent", F.coalesce(F.sum("new_urls").over(before), F.lit(0)))
    # Compared without a division, so that exactly ``factor`` times counts.
    surge = (F.col("new_urls") >= min_urls) & (F.col("new_urls") * weeks >= F.col("recent") * factor)
    return recent.where(surge).select("sheet", "domain", "week", "new_urls", (F.col("recent") / weeks).alias("usual"))


def surging_sites_job(spark: SparkSession, source_dir: str, weeks: int = USUAL_WEEKS, min_urls: int = MIN_URLS,
                      factor: float = SURGE_FACTOR) -> DataFrame:
    return surging_sites(stored_findings(spark, source_dir), weeks, min_urls, factor)


# What the job returns by default, as DuckDB SQL over the raw tables.
SURGING_SITES_SQL = with_findings(
    "SELECT c.sheet, c.domain, c.week, c.new_urls, coalesce(sum(p.new_urls), 0) / 8.0 AS usual FROM counts c LEFT JOIN counts p "
    "ON p.sheet = c.sheet AND p.domain = c.domain AND p.week < c.week AND p.week >= c.week - INTERVAL 56 DAY "
    "WHERE c.new_urls >= 10 GROUP BY ALL HAVING c.new_urls * 8 >= 3 * coalesce(sum(p.new_urls), 0)",
    ("counts", "SELECT sheet, domain, CAST(date_trunc('week', first) AS DATE) AS week, count(*) AS new_urls FROM "
     f"(SELECT sheet, {q.site_name('domain')} AS domain, url, min(identified_at) AS first FROM findings "
     "WHERE domain <> 'Unknown' AND url <> 'Unknown' GROUP BY ALL) GROUP BY ALL"),
)
