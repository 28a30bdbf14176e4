"""Scorecards per property, per fixture and per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import is_removed, safe_pct
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.operators.filters import FindingsFilter
from takedown_lens.sources.ingest import load_findings
from takedown_lens.sources.ingest_sql import with_findings


def _scorecard(findings: DataFrame, keys: list[str], distinct_extra: list[str]) -> DataFrame:
    cols = set(keys) | set(distinct_extra) | {"url", "identified_at"}
    f = findings.select(*sorted(cols), is_removed("status").alias("removed"))
    aggs = [
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct(F.when(F.col("removed"), F.col("url"))).alias("removed_urls"),
    ]
    aggs += [F.count_distinct(c).alias(c + "s" if not c.endswith("s") else c) for c in distinct_extra]
    aggs += [F.min("identified_at").alias("first_seen"), F.max("identified_at").alias("last_seen")]
    return f.groupBy(*keys).agg(*aggs).withColumn(
        "removal_pct", safe_pct(F.col("removed_urls"), F.col("urls"))
    )


def property_scorecard(findings: DataFrame) -> DataFrame:
    """Per property: rows, distinct urls, urls with a completed takedown and
    their share, fixtures, sites, first and last sighting."""
    return _scorecard(findings, ["property"], ["fixture", "domain"]).select(
        "property", "findings", "urls", "removed_urls", "removal_pct",
        F.col("fixtures"), F.col("domains"), "first_seen", "last_seen",
    )


def fixture_scorecard(findings: DataFrame) -> DataFrame:
    """Per (property, fixture): rows, distinct urls, removed urls and share,
    sites, first and last sighting."""
    return _scorecard(findings, ["property", "fixture"], ["domain"]).select(
        "property", "fixture", "findings", "urls", "removed_urls", "removal_pct",
        "domains", "first_seen", "last_seen",
    )


def domain_removal_rates(findings: DataFrame) -> DataFrame:
    """Per (sheet, site): rows, distinct urls, removed urls and share, first
    and last sighting, to find the sites that resist takedown."""
    return _scorecard(findings, ["sheet", "domain"], []).select(
        "sheet", "domain", "findings", "urls", "removed_urls", "removal_pct", "first_seen", "last_seen"
    )



def property_scorecard_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return property_scorecard(load_findings(spark, source_dir, flt))


def fixture_scorecard_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return fixture_scorecard(load_findings(spark, source_dir, flt))


def domain_removal_rates_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return domain_removal_rates(load_findings(spark, source_dir, flt))


# ---------------------------------------------------------------------------
# What the jobs above return, stated as DuckDB SQL over the raw tables.

_R = q.is_removed()
_REMOVED_URLS = f"count(DISTINCT CASE WHEN {_R} THEN url END)"
_PCT = q.safe_pct(_REMOVED_URLS, "count(DISTINCT url)")

PROPERTY_SCORECARD_SQL = with_findings(
    f"SELECT property, count(*) AS findings, count(DISTINCT url) AS urls, {_REMOVED_URLS} AS removed_urls, "
    f"{_PCT} AS removal_pct, count(DISTINCT fixture) AS fixtures, count(DISTINCT domain) AS domains, "
    "min(identified_at) AS first_seen, max(identified_at) AS last_seen FROM findings GROUP BY property"
)

FIXTURE_SCORECARD_SQL = with_findings(
    f"SELECT property, fixture, count(*) AS findings, count(DISTINCT url) AS urls, {_REMOVED_URLS} AS removed_urls, "
    f"{_PCT} AS removal_pct, count(DISTINCT domain) AS domains, "
    "min(identified_at) AS first_seen, max(identified_at) AS last_seen FROM findings GROUP BY property, fixture"
)

DOMAIN_REMOVAL_RATES_SQL = with_findings(
    f"SELECT sheet, domain, count(*) AS findings, count(DISTINCT url) AS urls, {_REMOVED_URLS} AS removed_urls, "
    f"{_PCT} AS removal_pct, min(identified_at) AS first_seen, max(identified_at) AS last_seen "
    "FROM findings GROUP BY sheet, domain"
)
