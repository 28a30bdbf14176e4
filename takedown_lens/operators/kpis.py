"""Headline figures (one-row KPI sets) of the dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import (
    coerce_number,
    is_removed,
    is_removed_normalised,
    normalise_text,
    parse_identification_time,
    safe_pct,
    sum_or_zero,
    truncate_number,
)
from takedown_lens.operators.filters import FindingsFilter, for_sheet, ntz_literal
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.schema import SOCIAL, SUSPENDED, TELEGRAM
from takedown_lens.sources.ingest import ingest_findings_normalised, load_findings
from takedown_lens.sources.ingest_sql import with_findings, with_normalised


def summary_kpis(findings: DataFrame) -> DataFrame:
    """Distinct properties, fixtures, urls and sites, and the share of urls
    with at least one completed takedown.  Repeated rows change nothing."""
    f = findings.select("property", "fixture", "url", "domain", is_removed("status").alias("removed"))
    return f.agg(
        F.count_distinct("property").alias("properties"),
        F.count_distinct("fixture").alias("fixtures"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct("domain").alias("domains"),
        F.count_distinct(F.when(F.col("removed"), F.col("url"))).alias("removed_urls"),
    ).select(
        "properties", "fixtures", "urls", "domains",
        safe_pct(F.col("removed_urls"), F.col("urls")).alias("removal_pct"),
    )


def telegram_kpis(telegram: DataFrame) -> DataFrame:
    """Headline figures of the Telegram view, over Telegram findings.

    Views and subscribers are summed per row, so a channel's subscribers
    count once per finding; non-numeric texts are skipped.
    """
    f = telegram.select(
        "property", "fixture", "url", "domain", "channel_status",
        is_removed("status").alias("removed"),
        coerce_number("views").alias("v"),
        coerce_number("subscribers").alias("s"),
    )
    return f.agg(
        F.count_distinct("property").alias("properties"),
        F.count_distinct("fixture").alias("fixtures"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct("domain").alias("channels"),
        F.count_distinct(F.when(F.col("removed"), F.col("url"))).alias("removed_urls"),
        sum_or_zero(F.col("v")).cast("double").alias("views"),
        F.count_distinct(F.when(F.col("channel_status") == SUSPENDED, F.col("url"))).alias("suspended_channel_urls"),
        sum_or_zero(F.col("s")).cast("double").alias("subscribers"),
        sum_or_zero(F.when(F.col("removed"), F.col("s"))).cast("double").alias("impacted_subscribers"),
    ).select(
        "properties", "fixtures", "urls", "channels",
        safe_pct(F.col("removed_urls"), F.col("urls")).alias("removal_pct"),
        "views", "suspended_channel_urls", "subscribers", "impacted_subscribers",
    )


def filter_normalised(
    rows: DataFrame,
    property: str | None = None,
    fixture: str | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Name-mode filter: property and fixture compared after lower-casing and
    stripping both sides; the time range (inclusive) only when both ends are
    given, on the parsed identification time."""
    if property:
        rows = rows.where(normalise_text("propertyname") == normalise_text(F.lit(property)))
    if fixture:
        rows = rows.where(normalise_text("fixtures") == normalise_text(F.lit(fixture)))
    if start is not None and end is not None:
        ts = parse_identification_time("identification_timestamp")
        rows = rows.where(ts.between(ntz_literal(start), ntz_literal(end)))
    return rows


def telegram_kpis_normalised(telegram_rows: DataFrame) -> DataFrame:
    """Telegram figures of the name-mode loader over its telegram rows.

    ``removed_rows`` counts rows (status lower-cased and stripped), so
    ``removal_pct`` = removed rows / distinct urls may exceed 100.
    ``channel_count`` counts a missing channel name as one value.  Views and
    subscribers are truncated per row before summing; impacted subscribers
    (status only lower-cased) are not truncated.
    """
    f = telegram_rows.select(
        "propertyname", "fixtures", "url", "channelname",
        is_removed_normalised(normalise_text("status")).alias("removed"),
        is_removed_normalised(F.lower("status")).alias("removed_unstripped"),
        truncate_number("views").alias("views_whole"),
        truncate_number("channelsubscribers").alias("subscribers_whole"),
        coerce_number("channelsubscribers").alias("subscribers"),
    )
    return f.agg(
        F.count_distinct("propertyname").alias("properties"),
        F.count_distinct("fixtures").alias("fixtures"),
        F.count_distinct("url").alias("urls"),
        F.count_if("removed").alias("removed_rows"),
        (F.count_distinct("channelname") + F.max(F.col("channelname").isNull().cast("int"))).alias("channel_count"),
        sum_or_zero(F.col("views_whole")).cast("bigint").alias("total_views"),
        sum_or_zero(F.col("subscribers_whole")).cast("bigint").alias("total_subscribers"),
        sum_or_zero(F.when(F.col("removed_unstripped"), F.col("subscribers"))).cast("double").alias("impacted_subscribers"),
    ).select(
        "properties", "fixtures", "urls", "removed_rows",
        safe_pct(F.col("removed_rows"), F.col("urls")).alias("removal_pct"),
        F.coalesce(F.col("channel_count"), F.lit(0)).cast("bigint").alias("channel_count"),
        "total_views", "total_subscribers", "impacted_subscribers",
    )


def social_kpis(social_rows: DataFrame, property: str | None = None) -> DataFrame:
    """Total posts, unweighted mean engagement rate and distinct accounts over
    name-mode social rows, optionally for one (normalised) property."""
    if property:
        social_rows = social_rows.where(F.col("propertyname") == F.lit(property))
    return social_rows.agg(
        sum_or_zero(F.col("posts")).cast("bigint").alias("total_posts"),
        F.avg("engagement_rate").alias("engagement_rate"),
        F.count_distinct("accountname").alias("unique_accounts"),
    )


def mobile_app_kpis(app_rows: DataFrame, property: str | None = None) -> DataFrame:
    """Distinct pirate apps and their total downloads over name-mode app rows."""
    if property:
        app_rows = app_rows.where(F.col("propertyname") == F.lit(property))
    return app_rows.agg(
        F.count_distinct("appname").alias("unique_apps"),
        sum_or_zero(F.col("downloads")).cast("bigint").alias("total_downloads"),
    )


def social_highlights(platform_totals: DataFrame) -> DataFrame:
    """Overall removed share of social findings and the platform with most
    removals (ties: more findings, then the smaller name), from
    ``social_platform_totals``.  With no rows: 0 and nulls."""
    order = F.struct(-F.col("removed_count"), -F.col("total_urls"), F.col("domain"))
    top = F.min_by(F.struct("domain", "total_urls", "removed_count"), order)
    return platform_totals.agg(
        F.sum("removed_count").alias("removed"),
        F.sum("total_urls").alias("total"),
        top.alias("top"),
    ).select(
        safe_pct(F.col("removed"), F.col("total")).alias("removal_pct"),
        F.col("top.domain").alias("top_platform"),
        F.col("top.total_urls").alias("top_total_urls"),
        F.col("top.removed_count").alias("top_removed_count"),
    )


def time_bounds(findings: DataFrame) -> DataFrame:
    """Earliest and latest identification time, the default time range."""
    return findings.agg(F.min("identified_at").alias("earliest"), F.max("identified_at").alias("latest"))




def summary_kpis_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return summary_kpis(load_findings(spark, source_dir, flt))


def telegram_kpis_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return telegram_kpis(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)))


def telegram_kpis_normalised_job(spark: SparkSession, source_dir: str, property: str | None = None,
                                 fixture: str | None = None, start=None, end=None) -> DataFrame:
    rows = filter_normalised(ingest_findings_normalised(spark, source_dir, kind="telegram"), property, fixture, start, end)
    return telegram_kpis_normalised(rows)


def social_kpis_job(spark: SparkSession, source_dir: str, property: str | None = None) -> DataFrame:
    return social_kpis(ingest_findings_normalised(spark, source_dir, kind="socialmediaplatforms"), property)


def mobile_app_kpis_job(spark: SparkSession, source_dir: str, property: str | None = None) -> DataFrame:
    return mobile_app_kpis(ingest_findings_normalised(spark, source_dir, kind="mobileapplications"), property)


def social_highlights_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    from takedown_lens.operators.breakdowns import platform_totals

    return social_highlights(platform_totals(load_findings(spark, source_dir, for_sheet(flt, SOCIAL))))


def time_bounds_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return time_bounds(load_findings(spark, source_dir, flt))


# ---------------------------------------------------------------------------
# What the jobs above return, stated as DuckDB SQL over the raw tables.

_R = q.is_removed()

SUMMARY_KPIS_SQL = with_findings(
    "SELECT count(DISTINCT property) AS properties, count(DISTINCT fixture) AS fixtures, "
    "count(DISTINCT url) AS urls, count(DISTINCT domain) AS domains, "
    f"{q.safe_pct(f'count(DISTINCT CASE WHEN {_R} THEN url END)', 'count(DISTINCT url)')} AS removal_pct "
    "FROM findings"
)

TELEGRAM_KPIS_SQL = with_findings(
    "SELECT count(DISTINCT property) AS properties, count(DISTINCT fixture) AS fixtures, "
    "count(DISTINCT url) AS urls, count(DISTINCT domain) AS channels, "
    f"{q.safe_pct(f'count(DISTINCT CASE WHEN {_R} THEN url END)', 'count(DISTINCT url)')} AS removal_pct, "
    f"CAST(coalesce(sum({q.coerce_number('views')}), 0) AS DOUBLE) AS views, "
    "count(DISTINCT CASE WHEN channel_status = 'Suspended' THEN url END) AS suspended_channel_urls, "
    f"CAST(coalesce(sum({q.coerce_number('subscribers')}), 0) AS DOUBLE) AS subscribers, "
    f"CAST(coalesce(sum(CASE WHEN {_R} THEN {q.coerce_number('subscribers')} END), 0) AS DOUBLE) "
    "AS impacted_subscribers FROM findings WHERE sheet = 'Telegram'"
)

TELEGRAM_KPIS_NORMALISED_SQL = with_normalised(
    "SELECT properties, fixtures, urls, removed_rows, "
    f"{q.safe_pct('removed_rows', 'urls')} AS removal_pct, channel_count, total_views, total_subscribers, "
    "impacted_subscribers FROM (SELECT count(DISTINCT propertyname) AS properties, "
    "count(DISTINCT fixtures) AS fixtures, count(DISTINCT url) AS urls, "
    f"count(*) FILTER (WHERE {q.normalise_text('status')} IN ('approved', 'removed')) AS removed_rows, "
    "coalesce(count(DISTINCT channelname) + max(CASE WHEN channelname IS NULL THEN 1 ELSE 0 END), 0) "
    "AS channel_count, "
    f"CAST(coalesce(sum({q.truncate_number('views')}), 0) AS BIGINT) AS total_views, "
    f"CAST(coalesce(sum({q.truncate_number('channelsubscribers')}), 0) AS BIGINT) AS total_subscribers, "
    f"CAST(coalesce(sum(CASE WHEN lower(status) IN ('approved', 'removed') "
    f"THEN {q.coerce_number('channelsubscribers')} END), 0) AS DOUBLE) AS impacted_subscribers "
    "FROM normalised WHERE sheet = 'telegram')"
)

SOCIAL_KPIS_SQL = with_normalised(
    "SELECT CAST(coalesce(sum(posts), 0) AS BIGINT) AS total_posts, avg(engagement_rate) AS engagement_rate, "
    "count(DISTINCT accountname) AS unique_accounts FROM normalised WHERE sheet = 'socialmediaplatforms'"
)

MOBILE_APP_KPIS_SQL = with_normalised(
    "SELECT count(DISTINCT appname) AS unique_apps, CAST(coalesce(sum(downloads), 0) AS BIGINT) "
    "AS total_downloads FROM normalised WHERE sheet = 'mobileapplications'"
)

SOCIAL_HIGHLIGHTS_SQL = with_findings(
    f"SELECT {q.safe_pct('s.r', 's.n')} AS removal_pct, t.domain AS top_platform, "
    "t.total_urls AS top_total_urls, t.removed_count AS top_removed_count FROM "
    "(SELECT sum(removed_count) AS r, sum(total_urls) AS n FROM platforms) s "
    "LEFT JOIN (SELECT * FROM platforms ORDER BY removed_count DESC, total_urls DESC, domain LIMIT 1) t ON true",
    ("platforms",
     f"SELECT domain, count(*) AS total_urls, count(*) FILTER (WHERE {_R}) AS removed_count "
     "FROM findings WHERE sheet = 'SocialMediaPlatforms' GROUP BY domain"),
)

TIME_BOUNDS_SQL = with_findings(
    "SELECT min(identified_at) AS earliest, max(identified_at) AS latest FROM findings"
)
