"""Grouped breakdowns: per sheet, platform, channel, type, status, account
and app, plus the value lists behind the view filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import coerce_number, is_removed, normalise_text, safe_pct, sum_or_zero
from takedown_lens.operators.common import ranked, share_of_total, url_flags, with_removed
from takedown_lens.operators.filters import FindingsFilter, for_sheet
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.schema import CHANNEL_TYPES, MOBILE, SOCIAL, SUSPENDED, TELEGRAM
from takedown_lens.sources.ingest import ingest_findings_normalised, load_findings
from takedown_lens.sources.ingest_sql import with_findings, with_normalised


def sheet_totals(findings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per sheet: distinct urls and removed rows (rows, not urls, so the
    count can exceed ``total_urls``), ranked by urls; separately for each value
    of ``by``."""
    grouped = with_removed(findings, *by, "sheet", "url").groupBy(*by, "sheet").agg(
        F.count_distinct("url").alias("total_urls"),
        F.count_if("removed").alias("removal_count"),
    )
    return ranked(grouped, F.col("total_urls").desc(), F.col("sheet").asc(), by=by)


def platform_totals(findings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per domain: rows and removed rows, ranked by rows, no limit.  Applied
    to the social rows it gives platform totals, to Telegram rows channel
    totals; separately for each value of ``by``."""
    grouped = with_removed(findings, *by, "domain").groupBy(*by, "domain").agg(
        F.count(F.lit(1)).alias("total_urls"),
        F.count_if("removed").alias("removed_count"),
    )
    return ranked(grouped, F.col("total_urls").desc(), F.col("domain").asc(), by=by)


def channel_type_counts(telegram: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Telegram rows on channels typed exactly Public or Private, with each
    type's share of the two; separately for each value of ``by``."""
    grouped = (
        telegram.where(F.col("channel_type").isin(*CHANNEL_TYPES))
        .groupBy(*by, "channel_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    share = share_of_total(F.col("rows"), by)
    return ranked(grouped.withColumn("share_pct", share), F.col("rows").desc(), F.col("channel_type").asc(), by=by)


def status_counts(rows: DataFrame) -> DataFrame:
    """Rows per status lower-cased and stripped; null statuses left out."""
    return (
        rows.where(F.col("status").isNotNull())
        .groupBy(normalise_text("status").alias("status"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def status_counts_by_sheet(findings: DataFrame) -> DataFrame:
    """The status mix of each sheet: rows per normalised status and their
    share of the sheet's rows."""
    grouped = findings.groupBy("sheet", normalise_text("status").alias("status_norm")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    share = safe_pct(F.col("rows"), F.sum("rows").over(Window.partitionBy("sheet")))
    return grouped.withColumn("share_pct", share)


def filter_options(findings: DataFrame) -> DataFrame:
    """Distinct property and fixture values offered by the view filters."""
    return (
        findings.select("property", "fixture")
        .unpivot([], ["property", "fixture"], "field", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def distinct_keys_across_sheets(normalised: DataFrame) -> DataFrame:
    """Distinct normalised property names and fixtures across every tab
    kind; a missing value is one member."""
    return (
        normalised.select(F.col("propertyname").alias("property"), F.col("fixtures").alias("fixture"))
        .unpivot([], ["property", "fixture"], "field", "value")
        .distinct()
    )


def distinct_channels(telegram_rows: DataFrame) -> DataFrame:
    """Distinct Telegram channel display names as written; a missing name is
    one value."""
    return telegram_rows.select(F.col("channelname").alias("channel_name")).distinct()


def url_removal_flags(findings: DataFrame, key: str = "fixture") -> DataFrame:
    """One row per distinct (key value, url): whether any of its rows is a
    completed takedown.  ``key`` is ``fixture`` or ``property``."""
    if key not in ("fixture", "property"):
        raise ValueError("key must be 'fixture' or 'property'")
    return url_flags(findings, key).select(F.col(key).alias("key_value"), "url", "removed_any")


def social_account_totals(social: DataFrame) -> DataFrame:
    """Per social account: findings, platforms, removed findings, posts and
    mean engagement rate."""
    f = social.where(F.col("account_name").isNotNull()).select(
        "account_name", "domain", "posts", "engagement_rate", is_removed("status").alias("removed")
    )
    return f.groupBy("account_name").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("domain").alias("platforms"),
        F.count_if("removed").alias("removed_findings"),
        sum_or_zero(F.col("posts")).cast("bigint").alias("total_posts"),
        F.avg("engagement_rate").alias("engagement_rate"),
    )


def mobile_app_totals(apps: DataFrame) -> DataFrame:
    """Per pirate app: findings, stores listing it, removed findings and
    total downloads."""
    f = apps.where(F.col("app_name").isNotNull()).select(
        "app_name", "domain", "downloads", is_removed("status").alias("removed")
    )
    return f.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("domain").alias("stores"),
        F.count_if("removed").alias("removed_findings"),
        sum_or_zero(F.col("downloads")).cast("bigint").alias("total_downloads"),
    )


def telegram_channel_audience(telegram: DataFrame) -> DataFrame:
    """Per Telegram channel handle: findings, distinct urls, removed findings,
    urls on suspended channels, summed views, largest subscriber figure and
    first and last sighting."""
    f = telegram.select(
        "domain", "url", "identified_at",
        is_removed("status").alias("removed"),
        (F.col("channel_status") == SUSPENDED).alias("suspended"),
        coerce_number("views").alias("v"),
        coerce_number("subscribers").alias("s"),
    )
    return f.groupBy("domain").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("url").alias("urls"),
        F.count_if("removed").alias("removed_findings"),
        F.count_distinct(F.when(F.col("suspended"), F.col("url"))).alias("suspended_urls"),
        sum_or_zero(F.col("v")).cast("double").alias("views"),
        F.max("s").alias("max_subscribers"),
        F.min("identified_at").alias("first_seen"),
        F.max("identified_at").alias("last_seen"),
    )


def cross_sheet_urls(findings: DataFrame) -> DataFrame:
    """Urls reported in at least two sheets, with the sheets (sorted) and
    their rows.  The sheet set is bounded by the five labels."""
    return (
        findings.where(F.col("url") != "Unknown")
        .groupBy("url")
        .agg(
            F.count_distinct("sheet").alias("sheet_count"),
            F.array_sort(F.collect_set("sheet")).alias("sheets"),
            F.count(F.lit(1)).alias("findings"),
        )
        .where(F.col("sheet_count") >= 2)
    )




def sheet_totals_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return sheet_totals(load_findings(spark, source_dir, flt))


def social_platform_totals_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return platform_totals(load_findings(spark, source_dir, for_sheet(flt, SOCIAL)))


def telegram_channel_totals_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return platform_totals(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)))


def channel_type_counts_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return channel_type_counts(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)))


def status_counts_job(spark: SparkSession, source_dir: str, kind: str = "telegram") -> DataFrame:
    return status_counts(ingest_findings_normalised(spark, source_dir, kind=kind))


def status_counts_by_sheet_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return status_counts_by_sheet(load_findings(spark, source_dir, flt))


def filter_options_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None,
                       telegram_view: bool = False) -> DataFrame:
    """All findings by default; ``telegram_view`` narrows to the filtered
    Telegram rows."""
    scope = for_sheet(flt, TELEGRAM) if telegram_view else None
    return filter_options(load_findings(spark, source_dir, scope))


def distinct_keys_across_sheets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_keys_across_sheets(ingest_findings_normalised(spark, source_dir))


def distinct_channels_job(spark: SparkSession, source_dir: str, property: str | None = None,
                          fixture: str | None = None, start=None, end=None) -> DataFrame:
    from takedown_lens.operators.kpis import filter_normalised

    rows = filter_normalised(ingest_findings_normalised(spark, source_dir, kind="telegram"), property, fixture, start, end)
    return distinct_channels(rows)


def url_removal_flags_job(spark: SparkSession, source_dir: str, key: str = "fixture",
                          flt: FindingsFilter | None = None) -> DataFrame:
    return url_removal_flags(load_findings(spark, source_dir, flt), key)


def social_account_totals_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return social_account_totals(load_findings(spark, source_dir, for_sheet(flt, SOCIAL)))


def mobile_app_totals_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return mobile_app_totals(load_findings(spark, source_dir, for_sheet(flt, MOBILE)))


def telegram_channel_audience_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return telegram_channel_audience(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)))


def cross_sheet_urls_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return cross_sheet_urls(load_findings(spark, source_dir, flt))


# ---------------------------------------------------------------------------
# What the jobs above return, stated as DuckDB SQL over the raw tables.

_R = q.is_removed()


def _platform_totals_sql(sheet: str) -> str:
    return with_findings(
        f"SELECT domain, count(*) AS total_urls, count(*) FILTER (WHERE {_R}) AS removed_count, "
        "row_number() OVER (ORDER BY count(*) DESC, domain) AS rank "
        f"FROM findings WHERE sheet = '{sheet}' GROUP BY domain"
    )


SHEET_TOTALS_SQL = with_findings(
    f"SELECT sheet, count(DISTINCT url) AS total_urls, count(*) FILTER (WHERE {_R}) AS removal_count, "
    "row_number() OVER (ORDER BY count(DISTINCT url) DESC, sheet) AS rank FROM findings GROUP BY sheet"
)
SOCIAL_PLATFORM_TOTALS_SQL = _platform_totals_sql(SOCIAL)
TELEGRAM_CHANNEL_TOTALS_SQL = _platform_totals_sql(TELEGRAM)

CHANNEL_TYPE_COUNTS_SQL = with_findings(
    "SELECT channel_type, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct, "
    "row_number() OVER (ORDER BY count(*) DESC, channel_type) AS rank FROM findings "
    f"WHERE sheet = 'Telegram' AND channel_type IN {q.in_list(CHANNEL_TYPES)} GROUP BY channel_type"
)

STATUS_COUNTS_SQL = with_normalised(
    f"SELECT {q.normalise_text('status')} AS status, count(*) AS rows FROM normalised "
    "WHERE sheet = 'telegram' AND status IS NOT NULL GROUP BY 1"
)

STATUS_COUNTS_BY_SHEET_SQL = with_findings(
    f"SELECT sheet, {q.normalise_text('status')} AS status_norm, count(*) AS rows, "
    "100.0 * count(*) / sum(count(*)) OVER (PARTITION BY sheet) AS share_pct FROM findings GROUP BY 1, 2"
)

FILTER_OPTIONS_SQL = with_findings(
    "SELECT DISTINCT 'property' AS field, property AS value FROM findings "
    "UNION SELECT DISTINCT 'fixture', fixture FROM findings"
)

DISTINCT_KEYS_ACROSS_SHEETS_SQL = with_normalised(
    "SELECT DISTINCT 'property' AS field, propertyname AS value FROM normalised "
    "UNION SELECT DISTINCT 'fixture', fixtures FROM normalised"
)

DISTINCT_CHANNELS_SQL = with_normalised(
    "SELECT DISTINCT channelname AS channel_name FROM normalised WHERE sheet = 'telegram'"
)

URL_REMOVAL_FLAGS_SQL = with_findings(
    f"SELECT fixture AS key_value, url, bool_or({_R}) AS removed_any FROM findings GROUP BY fixture, url"
)

SOCIAL_ACCOUNT_TOTALS_SQL = with_findings(
    "SELECT account_name, count(*) AS findings, count(DISTINCT domain) AS platforms, "
    f"count(*) FILTER (WHERE {_R}) AS removed_findings, CAST(coalesce(sum(posts), 0) AS BIGINT) AS total_posts, "
    "avg(engagement_rate) AS engagement_rate FROM findings "
    "WHERE sheet = 'SocialMediaPlatforms' AND account_name IS NOT NULL GROUP BY account_name"
)

MOBILE_APP_TOTALS_SQL = with_findings(
    "SELECT app_name, count(*) AS findings, count(DISTINCT domain) AS stores, "
    f"count(*) FILTER (WHERE {_R}) AS removed_findings, "
    "CAST(coalesce(sum(downloads), 0) AS BIGINT) AS total_downloads FROM findings "
    "WHERE sheet = 'MobileApplications' AND app_name IS NOT NULL GROUP BY app_name"
)

TELEGRAM_CHANNEL_AUDIENCE_SQL = with_findings(
    "SELECT domain, count(*) AS findings, count(DISTINCT url) AS urls, "
    f"count(*) FILTER (WHERE {_R}) AS removed_findings, "
    "count(DISTINCT CASE WHEN channel_status = 'Suspended' THEN url END) AS suspended_urls, "
    f"CAST(coalesce(sum({q.coerce_number('views')}), 0) AS DOUBLE) AS views, "
    f"max({q.coerce_number('subscribers')}) AS max_subscribers, "
    "min(identified_at) AS first_seen, max(identified_at) AS last_seen "
    "FROM findings WHERE sheet = 'Telegram' GROUP BY domain"
)

CROSS_SHEET_URLS_SQL = with_findings(
    "SELECT url, count(DISTINCT sheet) AS sheet_count, list_sort(list(DISTINCT sheet)) AS sheets, "
    "count(*) AS findings FROM findings WHERE url <> 'Unknown' GROUP BY url HAVING count(DISTINCT sheet) >= 2"
)
