"""Top-k rankings: fixtures, properties, sites, channels and views.

Every ranking orders by its measure descending, then by key ascending, so
ties are deterministic; ``k`` is a parameter with the dashboard's default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import coerce_number, sum_or_zero
from takedown_lens.operators.common import share_of_total, top_k, url_flags
from takedown_lens.operators.filters import FindingsFilter, for_sheet
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.schema import TELEGRAM
from takedown_lens.sources.ingest import load_findings
from takedown_lens.sources.ingest_sql import with_findings


def url_counts(findings: DataFrame, *keys: str) -> DataFrame:
    """Per key: distinct urls and how many of them have a completed takedown
    within that key.  Two-level aggregation: (keys, url) flags first, then
    counts per key."""
    return url_flags(findings, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_urls"),
        F.count_if("removed_any").alias("removal_count"),
    )


def top_by_urls(findings: DataFrame, key: str, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` values of ``key`` with most distinct urls, with removed urls;
    separately for each value of ``by``, as in all rankings here."""
    counts = url_counts(findings, *by, key)
    return top_k(counts, k, F.col("total_urls").desc(), F.col(key).asc(), by=by).select(
        *by, key, "total_urls", "removal_count", "rank"
    )


def top_fixtures(findings: DataFrame, k: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    return top_by_urls(findings, "fixture", k, by)


def top_properties(findings: DataFrame, k: int = 5) -> DataFrame:
    return top_by_urls(findings, "property", k)


def top_domains(findings: DataFrame, k: int = 10) -> DataFrame:
    return top_by_urls(findings, "domain", k)


def telegram_top_fixtures(telegram: DataFrame, k: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """Fixtures with most distinct urls among Telegram findings."""
    counts = telegram.groupBy(*by, "fixture").agg(F.count_distinct("url").alias("total_urls"))
    return top_k(counts, k, F.col("total_urls").desc(), F.col("fixture").asc(), by=by)


def top_channels_by_subscribers(telegram: DataFrame, k: int = 10, fixture: str | None = None,
                                by: tuple[str, ...] = ()) -> DataFrame:
    """Channels with the largest summed subscribers, summed per finding;
    non-numeric texts count 0, so such a channel still ranks."""
    if fixture is not None:
        telegram = telegram.where(F.col("fixture") == F.lit(fixture))
    counts = telegram.groupBy(*by, "domain").agg(
        sum_or_zero(coerce_number("subscribers")).cast("double").alias("total_subscribers")
    )
    return top_k(counts, k, F.col("total_subscribers").desc(), F.col("domain").asc(), by=by)


def top_fixtures_by_views(telegram: DataFrame, k: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """Fixtures with most summed numeric views, each with its share of the
    returned fixtures' views; fixtures with no numeric view are absent."""
    counts = (
        telegram.select(*by, "fixture", coerce_number("views").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy(*by, "fixture")
        .agg(F.sum("v").alias("views"))
    )
    top = top_k(counts, k, F.col("views").desc(), F.col("fixture").asc(), by=by)
    return top.select(*by, "fixture", "views", share_of_total(F.col("views"), by).alias("share_pct"), "rank")


def top_fixtures_per_property(findings: DataFrame, k: int = 5) -> DataFrame:
    """Within each property, its ``k`` fixtures with most distinct urls.  The
    window runs over one row per (property, fixture), never raw findings."""
    return top_fixtures(findings, k, by=("property",))



def top_fixtures_job(spark: SparkSession, source_dir: str, k: int = 5, flt: FindingsFilter | None = None) -> DataFrame:
    return top_fixtures(load_findings(spark, source_dir, flt), k)


def top_properties_job(spark: SparkSession, source_dir: str, k: int = 5, flt: FindingsFilter | None = None) -> DataFrame:
    return top_properties(load_findings(spark, source_dir, flt), k)


def top_domains_job(spark: SparkSession, source_dir: str, k: int = 10, flt: FindingsFilter | None = None) -> DataFrame:
    return top_domains(load_findings(spark, source_dir, flt), k)


def telegram_top_fixtures_job(spark: SparkSession, source_dir: str, k: int = 5,
                              flt: FindingsFilter | None = None) -> DataFrame:
    return telegram_top_fixtures(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)), k)


def top_channels_by_subscribers_job(spark: SparkSession, source_dir: str, k: int = 10,
                                    fixture: str | None = None) -> DataFrame:
    return top_channels_by_subscribers(load_findings(spark, source_dir, for_sheet(None, TELEGRAM)), k, fixture)


def top_fixtures_by_views_job(spark: SparkSession, source_dir: str, k: int = 5,
                              flt: FindingsFilter | None = None) -> DataFrame:
    return top_fixtures_by_views(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)), k)


def top_fixtures_per_property_job(spark: SparkSession, source_dir: str, k: int = 5,
                                  flt: FindingsFilter | None = None) -> DataFrame:
    return top_fixtures_per_property(load_findings(spark, source_dir, flt), k)


# ---------------------------------------------------------------------------
# What the jobs above return, stated as DuckDB SQL over the raw tables.

_R = q.is_removed()


def _top_by_urls_sql(key: str, k: int) -> str:
    return with_findings(
        f"SELECT {key}, total_urls, removal_count, row_number() OVER (ORDER BY total_urls DESC, {key}) AS rank "
        "FROM (SELECT {key}, count(*) AS total_urls, count(*) FILTER (WHERE r) AS removal_count FROM "
        f"(SELECT {key}, url, bool_or({_R}) AS r FROM findings GROUP BY {key}, url) GROUP BY {key}) "
        f"QUALIFY rank <= {k}".replace("{key}", key)
    )


TOP_FIXTURES_SQL = _top_by_urls_sql("fixture", 5)
TOP_PROPERTIES_SQL = _top_by_urls_sql("property", 5)
TOP_DOMAINS_SQL = _top_by_urls_sql("domain", 10)

TELEGRAM_TOP_FIXTURES_SQL = with_findings(
    "SELECT fixture, count(DISTINCT url) AS total_urls, "
    "row_number() OVER (ORDER BY count(DISTINCT url) DESC, fixture) AS rank "
    "FROM findings WHERE sheet = 'Telegram' GROUP BY fixture QUALIFY rank <= 5"
)

TOP_CHANNELS_BY_SUBSCRIBERS_SQL = with_findings(
    f"SELECT domain, CAST(coalesce(sum({q.coerce_number('subscribers')}), 0) AS DOUBLE) AS total_subscribers, "
    f"row_number() OVER (ORDER BY coalesce(sum({q.coerce_number('subscribers')}), 0) DESC, domain) AS rank "
    "FROM findings WHERE sheet = 'Telegram' GROUP BY domain QUALIFY rank <= 10"
)

TOP_FIXTURES_BY_VIEWS_SQL = with_findings(
    f"SELECT fixture, views, {q.safe_pct('views', 'sum(views) OVER ()')} AS share_pct, rank FROM "
    "(SELECT fixture, sum(v) AS views, row_number() OVER (ORDER BY sum(v) DESC, fixture) AS rank "
    f"FROM (SELECT fixture, {q.coerce_number('views')} AS v FROM findings WHERE sheet = 'Telegram') "
    "WHERE v IS NOT NULL GROUP BY fixture QUALIFY rank <= 5)"
)

TOP_FIXTURES_PER_PROPERTY_SQL = with_findings(
    "SELECT property, fixture, total_urls, removal_count, "
    "row_number() OVER (PARTITION BY property ORDER BY total_urls DESC, fixture) AS rank FROM "
    "(SELECT property, fixture, count(*) AS total_urls, count(*) FILTER (WHERE r) AS removal_count FROM "
    f"(SELECT property, fixture, url, bool_or({_R}) AS r FROM findings GROUP BY property, fixture, url) "
    "GROUP BY property, fixture) QUALIFY rank <= 5"
)
