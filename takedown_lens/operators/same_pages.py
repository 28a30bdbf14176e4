"""Pages that are reported under several urls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import duckdb_sql as q
from takedown_lens.functions import is_removed
from takedown_lens.schema import UNKNOWN
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings

WEB_ADDRESS = "^[hH][tT][tT][pP][sS]?://"
# Names of query parts that only tell where a visitor came from.
TRACKING_PART = "^(?:[rR][eE][fF]|[uU][tT][mM]_[^=]*)(?:=|$)"


def page_of(url: Column) -> Column:
    """The page behind a web address: without scheme, fragment, leading ``www.``
    and tracking parts, its host in lower case.  Any other text is its own page."""
    address = F.substring_index(F.regexp_replace(url, WEB_ADDRESS, ""), "#", 1)
    host = F.regexp_extract(address, "^[^/?]*", 0)
    rest = F.substr(address, F.char_length(host) + 1)
    path = F.substring_index(rest, "?", 1)
    parts = F.filter(
        F.split(F.substr(rest, F.char_length(path) + 2), "&"), lambda part: (part != "") & ~part.rlike(TRACKING_PART)
    )
    query = F.when(F.size(parts) > 0, F.concat(F.lit("?"), F.array_join(parts, "&"))).otherwise("")
    page = F.concat(F.regexp_replace(F.lower(host), "^www[.]", ""), path, query)
    return F.when(url.rlike(WEB_ADDRESS), page).otherwise(url)


def same_page_urls(findings: DataFrame) -> DataFrame:
    """Per page with two or more urls: the urls, those with a completed takedown,
    and the findings, to see which pages are only partly taken down."""
    urls = findings.where(F.col("url") != UNKNOWN).select("url", is_removed("status").alias("removed")).groupBy("url").agg(
        F.bool_or("removed").alias("removed"), F.count(F.lit(1)).alias("findings")
    )
    return urls.groupBy(page_of(F.col("url")).alias("page")).agg(
        F.count(F.lit(1)).alias("urls"), F.count_if("removed").alias("removed_urls"), F.sum("findings").alias("findings")
    ).where(F.col("urls") > 1)


def same_page_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return same_page_urls(stored_findings(spark, source_dir))


# What the job returns, as DuckDB SQL over the raw tables.
SAME_PAGE_URLS_SQL = with_findings(
    f"SELECT page, count(DISTINCT url) AS urls, count(DISTINCT url) FILTER (WHERE {q.is_removed()}) AS removed_urls, count(*) AS findings "
    "FROM pages GROUP BY page HAVING count(DISTINCT url) > 1",
    ("addresses", "SELECT *, regexp_matches(url, '^(?i)https?://') AS web, "
     "split_part(regexp_replace(url, '^(?i)https?://', ''), '#', 1) AS address FROM findings WHERE url <> 'Unknown'"),
    ("split", "SELECT *, regexp_extract(address, '^[^/?]*') AS host, address[length(regexp_extract(address, '^[^/?]*')) + 1:] AS rest FROM addresses"),
    ("parted", "SELECT *, list_filter(string_split(CASE WHEN contains(rest, '?') THEN rest[position('?' IN rest) + 1:] ELSE '' END, '&'), "
     "lambda p: p <> '' AND lower(split_part(p, '=', 1)) <> 'ref' AND NOT starts_with(lower(split_part(p, '=', 1)), 'utm_')) AS parts FROM split"),
    ("pages", "SELECT url, status, CASE WHEN web THEN regexp_replace(lower(host), '^www\\.', '') || split_part(rest, '?', 1) || "
     "CASE WHEN len(parts) > 0 THEN '?' || array_to_string(parts, '&') ELSE '' END ELSE url END AS page FROM parted"),
)
