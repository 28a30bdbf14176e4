"""Origin streams that probably feed the pirate sites of a match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import duckdb_sql as q
from takedown_lens.functions import normalise_text, site_name
from takedown_lens.schema import SHEET_LABELS
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings

SITES, ORIGINS = SHEET_LABELS[:2]
WINDOW_HOURS = 24
MISSING = "unknown"


def nearest_origins(moments: DataFrame, origins: DataFrame, hours: int) -> DataFrame:
    """The ``origin`` nearest in time to each ``(fixture, identified_at)`` of
    ``moments``, before or after, at most ``hours`` away; ties go to the smallest.

    Time is cut into spans of ``hours``.  An origin is laid into its own span and
    both neighbours, so all that a moment can reach lies in the moment's span.
    Both sides hold each moment of a fixture once: a span's size is bounded by its
    length, however many rows a popular match has.
    """
    span = F.expr(f"INTERVAL {int(hours)} HOUR")
    start = lambda length: F.window("identified_at", f"{length} hours", f"{hours} hours")["start"]
    asked = moments.select("fixture", "identified_at", start(hours).alias("span"), F.lit(None).cast("string").alias("origin"))
    offered = origins.groupBy("fixture", "identified_at").agg(F.min("domain").alias("origin")).select(
        "fixture", "identified_at", (start(3 * hours) + span).alias("span"), "origin"
    )
    found = F.when(F.col("origin").isNotNull(), F.struct("identified_at", "origin"))
    reach = Window.partitionBy("fixture", "span")
    both = (
        asked.unionByName(offered)
        .withColumn("before", F.last(found, ignorenulls=True).over(reach.orderBy("identified_at")))
        .withColumn("after", F.last(found, ignorenulls=True).over(reach.orderBy(F.desc("identified_at"))))
        .where("origin IS NULL")
    )
    time, before, after = F.col("identified_at"), F.col("before"), F.col("after")
    nearest = F.least(
        F.when(before.isNotNull(), F.struct((time - before["identified_at"]).alias("away"), before["origin"].alias("origin"))),
        F.when(after.isNotNull(), F.struct((after["identified_at"] - time).alias("away"), after["origin"].alias("origin"))),
    )
    return both.select("fixture", "identified_at", nearest.alias("nearest")).where(F.col("nearest.away") <= span).select(
        "fixture", "identified_at", "nearest.origin"
    )


def likely_origins(findings: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Per origin stream: the findings, urls, sites and fixtures of the pirate sites
    that it probably feeds.

    A site's finding goes to the origin reported nearest in time for the same
    fixture, at most ``hours`` away; those without one are counted under null.
    """
    rows = findings.select(
        "sheet", normalise_text("fixture").alias("fixture"), site_name("domain").alias("domain"), "url", "identified_at"
    ).where(F.col("fixture") != MISSING)
    sites = rows.where(F.col("sheet") == SITES)
    origins = rows.where((F.col("sheet") == ORIGINS) & (F.col("domain") != MISSING))
    nearest = nearest_origins(sites.select("fixture", "identified_at").distinct(), origins, hours)
    return sites.join(nearest, ["fixture", "identified_at"], "left").groupBy("origin").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct("domain").alias("sites"),
        F.count_distinct("fixture").alias("fixtures"),
    )


def likely_origins_job(spark: SparkSession, source_dir: str, hours: int = WINDOW_HOURS) -> DataFrame:
    return likely_origins(stored_findings(spark, source_dir), hours)


# What the job returns by default, as DuckDB SQL over the raw tables: each
# moment is compared with all origins of its fixture.
LIKELY_ORIGINS_SQL = with_findings(
    "SELECT origin, count(*) AS findings, count(DISTINCT url) AS urls, count(DISTINCT domain) AS sites, count(DISTINCT fixture) AS fixtures "
    "FROM sites LEFT JOIN nearest USING (fixture, identified_at) GROUP BY origin",
    ("cleaned", f"SELECT sheet, {q.normalise_text('fixture')} AS fixture, {q.site_name('domain')} AS domain, url, identified_at FROM findings "
     f"WHERE {q.normalise_text('fixture')} <> 'unknown'"),
    ("sites", "SELECT * FROM cleaned WHERE sheet = 'Infringing_urls'"),
    ("origins", "SELECT DISTINCT fixture, identified_at, domain FROM cleaned WHERE sheet = 'Source_urls' AND domain <> 'unknown'"),
    ("nearest", "SELECT s.fixture, s.identified_at, o.domain AS origin FROM (SELECT DISTINCT fixture, identified_at FROM sites) s JOIN origins o "
     "ON o.fixture = s.fixture AND o.identified_at BETWEEN s.identified_at - INTERVAL 24 HOUR AND s.identified_at + INTERVAL 24 HOUR "
     "QUALIFY row_number() OVER (PARTITION BY s.fixture, s.identified_at "
     "ORDER BY abs(epoch_us(o.identified_at) - epoch_us(s.identified_at)), o.domain) = 1"),
)
