"""Pirated links that are still up at every month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import duckdb_sql as q
from takedown_lens.functions import is_removed, month_start, normalise_text
from takedown_lens.operators.trends import fill_months
from takedown_lens.schema import UNKNOWN
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings

MOVES = ["found_live", "found_down", "taken_down", "returned"]


def live_links_by_month(findings: DataFrame) -> DataFrame:
    """Per property and month, from its first to its last: links live at the
    month's end, and those that came, went down or returned in the month.

    A link is down while its latest finding is a completed takedown; of findings
    at the same time one takedown is enough.  Rows are combined to one state per
    link and month before links are followed through the months.
    """
    state = F.max(F.struct("identified_at", "removed"))["removed"]
    states = (
        findings.where(F.col("url") != UNKNOWN)
        .select(normalise_text("property").alias("property"), "url", "identified_at",
                month_start("identified_at").alias("month"), is_removed("status").alias("removed"))
        .groupBy("property", "url", "month").agg(state.alias("down"))
        .withColumn("was_down", F.lag("down").over(Window.partitionBy("property", "url").orderBy("month")))
    )
    down, was_down = F.col("down"), F.col("was_down")
    moves = states.groupBy("property", "month").agg(
        F.count_if(was_down.isNull() & ~down).alias("found_live"),
        F.count_if(was_down.isNull() & down).alias("found_down"),
        F.count_if(~was_down & down).alias("taken_down"),
        F.count_if(was_down & ~down).alias("returned"),
    )
    live = F.sum(F.col("found_live") + F.col("returned") - F.col("taken_down")).over(Window.partitionBy("property").orderBy("month"))
    return fill_months(moves, MOVES, "property").select("property", "month", live.alias("live"), *MOVES)


def live_links_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return live_links_by_month(stored_findings(spark, source_dir))


# What the job returns, as DuckDB SQL over the raw tables: the state of every
# link is looked up anew at the end of every month.
LIVE_LINKS_BY_MONTH_SQL = with_findings(
    "SELECT property, month, count(*) FILTER (WHERE NOT down) AS live, "
    "count(*) FILTER (WHERE was_down IS NULL AND NOT down) AS found_live, count(*) FILTER (WHERE was_down IS NULL AND down) AS found_down, "
    "count(*) FILTER (WHERE NOT was_down AND down) AS taken_down, count(*) FILTER (WHERE was_down AND NOT down) AS returned "
    "FROM (SELECT *, lag(down) OVER (PARTITION BY property, url ORDER BY month) AS was_down FROM ends) GROUP BY property, month",
    ("sightings", f"SELECT {q.normalise_text('property')} AS property, url, identified_at, bool_or({q.is_removed()}) AS removed "
     "FROM findings WHERE url <> 'Unknown' GROUP BY ALL"),
    ("months", "SELECT property, CAST(unnest(generate_series(date_trunc('month', min(identified_at)), "
     "date_trunc('month', max(identified_at)), INTERVAL 1 MONTH)) AS DATE) AS month FROM sightings GROUP BY property"),
    ("ends", "SELECT m.property, m.month, s.url, arg_max(s.removed, s.identified_at) AS down FROM months m JOIN sightings s "
     "ON s.property = m.property AND s.identified_at < m.month + INTERVAL 1 MONTH GROUP BY ALL"),
)
