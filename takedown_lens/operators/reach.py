"""The Telegram audience that a competition's pirated links reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import coerce_number, is_removed, normalise_text, strip_text
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.schema import TELEGRAM, UNKNOWN
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings

GROUPED_NUMBER = r"^\d{1,3}(,\d{3})+$"
SHORTENED_NUMBER = r"^(\d+(?:\.\d+)?)([KkMm])$"


def read_audience(text: str) -> Column:
    """An audience figure as typed: a plain number, one with grouped thousands
    (``12,424``), or one in thousands or millions (``2.3K``, ``1M``); else null."""
    typed = strip_text(text)
    unit = F.regexp_extract(typed, SHORTENED_NUMBER, 2)
    # Written with an exponent, the number is rounded once, when it is read.
    shortened = F.concat(F.regexp_extract(typed, SHORTENED_NUMBER, 1), F.when(F.upper(unit) == "K", "e3").otherwise("e6"))
    return (
        F.when(typed.rlike(GROUPED_NUMBER), F.replace(typed, F.lit(","), F.lit("")).try_cast("double"))
        .when(typed.rlike(SHORTENED_NUMBER), shortened.try_cast("double"))
        .otherwise(coerce_number(text))
    )


def telegram_reach_by_property(telegram: DataFrame) -> DataFrame:
    """Per property, lower-cased and stripped: its channels, those without a
    readable audience, the summed audience of the others, and the part of it on
    channels that had a completed takedown for this property.

    A channel counts once, with its latest readable figure in any property.  Rows
    are combined per channel and property first, so a busy channel is a few rows
    by the time its figures are compared.
    """
    figure = F.struct(F.col("identified_at"), F.col("audience"))
    channels = (
        telegram.where(F.col("domain") != UNKNOWN)
        .select(normalise_text("property").alias("property"), "domain", "identified_at",
                is_removed("status").alias("removed"), read_audience("subscribers").alias("audience"))
        .groupBy("domain", "property")
        .agg(F.bool_or("removed").alias("removed"), F.max(F.when(F.col("audience").isNotNull(), figure)).alias("latest"))
    )
    audience = F.max("latest").over(Window.partitionBy("domain"))["audience"]
    return channels.select("property", "removed", audience.alias("audience")).groupBy("property").agg(
        F.count(F.lit(1)).alias("channels"),
        F.count_if(F.col("audience").isNull()).alias("unread_channels"),
        F.coalesce(F.sum("audience"), F.lit(0.0)).alias("reach"),
        F.coalesce(F.sum(F.when(F.col("removed"), F.col("audience"))), F.lit(0.0)).alias("impacted_reach"),
    )


def telegram_reach_by_property_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return telegram_reach_by_property(stored_findings(spark, source_dir).where(F.col("sheet") == TELEGRAM))


_TYPED = q.strip_text("subscribers")
# What the job returns, as DuckDB SQL over the raw tables.
TELEGRAM_REACH_BY_PROPERTY_SQL = with_findings(
    "SELECT property, count(*) AS channels, count(*) - count(audience) AS unread_channels, coalesce(sum(audience), 0) AS reach, "
    "coalesce(sum(audience) FILTER (WHERE removed), 0) AS impacted_reach "
    "FROM (SELECT property, domain, bool_or(removed) AS removed FROM posts GROUP BY ALL) LEFT JOIN "
    "(SELECT domain, first(audience ORDER BY identified_at DESC, audience DESC) AS audience FROM posts "
    "WHERE audience IS NOT NULL GROUP BY domain) USING (domain) GROUP BY property",
    ("posts", f"SELECT {q.normalise_text('property')} AS property, domain, identified_at, {q.is_removed()} AS removed, "
     f"CASE WHEN regexp_full_match({_TYPED}, '[0-9]{{1,3}}(,[0-9]{{3}})+') THEN CAST(replace({_TYPED}, ',', '') AS DOUBLE) "
     f"WHEN regexp_full_match({_TYPED}, '[0-9]+([.][0-9]+)?[KkMm]') THEN "
     f"CAST({_TYPED}[:-2] || CASE lower({_TYPED}[-1]) WHEN 'k' THEN 'e3' ELSE 'e6' END AS DOUBLE) "
     f"ELSE {q.coerce_number('subscribers')} END AS audience FROM findings WHERE sheet = 'Telegram' AND domain <> 'Unknown'"),
)
