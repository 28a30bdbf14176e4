"""Headline figures for every choice of sheet, property and month at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import any_removed, month_start, safe_pct
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings

FILTERS = ("sheet", "property", "month")
COUNTED = {"fixture": "fixtures", "url": "urls", "domain": "domains"}
# Every choice of filters begins one of these orders, so three sorts serve all eight.
ORDERS = {
    ("sheet", "property", "month"): (0, 1, 2, 3),
    ("property", "month", "sheet"): (1, 2),
    ("month", "sheet", "property"): (1, 2),
}


def summary_kpi_cube(findings: DataFrame) -> DataFrame:
    """One row per combination of ``sheet``, ``property`` and ``month`` that has
    findings, each being one value or all (null): findings, exact distinct
    fixtures, urls and domains, urls with a completed takedown, and their share.

    The rows of a value (say, of one url) are first summed per combination of all
    three, then brought together once.  There the first row of each value under each
    choice of filters is marked along sorted rows, and only marked rows are counted:
    no table of all values under all choices is kept in memory.
    """
    month = month_start("identified_at").alias("month")
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in COUNTED]))
    summed = (
        findings.select("sheet", "property", month, "status", values.alias("counted"))
        .select(*FILTERS, "status", "counted.*")
        .groupBy("field", "value", *FILTERS)
        .agg(F.count(F.lit(1)).alias("findings"), any_removed("status").alias("removed"))
    )
    # Bit ``i`` of ``firsts`` marks a value's first row under choice ``i``, and that of
    # ``takedowns`` tells whether any of its rows there is removed.
    marked = summed.repartition("field", "value").withColumns({"firsts": F.lit(0), "takedowns": F.lit(0)})
    choices = []
    for order, lengths in ORDERS.items():
        for length in lengths:
            chosen, bit = order[:length], 1 << len(choices)
            alike = Window.partitionBy("field", "value", *chosen).orderBy(*(order[length:] or order))
            all_alike = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            marked = marked.withColumns({
                "firsts": F.col("firsts") + F.when(F.row_number().over(alike) == 1, bit).otherwise(0),
                "takedowns": F.col("takedowns") + F.when(F.bool_or("removed").over(all_alike), bit).otherwise(0),
            })
            choices.append(F.struct(
                F.lit(bit).alias("choice"), (F.col("firsts").bitwiseAND(bit) > 0).alias("first"),
                (F.col("takedowns").bitwiseAND(bit) > 0).alias("removed"),
                *[(F.col(n) if n in chosen else F.lit(None).cast(t)).alias(n) for n, t in zip(FILTERS, ("string", "string", "date"))],
            ))
    is_url = F.col("field") == "url"
    return (
        marked.select("field", "findings", F.explode(F.array(*choices)).alias("of"))
        .select("field", "findings", "of.*")
        .groupBy("choice", *FILTERS)
        .agg(
            F.sum(F.when(is_url, F.col("findings"))).alias("findings"),
            *[F.count_if(F.col("first") & (F.col("field") == name)).alias(count) for name, count in COUNTED.items()],
            F.count_if(F.col("first") & is_url & F.col("removed")).alias("removed_urls"),
        )
        .select(*FILTERS, "findings", *COUNTED.values(), "removed_urls", safe_pct(F.col("removed_urls"), F.col("urls")).alias("removal_pct"))
    )


def summary_kpi_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_kpi_cube(stored_findings(spark, source_dir))


# What the job returns, as DuckDB SQL over the raw tables.
SUMMARY_KPI_CUBE_SQL = with_findings(
    "SELECT sheet, property, month, count(*) AS findings, count(DISTINCT fixture) AS fixtures, "
    "count(DISTINCT url) AS urls, count(DISTINCT domain) AS domains, "
    f"count(DISTINCT url) FILTER (WHERE {q.is_removed()}) AS removed_urls, "
    f"100.0 * count(DISTINCT url) FILTER (WHERE {q.is_removed()}) / count(DISTINCT url) AS removal_pct "
    f"FROM (SELECT *, {q.month_start('identified_at')} AS month FROM findings) GROUP BY CUBE (sheet, property, month) "
    "HAVING count(*) > 0"
)
