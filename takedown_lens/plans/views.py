"""Dashboard view refreshes.

On a filter change a view recomputes all of its datasets from the filtered
findings.  Each dataset is an ordinary lazy DataFrame; ``view_payload``
turns a view into one DataFrame of (dataset, row as JSON) rows, so a
client fetches the whole refresh with one job.  The jobs read the stored
findings, so every branch is a pruned, pushed-down scan of the sheet
partitions it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.operators.breakdowns import channel_type_counts, platform_totals, sheet_totals
from takedown_lens.operators.filters import FindingsFilter, filtered_findings
from takedown_lens.operators.kpis import social_highlights, summary_kpis, telegram_kpis
from takedown_lens.operators.rankings import (
    telegram_top_fixtures,
    top_channels_by_subscribers,
    top_fixtures,
    top_fixtures_by_views,
    top_properties,
)
from takedown_lens.operators.trends import matchday_totals, monthly_trend
from takedown_lens.plans.measures import all_measures, as_measures
from takedown_lens.schema import SOCIAL, TELEGRAM
from takedown_lens.session import default_output_dir
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.versioned import commit, new_version, version_path, write_counted


def summary_view(findings: DataFrame, flt: FindingsFilter | None = None) -> dict[str, DataFrame]:
    """The all-sheet view: KPI row, sheet totals, top fixtures, monthly
    trend, social platforms and highlights, matchday totals, detail rows."""
    rows = filtered_findings(findings, flt)
    social = platform_totals(rows.where(F.col("sheet") == SOCIAL))
    return {
        "kpis": summary_kpis(rows),
        "sheet_totals": sheet_totals(rows),
        "top_fixtures": top_fixtures(rows),
        "monthly_trend": monthly_trend(rows),
        "social_platforms": social,
        "social_highlights": social_highlights(social),
        "matchday_totals": matchday_totals(rows),
        "detail": rows,
    }


def telegram_view(findings: DataFrame, flt: FindingsFilter | None = None) -> dict[str, DataFrame]:
    """The Telegram view: KPI row, top fixtures, top properties, top
    channels, monthly trend, views donut, channel types, detail rows."""
    rows = filtered_findings(findings, (flt or FindingsFilter()).with_sheet(TELEGRAM))
    return {
        "kpis": telegram_kpis(rows),
        "top_fixtures": telegram_top_fixtures(rows),
        "top_properties": top_properties(rows),
        "top_channels": top_channels_by_subscribers(rows),
        "monthly_trend": monthly_trend(rows),
        "views_donut": top_fixtures_by_views(rows),
        "channel_types": channel_type_counts(rows),
        "detail": rows,
    }


def view_payload(datasets: dict[str, DataFrame]) -> DataFrame:
    """All datasets of a view as (dataset, row) with each row as JSON."""
    parts = [
        df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def summary_view_refresh_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return view_payload(summary_view(stored_findings(spark, source_dir), flt))


def telegram_view_refresh_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return view_payload(telegram_view(stored_findings(spark, source_dir), flt))


# The datasets of both views by the names of their jobs; the detail rows are
# written, not returned.
VIEW_DATASETS = {
    "summary": {
        "kpis": "summary_kpis", "sheet_totals": "sheet_totals", "top_fixtures": "top_fixtures",
        "monthly_trend": "monthly_trend", "social_platforms": "social_platform_totals",
        "social_highlights": "social_highlights", "matchday_totals": "matchday_totals",
    },
    "telegram": {
        "kpis": "telegram_kpis", "top_fixtures": "telegram_top_fixtures", "top_properties": "top_properties",
        "top_channels": "top_channels_by_subscribers", "monthly_trend": "telegram_monthly_trend",
        "views_donut": "top_fixtures_by_views", "channel_types": "channel_type_counts",
    },
}


def refresh_views(findings: DataFrame, output_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    """Every figure of both views over stored findings, as ``(view, dataset,
    position, label, measure, value)``.

    Each view's detail rows are written as the new current version of
    ``<output_dir>/<view>``; dataset ``detail_rows`` says how many there are.  Each
    figure scans only its own columns, and the Telegram view only its partition.
    """
    spark = findings.sparkSession
    payload = []
    for view, datasets in (("summary", summary_view(findings, flt)), ("telegram", telegram_view(findings, flt))):
        path, version = f"{output_dir.rstrip('/')}/{view}", new_version()
        written = write_counted(datasets.pop("detail"), version_path(path, version))
        commit(spark, path, version)
        figures = all_measures({VIEW_DATASETS[view][name]: table for name, table in datasets.items()})
        detail = as_measures("detail_rows", spark.range(1).select(F.lit(written["rows"]).alias("rows")))
        payload.append(figures.unionByName(detail).select(F.lit(view).alias("view"), "*"))
    return reduce(DataFrame.unionByName, payload)


def view_refresh_over_stored_findings_job(
    spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None, output_dir: str | None = None
) -> DataFrame:
    """``refresh_views`` over the findings that the ingest stored last."""
    return refresh_views(stored_findings(spark, source_dir), output_dir or default_output_dir(spark, source_dir, "views"), flt)
