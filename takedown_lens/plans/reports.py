"""The report: eleven datasets computed from the unfiltered findings.

Each dataset reads only its own columns of the stored findings.  All are written
as Parquet, together one new version of the report folder that replaces the
previous report for readers (nothing is deleted).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.operators.breakdowns import channel_type_counts, platform_totals, sheet_totals
from takedown_lens.operators.rankings import (
    telegram_top_fixtures,
    top_channels_by_subscribers,
    top_fixtures,
    top_fixtures_by_views,
    top_properties,
)
from takedown_lens.operators.trends import matchday_totals, monthly_trend
from takedown_lens.schema import SOCIAL, TELEGRAM
from takedown_lens.session import default_output_dir
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.versioned import commit, latest_path, new_version, version_path, write_together

REPORT_DATASETS = (
    "sheet_totals",
    "top_fixtures",
    "monthly_trend",
    "social_platform_totals",
    "matchday_totals",
    "telegram_top_fixtures",
    "top_properties",
    "top_channels_by_subscribers",
    "telegram_monthly_trend",
    "top_fixtures_by_views",
    "channel_type_counts",
)


def report_tables(findings: DataFrame) -> dict[str, DataFrame]:
    """The eleven report datasets, in report order.  Top properties are
    ranked over all sheets here, unlike the Telegram view."""
    telegram = findings.where(F.col("sheet") == TELEGRAM)
    return {
        "sheet_totals": sheet_totals(findings),
        "top_fixtures": top_fixtures(findings),
        "monthly_trend": monthly_trend(findings),
        "social_platform_totals": platform_totals(findings.where(F.col("sheet") == SOCIAL)),
        "matchday_totals": matchday_totals(findings),
        "telegram_top_fixtures": telegram_top_fixtures(telegram),
        "top_properties": top_properties(findings),
        "top_channels_by_subscribers": top_channels_by_subscribers(telegram),
        "telegram_monthly_trend": monthly_trend(telegram),
        "top_fixtures_by_views": top_fixtures_by_views(telegram),
        "channel_type_counts": channel_type_counts(telegram),
    }


def write_report(findings: DataFrame, output_dir: str) -> dict[str, str]:
    """Compute the report from ``findings`` and write its eleven tables as one
    new version of ``output_dir``, committed once all are written, so
    readers switch from the previous report to this one at once.  Returns
    the folders written."""
    version = new_version()
    folder = version_path(output_dir, version)
    written = write_together(report_tables(findings), folder)
    commit(findings.sparkSession, output_dir, version)
    return {name: f"{folder}/{name}" for name in written}


def current_report(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Folders of the tables of the current report (empty before the first)."""
    folder = latest_path(spark, output_dir)
    return {} if folder is None else {name: f"{folder}/{name}" for name in REPORT_DATASETS}


def read_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """A written report as (dataset, row as JSON)."""
    parts = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        parts.append(df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns)).alias("row")))
    return reduce(DataFrame.unionByName, parts)


def report_tables_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    output_dir = output_dir or default_output_dir(spark, source_dir, "report")
    return read_report(spark, write_report(stored_findings(spark, source_dir), output_dir))
