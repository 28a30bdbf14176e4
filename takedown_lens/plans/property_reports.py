"""A report for every competition, all computed in one run.

Every dataset is grouped by property beside its own keys, so the work is that of
one report however many competitions there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import normalise_text
from takedown_lens.operators.breakdowns import channel_type_counts, platform_totals, sheet_totals
from takedown_lens.operators.rankings import (
    telegram_top_fixtures,
    top_channels_by_subscribers,
    top_fixtures,
    top_fixtures_by_views,
)
from takedown_lens.operators.trends import matchday_totals, monthly_trend
from takedown_lens.plans.measures import all_measures
from takedown_lens.schema import SOCIAL, TELEGRAM
from takedown_lens.session import default_output_dir
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.versioned import write_versioned


def property_reports(findings: DataFrame) -> DataFrame:
    """The report datasets of each property, lower-cased and stripped so that its
    spellings share one report, as ``(property, dataset, position, label, measure,
    value)``."""
    findings = findings.withColumn("property", normalise_text("property"))
    telegram = findings.where(F.col("sheet") == TELEGRAM)
    by = ("property",)
    return all_measures({
        "sheet_totals": sheet_totals(findings, by=by),
        "top_fixtures": top_fixtures(findings, by=by),
        "monthly_trend": monthly_trend(findings, by=by),
        "social_platform_totals": platform_totals(findings.where(F.col("sheet") == SOCIAL), by=by),
        "matchday_totals": matchday_totals(findings, by=by),
        "telegram_top_fixtures": telegram_top_fixtures(telegram, by=by),
        "top_channels_by_subscribers": top_channels_by_subscribers(telegram, by=by),
        "telegram_monthly_trend": monthly_trend(telegram, by=by),
        "top_fixtures_by_views": top_fixtures_by_views(telegram, by=by),
        "channel_type_counts": channel_type_counts(telegram, by=by),
    }, by)


def property_reports_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one folder per property as the new current reports and return them
    all."""
    path = output_dir or default_output_dir(spark, source_dir, "property_reports")
    reports = property_reports(stored_findings(spark, source_dir)).withColumn("report", F.col("property"))
    written = write_versioned(reports.repartition("report"), path, partition_by=["report"])
    return spark.read.schema(reports.schema).parquet(written).drop("report")
