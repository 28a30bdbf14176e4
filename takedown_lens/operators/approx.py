"""Approximate figures for large scopes: distinct counts by HyperLogLog
sketches and view quantiles by a mergeable quantile sketch, both partially
aggregated before the shuffle with fixed memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import coerce_number, is_removed
from takedown_lens.operators.filters import FindingsFilter, for_sheet
from takedown_lens.schema import TELEGRAM
from takedown_lens.sources.ingest import load_findings

# log2 of the HyperLogLog sketch size: 2^16 buckets give a relative
# standard error near 0.4%, so a 2% bound is about five standard errors.
# Each sketch is a fixed 32 KiB per group and partition.
HLL_LG_K = 16
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _estimate(c, lg_k: int):
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_url_counts_by_property(findings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct urls, removed urls and sites per property."""
    f = findings.select("property", "url", "domain", is_removed("status").alias("removed"))
    return f.groupBy("property").agg(
        _estimate(F.col("url"), lg_k).alias("urls_est"),
        _estimate(F.when(F.col("removed"), F.col("url")), lg_k).alias("removed_urls_est"),
        _estimate(F.col("domain"), lg_k).alias("domains_est"),
    )


def approx_view_quantiles(telegram: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of numeric Telegram views per fixture."""
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (
        telegram.select("fixture", coerce_number("views").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("fixture")
        .agg(F.count(F.lit(1)).alias("numeric_rows"), q.alias("q"))
        .select("fixture", "numeric_rows", F.col("q")[0].alias("median_views"), F.col("q")[1].alias("p90_views"))
    )



def approx_url_counts_by_property_job(spark: SparkSession, source_dir: str,
                                      flt: FindingsFilter | None = None) -> DataFrame:
    return approx_url_counts_by_property(load_findings(spark, source_dir, flt))


def approx_view_quantiles_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    return approx_view_quantiles(load_findings(spark, source_dir, for_sheet(flt, TELEGRAM)))
