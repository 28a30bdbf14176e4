"""Helpers shared by the operators: removal flags, ranking, top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takedown_lens.functions import any_removed, is_removed, safe_pct


def with_removed(findings: DataFrame, *columns: str) -> DataFrame:
    """Project ``columns`` plus the boolean ``removed`` flag, so that the
    aggregations downstream carry only what they read."""
    return findings.select(*columns, is_removed("status").alias("removed"))


def ranked(grouped: DataFrame, *order: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank`` (1, 2, ...) in ``order``, within each value of ``by``.

    Used on grouped results keyed by a bounded vocabulary (sheets, months,
    sites, channels, labels): the window sees one row per group, never raw
    findings.
    """
    return grouped.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def top_k(grouped: DataFrame, k: int, *order: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank, within each value of
    ``by``.

    Over all rows the limit runs first (``TakeOrderedAndProject``: a
    per-partition top-k then a merge of k rows per partition), so the rank
    window sees at most ``k`` rows.  Within groups the planner cuts each group
    to ``k`` rows before the shuffle.
    """
    if by:
        return ranked(grouped, *order, by=by).where(F.col("rank") <= k)
    return ranked(grouped.orderBy(*order).limit(k), *order)


def url_flags(findings: DataFrame, *keys: str) -> DataFrame:
    """One row per distinct (keys, url) with ``removed_any``: whether any of
    its rows is a completed takedown.  Partial aggregation runs before the
    shuffle, so a hot key or url is combined map-side."""
    return findings.select(*keys, "url", "status").groupBy(*keys, "url").agg(
        any_removed("status").alias("removed_any")
    )


def share_of_total(value: Column, by: tuple[str, ...] = ()) -> Column:
    """Each row's percentage of the column's total over all rows shown, or those
    of its ``by`` value; for results of a handful of rows (top-k, channel types)."""
    return safe_pct(value, F.sum(value).over(Window.partitionBy(*by)))
