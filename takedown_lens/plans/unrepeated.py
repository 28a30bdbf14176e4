"""Every row-count figure of the views with re-uploaded workbooks counted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.functions import duckdb_sql as q
from takedown_lens.operators.breakdowns import channel_type_counts, platform_totals, sheet_totals, status_counts_by_sheet
from takedown_lens.operators.filters import FindingsFilter, filtered_findings
from takedown_lens.operators.trends import matchday_totals, monthly_totals
from takedown_lens.schema import SOCIAL, TELEGRAM
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings
from takedown_lens.sources.tables import read_workbooks
from takedown_lens.sources.workbooks import without_reuploads


def row_count_figures(findings: DataFrame) -> DataFrame:
    """The views' row-count figures as ``(figure, sheet, label, total, removed,
    rank)``; what a figure lacks is null."""
    telegram, social = (findings.where(F.col("sheet") == sheet) for sheet in (TELEGRAM, SOCIAL))
    none = F.lit(None)

    def figure(name: str, table: DataFrame, label: Column | str, total: str, removed: Column | str = none,
               sheet: Column | str = none, rank: Column | str = "rank") -> DataFrame:
        columns = {"sheet": (sheet, "string"), "label": (label, "string"), "total": (total, "bigint"),
                   "removed": (removed, "bigint"), "rank": (rank, "int")}
        cast = [(F.col(c) if isinstance(c, str) else c).cast(kind).alias(n) for n, (c, kind) in columns.items()]
        return table.select(F.lit(name).alias("figure"), *cast)

    return reduce(DataFrame.unionByName, [
        figure("sheet_totals", sheet_totals(findings), none, "total_urls", "removal_count", sheet="sheet"),
        figure("social_platform_totals", platform_totals(social), "domain", "total_urls", "removed_count"),
        figure("telegram_channel_totals", platform_totals(telegram), "domain", "total_urls", "removed_count"),
        figure("monthly_totals", monthly_totals(findings), "month", "total_urls", "removed_count"),
        figure("telegram_monthly_totals", monthly_totals(telegram), "month", "total_urls", "removed_count"),
        figure("matchday_totals", matchday_totals(findings), "label", "total_urls"),
        figure("channel_type_counts", channel_type_counts(telegram), "channel_type", "rows"),
        figure("status_counts_by_sheet", status_counts_by_sheet(findings), "status_norm", "rows", sheet="sheet", rank=none),
    ])


def sheet_totals_without_reuploads_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    findings = without_reuploads(stored_findings(spark, source_dir), read_workbooks(spark, source_dir))
    return row_count_figures(filtered_findings(findings, flt))


def _counts_sql(figure: str, label: str, where: str = "true", removed: bool = True) -> str:
    count = f"count(*) FILTER (WHERE {q.is_removed()})" if removed else "NULL"
    return (
        f"SELECT '{figure}', NULL, CAST({label} AS VARCHAR) AS label, count(*), {count}, "
        f"row_number() OVER (ORDER BY count(*) DESC, {label}) FROM kept WHERE {where} GROUP BY {label}"
    )


_MATCHDAY = q.title_case(q.strip_text("matchday"))
# What the job returns, as DuckDB SQL over the raw tables.
SHEET_TOTALS_WITHOUT_REUPLOADS_SQL = with_findings(
    " UNION ALL ".join([
        f"SELECT 'sheet_totals' AS figure, sheet, NULL AS label, count(DISTINCT url) AS total, count(*) FILTER (WHERE {q.is_removed()}) AS removed, "
        "row_number() OVER (ORDER BY count(DISTINCT url) DESC, sheet) AS rank FROM kept GROUP BY sheet",
        _counts_sql("social_platform_totals", "domain", f"sheet = '{SOCIAL}'"),
        _counts_sql("telegram_channel_totals", "domain", f"sheet = '{TELEGRAM}'"),
        _counts_sql("monthly_totals", q.month_start("identified_at")),
        _counts_sql("telegram_monthly_totals", q.month_start("identified_at"), f"sheet = '{TELEGRAM}'"),
        _counts_sql("channel_type_counts", "channel_type", f"sheet = '{TELEGRAM}' AND channel_type IN ('Public', 'Private')", removed=False),
        f"SELECT 'matchday_totals', NULL, label, count(*), NULL, row_number() OVER (ORDER BY {q.trailing_number('label')} NULLS LAST, label) "
        f"FROM (SELECT {_MATCHDAY} AS label FROM kept WHERE matchday IS NOT NULL) GROUP BY label",
        f"SELECT 'status_counts_by_sheet', sheet, {q.normalise_text('status')}, count(*), NULL, NULL FROM kept GROUP BY ALL",
    ]),
    ("kept", "SELECT * FROM findings WHERE file_id IN (SELECT arg_min(file_id, (uploaded_at, file_id)) FROM workbooks "
     "GROUP BY file_name, byte_size, tab_names)"),
)
