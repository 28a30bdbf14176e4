"""Take wrongly uploaded workbooks back out of the incremental findings table.

The table keeps a log of withdrawn workbooks beside its merge log.  Readers leave
their rows out, whichever load brings them, and the report can still count what
went.  No stored file is rewritten, so a withdrawal costs the same in a table of
any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.schema import UNKNOWN
from takedown_lens.session import default_output_dir
from takedown_lens.sources.incremental import merge_new_workbooks, read_merged_findings, withdrawn_workbooks
from takedown_lens.sources.ingest_sql import with_findings
from takedown_lens.sources.tables import read_workbooks


def withdraw(spark: SparkSession, table_dir: str, file_ids: list[int]) -> None:
    """Record workbooks as withdrawn; those that already are stay as they are."""
    asked = spark.createDataFrame([(i,) for i in sorted(set(file_ids))], "file_id long")
    new = asked.join(withdrawn_workbooks(spark, table_dir), "file_id", "left_anti").collect()
    if new:
        spark.createDataFrame(new, "file_id long").coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/_withdrawn")


def withdrawal_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per withdrawn workbook: its findings, and ``lost_urls``, the urls that no
    remaining row of the table has.  Workbooks without findings have zeros."""
    withdrawn = withdrawn_workbooks(spark, table_dir)
    marked = read_merged_findings(spark, table_dir).select("file_id", "url").join(withdrawn.withColumn("gone", F.col("file_id")), "file_id", "left")
    # One row per url and withdrawn workbook; ``gone`` is null for all that remains.
    per_url = marked.groupBy("url", "gone").agg(F.count(F.lit(1)).alias("findings"))
    remains = F.bool_or(F.col("gone").isNull()).over(Window.partitionBy("url"))
    lost = (F.col("url") != UNKNOWN) & ~F.col("remains")
    counts = per_url.withColumn("remains", remains).where("gone IS NOT NULL").groupBy(F.col("gone").alias("file_id")).agg(
        F.sum("findings").alias("findings"), F.count_if(lost).alias("lost_urls")
    )
    return withdrawn.join(counts, "file_id", "left").na.fill(0, ["findings", "lost_urls"])


def latest_workbook(spark: SparkSession, source_dir: str, table_dir: str) -> list[int]:
    """The latest uploaded workbook that brought findings, withdrawn or not; none
    if no workbook did."""
    loaded = read_merged_findings(spark, table_dir).select("file_id").distinct()
    latest = read_workbooks(spark, source_dir).join(loaded, "file_id", "left_semi").agg(F.max(F.struct("uploaded_at", "file_id"))["file_id"]).first()[0]
    return [] if latest is None else [latest]


def withdraw_workbooks_job(spark: SparkSession, source_dir: str, file_ids: list[int] | None = None, table_dir: str | None = None) -> DataFrame:
    """Merge new uploads into ``table_dir``, withdraw ``file_ids`` (by default the
    latest workbook with findings) and report on all workbooks withdrawn so far."""
    table_dir = table_dir or default_output_dir(spark, source_dir, "withdrawals")
    merge_new_workbooks(spark, source_dir, table_dir)
    withdraw(spark, table_dir, latest_workbook(spark, source_dir, table_dir) if file_ids is None else file_ids)
    return withdrawal_report(spark, table_dir)


# What a first run returns by default, as DuckDB SQL over the raw tables.
WITHDRAW_WORKBOOKS_SQL = with_findings(
    "SELECT file_id, count(*) AS findings, count(DISTINCT url) FILTER (WHERE url <> 'Unknown' AND url NOT IN "
    "(SELECT url FROM findings WHERE file_id <> (SELECT file_id FROM latest))) AS lost_urls "
    "FROM (SELECT DISTINCT file_id, sheet, row_no, url FROM findings) WHERE file_id = (SELECT file_id FROM latest) GROUP BY file_id",
    ("latest", "SELECT file_id FROM findings ORDER BY uploaded_at DESC, file_id DESC LIMIT 1"),
)
