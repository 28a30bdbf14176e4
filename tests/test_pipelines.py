"""Persistent pipelines: incremental ingest, streaming ingest and live
aggregates, export round trip, the report and the view refreshes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from takedown_lens.operators.filters import FindingsFilter
from takedown_lens.operators.kpis import summary_kpis, telegram_kpis_job
from takedown_lens.plans import reports, views
from takedown_lens.sources import export, ingest
from tests.golden import write_golden_tables


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return str(write_golden_tables(tmp_path_factory.mktemp("golden")))


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_round_trip_keeps_cells_whole(spark, data_root, scratch_dir):
    source = str(data_root / "odd")
    written = export.export_findings_job(spark, source, output_dir=str(scratch_dir / "export"))
    _same_multiset(written, ingest.ingest_findings(spark, source))
    # A second export replaces the first instead of adding to it.
    narrower = export.export_findings_job(spark, source, FindingsFilter(sheet="Telegram"),
                                          output_dir=str(scratch_dir / "export"))
    _same_multiset(narrower, ingest.load_findings(spark, source, FindingsFilter(sheet="Telegram")))


def test_report_writes_eleven_tables(spark, golden, scratch_dir):
    out = str(scratch_dir / "report")
    payload = reports.report_tables_job(spark, golden, out)
    names = {r.dataset for r in payload.select("dataset").distinct().collect()}
    assert names == set(reports.REPORT_DATASETS)
    top = [json.loads(r.row) for r in payload.where("dataset = 'top_properties'").collect()]
    assert sorted((t["property"], t["total_urls"]) for t in top) == [
        ("League A", 6), ("League B", 4), ("Unknown", 1),
    ]


def test_view_refreshes(spark, golden):
    summary = views.summary_view_refresh_job(spark, golden)
    counts = {r.dataset: r["count"] for r in summary.groupBy("dataset").count().collect()}
    assert counts["kpis"] == 1 and counts["detail"] == 12 and counts["sheet_totals"] == 5
    telegram = views.telegram_view_refresh_job(spark, golden)
    counts = {r.dataset: r["count"] for r in telegram.groupBy("dataset").count().collect()}
    assert counts["detail"] == 4 and counts["channel_types"] == 2


def test_a_new_report_replaces_the_previous_one_whole(spark, golden, scratch_dir):
    out = str(scratch_dir / "report")
    first = reports.write_report(ingest.ingest_findings(spark, golden), out)
    telegram_only = ingest.load_findings(spark, golden, FindingsFilter(sheet="Telegram"))
    second = reports.write_report(telegram_only, out)
    assert reports.current_report(spark, out) == second != first
    sheets = spark.read.parquet(second["sheet_totals"]).select("sheet").collect()
    assert [r.sheet for r in sheets] == ["Telegram"]


def test_view_payload_rows_equal_the_standalone_operators(spark, golden):
    from takedown_lens.operators import breakdowns, kpis as kpi_ops, rankings

    payload = views.summary_view_refresh_job(spark, golden)

    def dataset(name):
        return sorted((json.loads(r.row) for r in payload.where(F.col("dataset") == name).collect()),
                      key=lambda d: json.dumps(d, sort_keys=True))

    def plain(df):
        return sorted((json.loads(r[0]) for r in df.select(F.to_json(F.struct(*df.columns))).collect()),
                      key=lambda d: json.dumps(d, sort_keys=True))

    assert dataset("kpis") == plain(kpi_ops.summary_kpis_job(spark, golden))
    assert dataset("sheet_totals") == plain(breakdowns.sheet_totals_job(spark, golden))
    assert dataset("top_fixtures") == plain(rankings.top_fixtures_job(spark, golden))
    tg = views.telegram_view_refresh_job(spark, golden)
    got = sorted(json.loads(r.row)["fixture"] for r in tg.where(F.col("dataset") == "views_donut").collect())
    assert got == ["F1", "F3"]


def test_a_view_filtered_to_another_sheet_is_empty(spark, golden):
    found = telegram_kpis_job(spark, golden, FindingsFilter(sheet="MobileApplications")).first()
    assert not any(found.asDict().values())
    assert any(telegram_kpis_job(spark, golden, FindingsFilter(sheet="Telegram")).first().asDict().values())


def test_exports_are_packed(spark, golden, scratch_dir):
    written = export.export_findings(ingest.ingest_findings(spark, golden), str(scratch_dir / "export"))
    parts = [name for name in os.listdir(written) if name.startswith("part-")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
