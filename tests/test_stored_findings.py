"""Jobs over the stored findings, with results worked out by hand on the small
upload and on rows built here (all names and links are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from takedown_lens.operators import changes, cube, names, reach, same_pages, urls
from takedown_lens.operators.filters import FindingsFilter
from takedown_lens.plans import property_reports, unrepeated, upload_run, views
from takedown_lens.plans.measures import all_measures
from takedown_lens.plans.reports import report_tables
from takedown_lens.schema import FINDINGS_SCHEMA
from takedown_lens.sources import ingest
from takedown_lens.sources.versioned import latest_path, version_path
from tests.golden import findings, rows, write_golden_tables


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return str(write_golden_tables(tmp_path_factory.mktemp("golden")))


def test_upload_run_writes_fourteen_outputs(spark, golden, scratch_dir):
    out = str(scratch_dir / "runs")
    expected = {
        "ingest_findings": 12, "ingest_rejects": 4, "export_findings": 12, "sheet_totals": 5, "top_fixtures": 4,
        "monthly_trend": 4, "social_platform_totals": 2, "matchday_totals": 3, "telegram_top_fixtures": 3, "top_properties": 3,
        "top_channels_by_subscribers": 3, "telegram_monthly_trend": 3, "top_fixtures_by_views": 2, "channel_type_counts": 2,
    }
    assert dict(rows(upload_run.upload_to_report_run_job(spark, golden, out))) == expected
    first = latest_path(spark, out)
    # A run that stopped before its end is not the current one.
    ingest.store_uploads(spark, golden, version_path(out, "99990101T000000-stopped") + "/uploads")
    assert latest_path(spark, out) == first
    assert dict(rows(upload_run.upload_to_report_run_job(spark, golden, out))) == expected
    second = latest_path(spark, out)
    assert second != first
    exported = spark.read.option("header", True).csv(f"{second}/export")
    assert exported.columns == FINDINGS_SCHEMA.names and exported.count() == 12
    stored = ingest.read_stored_findings(spark, f"{second}/uploads")
    for name, table in report_tables(stored).items():
        assert rows(spark.read.parquet(f"{second}/report/{name}")) == rows(table)


def test_stored_findings_follow_their_files(spark, scratch_dir):
    source = write_golden_tables(scratch_dir / "tables")
    assert ingest.stored_findings(spark, str(source)).count() == 12
    late = spark.read.parquet(str(source / "app_findings.parquet")).limit(0)
    late.write.parquet(str(scratch_dir / "empty"))
    (part,) = (scratch_dir / "empty").glob("*.parquet")
    (source / "app_findings.parquet").write_bytes(part.read_bytes())
    assert ingest.stored_findings(spark, str(source)).count() == 11


def test_view_refresh_returns_every_figure(spark, golden, scratch_dir):
    out = str(scratch_dir / "views")
    found = views.view_refresh_over_stored_findings_job(spark, golden, output_dir=out).collect()
    value = {(r["view"], r["dataset"], r["position"], r["measure"]): (r["label"], r["value"]) for r in found}
    assert len(value) == len(found)
    assert {k[3]: v for k, v in value.items() if k[1] == "summary_kpis"} == {
        "properties": (None, 3), "fixtures": (None, 4), "urls": (None, 10), "domains": (None, 9), "removal_pct": (None, 40)
    }
    assert value["summary", "monthly_trend", 2, "total_urls"] == ("Feb 2024", 0)
    assert value["summary", "matchday_totals", 3, "matchday_num"] == ("Matchday 10", 10)
    assert value["summary", "social_highlights", 1, "top_total_urls"] == ("video.example", 2)
    assert value["telegram", "top_properties", 1, "total_urls"] == ("League A", 2)
    assert value["telegram", "channel_type_counts", 2, "rows"] == ("Private", 1)
    assert value["summary", "detail_rows", 1, "rows"] == (None, 12)
    assert value["telegram", "detail_rows", 1, "rows"] == (None, 4)
    assert spark.read.parquet(latest_path(spark, f"{out}/telegram")).columns == FINDINGS_SCHEMA.names
    nothing = views.view_refresh_over_stored_findings_job(spark, golden, FindingsFilter(property="No such league"), out)
    assert {r["value"] for r in nothing.collect()} == {0, None}


def test_telegram_view_reads_only_its_partition(spark, golden):
    stored = ingest.stored_findings(spark, golden)
    for table in views.telegram_view(stored).values():
        scans = table._jdf.queryExecution().executedPlan().toString().split("FileScan")[1:]
        assert scans and all("= Telegram)]" in scan and "infringing_urls.parquet" not in scan for scan in scans)


def test_cube_on_the_small_upload(spark, golden):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in cube.summary_kpi_cube_job(spark, golden).collect()}
    assert found[None, None, None] == (12, 4, 10, 9, 4, 40.0)
    assert found["Telegram", None, None] == (4, 3, 3, 3, 1, pytest.approx(100 / 3))
    assert found["Infringing_urls", "League A", dt.date(2024, 1, 1)] == (3, 2, 2, 2, 1, 50.0)
    assert found[None, "Unknown", dt.date(2024, 4, 1)] == (1, 1, 1, 1, 0, 0.0)
    assert sum(values[0] for values in found.values()) == 8 * 12


def test_names_follow_the_commonest_spelling(spark, scratch_dir):
    spelled = ["Cup"] * 2 + [" Cup "] + ["CUP\xa0"] * 3 + ["cup"] + ["b", "B"] + ["Unknown"]
    given = findings(spark, [{"property": text, "fixture": "F", "domain": "www.a", "row_no": i, "sheet": "Telegram"} for i, text in enumerate(spelled)])
    dictionary = names.name_dictionary(given)
    found = {(r["field"], r["spelling"]): (r["findings"], r["name"]) for r in dictionary.collect()}
    # "CUP" and "Cup" both have three findings; the smaller text wins.
    assert found == {
        ("property", "Cup"): (2, "CUP"), ("property", " Cup "): (1, "CUP"), ("property", "CUP\xa0"): (3, "CUP"), ("property", "cup"): (1, "CUP"),
        ("property", "b"): (1, "B"), ("property", "B"): (1, "B"), ("property", "Unknown"): (1, "Unknown"),
        ("fixture", "F"): (10, "F"), ("domain", "www.a"): (10, "www.a"),
    }
    renamed = names.with_preferred_names(given, dictionary).select("row_no", "property", "fixture", "domain")
    assert sorted(map(tuple, renamed.collect())) == [(i, found["property", text][1], "F", "www.a") for i, text in enumerate(spelled)]


def test_changes_by_later_uploads(spark):
    since = dt.datetime(2024, 5, 1)
    before, after = since, since + dt.timedelta(seconds=1)
    day = lambda n: dt.datetime(2024, 4, n)
    cells = [
        ("new", "Pending", day(9), after), ("new", "Pending", day(9), after),
        ("down", "Pending", day(1), before), ("down", "Approved", day(1), after),
        ("back", "Removed", day(1), before), ("back", "Pending", day(2), after),
        ("reupload", "Removed", day(1), before), ("reupload", "Removed", day(1), after),
        ("still up", "Pending", day(1), before), ("still up", "removed", day(2), after),
        ("old", "Removed", day(1), before), ("Unknown", "Pending", day(1), after),
    ]
    given = findings(spark, [dict(zip(("url", "status", "identified_at", "uploaded_at"), row)) for row in cells])
    assert rows(changes.changes_since(given, since)) == [
        ("back", "returned", True, 1, day(2)), ("down", "removed", True, 1, day(1)), ("new", "new", False, 2, day(9)),
    ]


def test_pages_behind_urls(spark):
    page = {
        "https://www.A.example/x?utm_id=1": "a.example/x", "http://a.example/x?REF=2": "a.example/x",
        "HTTPS://WWW.a.Example/X?b=1&&utm=2&ref&refer=3#top?utm_a": "a.example/X?b=1&utm=2&refer=3",
        "http://www.www.b.example?Utm_x": "www.b.example", "http://c.example?q#": "c.example?q",
        "t.me/x?ref=1": "t.me/x?ref=1", "http://": "", " http://a.example/x": " http://a.example/x",
    }
    given = spark.createDataFrame([(url,) for url in page], "url string")
    assert dict(map(tuple, given.select("url", same_pages.page_of(F.col("url"))).collect())) == page
    cells = [(url, "Removed" if "REF" in url else "Pending") for url in page] + [("http://a.example/x?REF=2", "Pending"), ("Unknown", "Removed")]
    found = same_pages.same_page_urls(findings(spark, [{"url": url, "status": status} for url, status in cells]))
    assert rows(found) == [("a.example/x", 2, 1, 3)]


def test_channels_count_once_with_their_latest_audience(spark):
    texts = ["12,424", " 2.3K ", "1M", "1.5m", "1,24", "12,424.5", "K", "4064.8", "1.2e3", "-", None, "1,234,567"]
    read = spark.createDataFrame([(text,) for text in texts], "text string").select(reach.read_audience("text")).collect()
    assert [r[0] for r in read] == [12424, 2300, 1000000, 1500000, None, None, None, 4064.8, 1200, None, None, 1234567]
    day = lambda n: dt.datetime(2024, 4, n)
    cells = [
        ("Cup", "a", "1K", day(1), "Removed"), (" cup", "a", "n/a", day(9), "Pending"), ("League", "a", "2K", day(2), "Pending"),
        ("League", "a", "1.5K", day(2), "Pending"), ("cup", "b", "?", day(1), "Approved"), ("cup", "c", "5", day(1), "removed"),
        ("cup", "Unknown", "7", day(1), "Removed"), ("Solo", "d", None, day(1), "Removed"),
    ]
    given = findings(spark, [dict(zip(("property", "domain", "subscribers", "identified_at", "status"), row)) for row in cells])
    expected = [("cup", 3, 1, 2005.0, 2000.0), ("league", 1, 0, 2000.0, 0.0), ("solo", 1, 1, 0.0, 0.0)]
    assert rows(reach.telegram_reach_by_property(given)) == expected
    assert rows(reach.telegram_reach_by_property(given.unionAll(given))) == expected


def test_each_property_has_the_report_of_its_own_findings(spark, golden, scratch_dir):
    found = property_reports.property_reports_job(spark, golden, str(scratch_dir / "reports"))
    stored = ingest.stored_findings(spark, golden)
    for name in ("League A", "League B", "Unknown"):
        own = report_tables(stored.where(F.col("property") == name))
        del own["top_properties"]
        assert rows(found.where(F.col("property") == name.lower()).drop("property")) == rows(all_measures(own))
    assert found.select("property").distinct().count() == 3
    trend = found.where("property = 'league b' AND dataset = 'monthly_trend' AND measure = 'total_urls'")
    assert rows(trend.select("position", "label", "value")) == [(1, "Mar 2024", 2.0), (2, "Apr 2024", 2.0)]


def test_reuploads_count_once(spark, golden, scratch_dir):
    once = unrepeated.sheet_totals_without_reuploads_job(spark, golden)
    assert ("sheet_totals", "Telegram", None, 3, 2, 2) in rows(once)
    assert ("monthly_totals", None, "2024-01-01", 5, 3, 1) in rows(once)
    # The same workbook uploaded again under another id, with the same rows.
    source = scratch_dir / "tables"
    source.mkdir()
    for table in ("workbooks", *ingest.SHEET_TABLES):
        given = spark.read.parquet(f"{golden}/{table}.parquet")
        again = given.where("file_id = 1").withColumn("file_id", F.lit(50).cast("bigint"))
        if table == "workbooks":
            again = again.withColumn("uploaded_at", F.expr("uploaded_at + INTERVAL 1 DAY"))
        given.unionByName(again).write.parquet(str(source / f"{table}.parquet"))
    assert ingest.stored_findings(spark, str(source)).count() == 24
    assert rows(unrepeated.sheet_totals_without_reuploads_job(spark, str(source))) == rows(once)


def test_distinct_counts_do_not_multiply_rows(spark, golden):
    stored = ingest.ingest_findings(spark, golden)
    plan = lambda table: table._jdf.queryExecution().executedPlan().toString()
    # Values are aggregated once, in two steps, and never again under each choice of filters.
    assert plan(cube.summary_kpi_cube(stored)).count("HashAggregate(keys=[field") == 2
    assert "Expand" not in plan(urls.url_history(stored))
