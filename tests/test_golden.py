"""Results on the hand-built upload, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from takedown_lens.operators import breakdowns, kpis, rankings, trends
from takedown_lens.operators.filters import FindingsFilter
from takedown_lens.sources import ingest
from tests.golden import write_golden_tables


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return str(write_golden_tables(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx(values):
    return [tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in values]


def test_positional_load_and_quarantine(spark, golden):
    findings = ingest.ingest_findings(spark, golden)
    assert findings.count() == 12
    unknown = findings.where("sheet = 'Source_urls'").select("property", "fixture", "domain", "url", "status")
    assert rows(unknown) == [("Unknown", "Unknown", "Unknown", "Unknown", "Pending")]
    rejects = {(r.file_id, r.reason) for r in ingest.ingest_rejects_job(spark, golden).collect()}
    assert rejects == {(1, "no_time"), (2, "not_admitted"), (3, "positional_tabs"), (99, "unknown_workbook")}


def test_summary_and_telegram_kpis(spark, golden):
    assert approx(rows(kpis.summary_kpis_job(spark, golden))) == [(3, 4, 10, 9, 40.0)]
    assert approx(rows(kpis.telegram_kpis_job(spark, golden))) == [(2, 3, 3, 3, 33.33, 150.5, 2, 2300.0, 1000.0)]


def test_name_mode_figures(spark, golden):
    assert approx(rows(kpis.telegram_kpis_normalised_job(spark, golden))) == [
        (2, 3, 3, 3, 100.0, 3, 150, 2300, 1000.0)
    ]
    assert rows(kpis.social_kpis_job(spark, golden)) == [(7, 0.375, 2)]
    assert rows(kpis.mobile_app_kpis_job(spark, golden)) == [(1, 500)]
    assert sorted(rows(breakdowns.status_counts_job(spark, golden))) == [("approved", 1), ("pending", 1), ("removed", 2)]
    assert rows(breakdowns.distinct_channels_job(spark, golden)).__len__() == 3


def test_breakdowns(spark, golden):
    assert sorted(rows(breakdowns.sheet_totals_job(spark, golden)), key=lambda r: r[3]) == [
        ("SocialMediaPlatforms", 3, 2, 1), ("Telegram", 3, 2, 2), ("Infringing_urls", 2, 2, 3),
        ("MobileApplications", 1, 0, 4), ("Source_urls", 1, 0, 5),
    ]
    assert sorted(rows(breakdowns.social_platform_totals_job(spark, golden)), key=lambda r: r[3]) == [
        ("video.example", 2, 1, 1), ("photo.example", 1, 1, 2),
    ]
    assert approx(rows(kpis.social_highlights_job(spark, golden))) == [(66.67, "video.example", 2, 1)]
    assert approx(sorted(rows(breakdowns.channel_type_counts_job(spark, golden)), key=lambda r: r[3])) == [
        ("Public", 2, 66.67, 1), ("Private", 1, 33.33, 2),
    ]


def test_trends(spark, golden):
    monthly = sorted(rows(trends.monthly_totals_job(spark, golden)), key=lambda r: r[3])
    assert monthly == [(dt.date(2024, 1, 1), 5, 3, 1), (dt.date(2024, 4, 1), 5, 2, 2), (dt.date(2024, 3, 1), 2, 1, 3)]
    trend = sorted(rows(trends.monthly_trend_job(spark, golden)))
    assert [(r[1], r[2], r[3]) for r in trend] == [("Jan 2024", 5, 3), ("Feb 2024", 0, 0), ("Mar 2024", 2, 1),
                                                   ("Apr 2024", 5, 2)]
    matchdays = sorted(rows(trends.matchday_totals_job(spark, golden)), key=lambda r: r[3])
    assert matchdays == [("Matchday 1", 4, 1, 1), ("Matchday 2", 3, 2, 2), ("Matchday 10", 2, 10, 3)]


def test_rankings(spark, golden):
    assert rows(rankings.top_fixtures_job(spark, golden)) == [
        ("F2", 4, 2, 1), ("F1", 3, 2, 2), ("F3", 3, 1, 3), ("Unknown", 1, 0, 4),
    ]
    assert rows(rankings.top_properties_job(spark, golden)) == [
        ("League A", 6, 3, 1), ("League B", 4, 2, 2), ("Unknown", 1, 0, 3),
    ]
    assert rows(rankings.telegram_top_fixtures_job(spark, golden)) == [("F1", 2, 1), ("F2", 1, 2), ("F3", 1, 3)]
    assert rows(rankings.top_channels_by_subscribers_job(spark, golden)) == [
        ("chan1", 2000.0, 1), ("chan2", 300.0, 2), ("chan3", 0.0, 3),
    ]
    assert approx(rows(rankings.top_fixtures_by_views_job(spark, golden))) == [
        ("F1", 100.0, 66.45, 1), ("F3", 50.5, 33.55, 2),
    ]


def test_filters(spark, golden):
    window = FindingsFilter(start="2024-01-06 10:00:00", end="2024-01-31 23:59:59")
    assert ingest.load_findings(spark, golden, window).count() == 4
    half_open = FindingsFilter(start="2024-01-06 10:00:00")
    assert ingest.load_findings(spark, golden, half_open).count() == 12
    assert ingest.load_findings(spark, golden, FindingsFilter(fixtures=())).count() == 12
    assert ingest.load_findings(spark, golden, FindingsFilter(property="Unknown")).count() == 1
    tg = FindingsFilter(sheet="Telegram", fixtures=("F1",))
    assert ingest.load_findings(spark, golden, tg).count() == 2
    bounds = rows(kpis.time_bounds_job(spark, golden))
    assert bounds == [(dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 4, 5, 12))]


def test_empty_scope_gives_zeros_and_no_groups(spark, golden):
    nothing = FindingsFilter(property="No such league")
    assert rows(kpis.summary_kpis_job(spark, golden, nothing)) == [(0, 0, 0, 0, 0.0)]
    assert rows(kpis.telegram_kpis_job(spark, golden, nothing)) == [(0, 0, 0, 0, 0.0, 0.0, 0, 0.0, 0.0)]
    assert rows(kpis.social_highlights_job(spark, golden, nothing)) == [(0.0, None, None, None)]
    assert rows(kpis.time_bounds_job(spark, golden, nothing)) == [(None, None)]
    assert rows(trends.monthly_trend_job(spark, golden, nothing)) == []
    assert rows(rankings.top_fixtures_job(spark, golden, flt=nothing)) == []


@pytest.mark.parametrize(
    "flt",
    [FindingsFilter(property="Unknown"), FindingsFilter(property="League A", fixtures=("F2", "Unknown")),
     FindingsFilter(property="N/A"), FindingsFilter(fixtures=("F1", "N/A")), FindingsFilter(property="League C")],
)
def test_pushed_raw_filters_keep_exact_results(spark, golden, flt):
    narrowed = ingest.load_findings(spark, golden, flt)
    exact = flt.apply(ingest.ingest_findings(spark, golden))
    assert sorted(rows(narrowed), key=repr) == sorted(rows(exact), key=repr)
