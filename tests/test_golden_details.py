"""More results on the hand-built upload, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from takedown_lens.operators import breakdowns, rankings, scorecards, trends, urls
from takedown_lens.sources import workbooks
from tests.golden import write_golden_tables

A, B, U = "League A", "League B", "Unknown"
INFRINGING, TELEGRAM, SOCIAL, MOBILE = "Infringing_urls", "Telegram", "SocialMediaPlatforms", "MobileApplications"
JAN, FEB, MAR, APR = (dt.date(2024, month, 1) for month in range(1, 5))


def at(month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return str(write_golden_tables(tmp_path_factory.mktemp("golden")))


def rounded(row):
    return tuple(round(v, 2) if isinstance(v, float) else v for v in row)


END_OF_JANUARY = dt.datetime(2024, 1, 31, 23, 59, 59)
UPLOADED = dt.datetime(2024, 4, 10, 9)

# All rows of each result.
WHOLE = [
    (breakdowns.social_account_totals_job, [("x", 2, 1, 1, 3, 0.38), ("y", 1, 1, 1, 4, None)]),
    (breakdowns.mobile_app_totals_job, [("app1", 1, 1, 0, 500)]),
    (breakdowns.cross_sheet_urls_job, []),
    (breakdowns.telegram_channel_audience_job, [
        ("chan1", 2, 2, 1, 2, 100.0, 1000.0, at(1, 10), at(1, 11)), ("chan2", 1, 1, 0, 0, 50.5, 300.0, at(3, 2), at(3, 2)),
        ("chan3", 1, 1, 1, 0, 0.0, None, at(3, 3), at(3, 3)),
    ]),
    (breakdowns.filter_options_job, [
        ("property", A), ("property", B), ("property", U), ("fixture", "F1"), ("fixture", "F2"), ("fixture", "F3"), ("fixture", U),
    ]),
    (breakdowns.distinct_keys_across_sheets_job, [
        ("property", "league a"), ("property", "league b"), ("fixture", "f1"), ("fixture", "f2"), ("fixture", "f3"),
    ]),
    (breakdowns.url_removal_flags_job, [
        ("F1", "u1", True), ("F1", "t1", True), ("F1", "t2", False), ("F2", "u2", False), ("F2", "t1", True), ("F2", "s1", True),
        ("F2", "s2", False), ("F3", "t3", False), ("F3", "s3", True), ("F3", "m1", False), (U, U, False),
    ]),
    (breakdowns.status_counts_by_sheet_job, [
        *[(sheet, status, 1, 33.33) for sheet in (INFRINGING, SOCIAL) for status in ("removed", "approved", "pending")],
        (TELEGRAM, "removed", 2, 50.0), (TELEGRAM, "pending", 1, 25.0), (TELEGRAM, "approved", 1, 25.0),
        ("Source_urls", "pending", 1, 100.0), (MOBILE, "pending", 1, 100.0),
    ]),
    (rankings.top_domains_job, [
        ("chan1", 2, 1, 1), ("video.example", 2, 1, 2), (U, 1, 0, 3), ("a.example", 1, 1, 4), ("b.example", 1, 0, 5), ("chan2", 1, 0, 6),
        ("chan3", 1, 1, 7), ("photo.example", 1, 1, 8), ("store.example", 1, 0, 9),
    ]),
    (rankings.top_fixtures_per_property_job, [(A, "F1", 3, 2, 1), (A, "F2", 3, 1, 2), (B, "F3", 3, 1, 1), (B, "F2", 1, 1, 2), (U, U, 1, 0, 1)]),
    (trends.monthly_trend_by_property_job, [
        (A, JAN, 5, 3), (A, FEB, 0, 0), (A, MAR, 0, 0), (A, APR, 2, 1), (B, MAR, 2, 1), (B, APR, 2, 1), (U, APR, 1, 0),
    ]),
    (trends.monthly_removal_rate_job, [(JAN, 4, 2, 50.0), (FEB, 0, 0, 0.0), (MAR, 2, 1, 50.0), (APR, 5, 2, 40.0)]),
    (trends.sheet_monthly_matrix_job, [(JAN, 3, 0, 2, 0, 0, 5), (FEB, 0, 0, 0, 0, 0, 0), (MAR, 0, 0, 2, 0, 0, 2), (APR, 0, 1, 0, 3, 1, 5)]),
    (trends.matchday_totals_by_property_job, [
        (A, "Matchday 1", 4, 1, 1), (A, "Matchday 2", 2, 2, 2), (A, "Matchday 10", 1, 10, 3), (B, "Matchday 2", 1, 2, 1), (B, "Matchday 10", 1, 10, 2),
    ]),
    (trends.channel_audience_trend_job, [("chan1", JAN, 2, 1000.0), ("chan2", MAR, 1, 300.0), ("chan3", MAR, 1, None)]),
    (scorecards.property_scorecard_job, [
        (A, 7, 6, 3, 50.0, 2, 4, at(1, 5, 10), at(4, 3)), (B, 4, 4, 2, 50.0, 2, 4, at(3, 2), at(4, 5)), (U, 1, 1, 0, 0.0, 1, 1, at(4, 1, 0), at(4, 1, 0)),
    ]),
    (urls.repeat_infringers_job, [("u1", at(1, 5, 10), 1, at(1, 6, 10)), ("t1", at(1, 10), 1, at(3, 3))]),
    (urls.open_takedowns_job, [
        (INFRINGING, "u2", 1, END_OF_JANUARY, END_OF_JANUARY, "Pending"), (TELEGRAM, "t2", 1, at(1, 11), at(1, 11), "Pending"),
        (TELEGRAM, "t3", 1, at(3, 2), at(3, 2), "removed "), (SOCIAL, "s2", 1, at(4, 3), at(4, 3), "Pending"), (MOBILE, "m1", 1, at(4, 5), at(4, 5), "Pending"),
    ]),
    (urls.duplicate_findings_job, []),
    (workbooks.workbook_contents_job, [
        (1, "week1.xlsx", UPLOADED, 3, 2, 4, 3, 1, 12, at(1, 5, 10), at(4, 5)),
        (3, "four.XLSX", dt.datetime(2024, 4, 11, 9), 1, 0, 0, 0, 0, 0, None, None),
        (4, "broken.xlsx", dt.datetime(2024, 4, 12, 9), 0, 0, 0, 0, 0, 0, None, None),
    ]),
]

# The number of rows, and some of them.
PARTS = [
    (urls.url_history_job, 10, [("t1", 2, 1, 2, 2, at(1, 10), at(3, 3), True, at(1, 10)), (U, 1, 1, 1, 1, at(4, 1, 0), at(4, 1, 0), False, None)]),
    (urls.late_findings_job, 7, [(1, INFRINGING, 2, "u1", at(1, 5, 10), UPLOADED, 95.96)]),
    (scorecards.fixture_scorecard_job, 5, [(A, "F1", 4, 3, 2, 66.67, 2, at(1, 5, 10), at(1, 11))]),
    (scorecards.domain_removal_rates_job, 9, [(INFRINGING, "a.example", 2, 1, 1, 100.0, at(1, 5, 10), at(1, 6, 10))]),
]


@pytest.mark.parametrize("job,expected", WHOLE, ids=lambda x: getattr(x, "__name__", ""))
def test_whole_result(spark, golden, job, expected):
    assert sorted(map(rounded, job(spark, golden).collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("job,count,expected", PARTS, ids=lambda x: getattr(x, "__name__", ""))
def test_some_rows(spark, golden, job, count, expected):
    found = list(map(rounded, job(spark, golden).collect()))
    assert len(found) == count and set(expected) <= set(found)
