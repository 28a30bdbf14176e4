"""Links followed over time, surges, origins, figures as known, loader differences
and withdrawals, worked out by hand on rows built here (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from takedown_lens.operators import known_figures, live_links, origins, surges
from takedown_lens.schema import RAW_SCHEMAS
from takedown_lens.sources import loaders, withdrawals
from tests.golden import findings, rows, write_golden_tables


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return str(write_golden_tables(tmp_path_factory.mktemp("golden")))


def day(month, day=1, hour=0, minute=0):
    return dt.datetime(2024, month, day, hour, minute)


def month(number):
    return dt.date(2024, number, 1)


def test_links_come_go_and_return(spark):
    seen = [
        ("Cup", "a", day(1, 5), "Pending"), (" cup\xa0", "a", day(1, 9), "Removed"),
        ("Cup", "a", day(2, 1), "Pending"), ("Cup", "b", day(1, 1), "Pending"), ("Cup", "b", day(4, 1), "removed"),
        # A takedown reported at the very time of another row counts.
        ("Cup", "b", day(5, 1), "Approved"), ("Cup", "b", day(5, 1), "Pending"), ("Cup", "Unknown", day(9), "Pending"),
        ("Liga", "a", day(3, 1), "Removed"),
    ]
    given = findings(spark, [dict(zip(("property", "url", "identified_at", "status"), row)) for row in seen * 2])
    assert rows(live_links.live_links_by_month(given)) == [
        ("cup", month(1), 1, 1, 1, 0, 0), ("cup", month(2), 2, 0, 0, 0, 1), ("cup", month(3), 2, 0, 0, 0, 0),
        ("cup", month(4), 2, 0, 0, 0, 0), ("cup", month(5), 1, 0, 0, 1, 0), ("liga", month(3), 0, 0, 1, 0, 0),
    ]


def test_surges_stand_out_from_the_weeks_before(spark):
    # 1 January 2024 is a Monday.  Four new urls, then twelve: exactly three times the mean of one week.
    weekly = {0: 4, 1: 12, 5: 10}
    given = [{"sheet": "Telegram", "domain": " WWW.a ", "url": f"{week}-{i}", "identified_at": day(1) + dt.timedelta(days=7 * week + 6)}
             for week, count in weekly.items() for i in range(count)]
    again = [dict(row, identified_at=row["identified_at"] + dt.timedelta(days=7)) for row in given]
    unnamed = [dict(row, domain="Unknown") for row in given] + [dict(row, url="Unknown") for row in given]
    table = findings(spark, given + again + unnamed)
    found = lambda **options: [tuple(r)[2:] for r in sorted(surges.surging_sites(table, **options).collect())]
    assert found(weeks=1) == [(dt.date(2024, 1, 8), 12, 4.0), (dt.date(2024, 2, 5), 10, 0.0)]
    assert found() == [(dt.date(2024, 1, 8), 12, 0.5), (dt.date(2024, 2, 5), 10, 2.0)]
    assert found(factor=6) == [(dt.date(2024, 1, 8), 12, 0.5)]
    assert found(weeks=3, min_urls=4) == [(dt.date(2024, 1, 1), 4, 0.0), (dt.date(2024, 1, 8), 12, 4 / 3), (dt.date(2024, 2, 5), 10, 0.0)]


def test_figures_grow_with_later_uploads(spark):
    given = [
        {"url": "a", "status": "Pending", "identified_at": day(1, 3), "uploaded_at": day(1, 9)},
        {"url": "a", "status": "Removed", "identified_at": day(1, 4), "uploaded_at": day(3, 9)},
        {"url": "a", "status": "Removed", "identified_at": day(1, 4), "uploaded_at": day(4, 9)},
        {"url": "b", "status": "Pending", "identified_at": day(1, 4), "uploaded_at": day(3, 1)},
        {"url": "b", "status": "Approved", "identified_at": day(2, 4), "uploaded_at": day(3, 1)},
    ]
    assert rows(known_figures.monthly_figures_as_known(findings(spark, given))) == [
        (month(1), month(1), 1, 1, 0, 0.0), (month(1), month(3), 3, 2, 1, 50.0), (month(1), month(4), 4, 2, 1, 50.0),
        (month(2), month(3), 1, 1, 1, 100.0),
    ]


def test_sites_go_to_the_origin_nearest_in_time(spark):
    site = lambda time, url="u", domain="s", fixture="F": {"sheet": "Infringing_urls", "fixture": fixture, "domain": domain, "url": url, "identified_at": time}
    origin = lambda time, domain, fixture="f ": {"sheet": "Source_urls", "fixture": fixture, "domain": domain, "url": "x", "identified_at": time}
    given = [
        origin(day(1, 2, 12), "b"), origin(day(1, 2, 12), "www.c"), origin(day(1, 2, 14), "A"), origin(day(1, 2, 13), "Unknown"),
        origin(day(1, 2, 13), "other", "G"), site(day(1, 2, 12, 59), "u1"), site(day(1, 2, 13), "u2", "WWW.S"), site(day(1, 2, 13), "u2"),
        # Exactly a day before and after still counts, across midnight too; a minute more does not.
        site(day(1, 1, 12), "u3", "t"), site(day(1, 3, 14), "u4"), site(day(1, 3, 14, 1), "u5"), site(day(1, 2), fixture="Unknown"),
    ]
    assert rows(origins.likely_origins(findings(spark, given))) == [("a", 3, 2, 1, 1), ("b", 2, 2, 2, 1), (None, 1, 1, 1, 1)]
    assert rows(origins.likely_origins(findings(spark, given), hours=1)) == [("a", 2, 1, 1, 1), ("b", 1, 1, 1, 1), (None, 3, 3, 2, 1)]
    assert rows(origins.likely_origins(findings(spark, given).where("false"))) == []


def test_loaders_disagree_on_swapped_tabs(spark):
    labels = ["Source_urls", "Infringing_urls", "Telegram", "SocialMediaPlatforms", "MobileApplications"]
    books = spark.createDataFrame(
        [(1, "a.xlsx", day(1), 1, labels), (2, "b.XLSX", day(1), 1, labels[:1]), (3, "c.csv", day(1), 1, labels)],
        "file_id long, file_name string, uploaded_at timestamp_ntz, byte_size long, tab_names array<string>",
    )
    cells = [(1, 1, "Enforcement_sheet_INFRINGING", "2024-01-01"), (1, 1, "enforcement_sheet_infringing", "?"), (2, 0, "enforcement_sheet_infringing", "2024-01-01"),
             (3, 0, "enforcement_sheet_infringing", "2024-01-01"), (9, 0, "x", None), (1, 0, None, "2024-01-01")]
    schema = RAW_SCHEMAS["infringing_urls"]
    raw = [tuple(dict(zip(("file_id", "tab_pos", "tab_name", "identification_timestamp"), row), row_no=i).get(n) for n in schema.names)
           for i, row in enumerate(cells)]
    sheet_rows = spark.createDataFrame(raw, schema).selectExpr("*", "'infringing_urls' AS source")
    for name in {f.name for other in RAW_SCHEMAS.values() for f in other.fields} - set(schema.names):
        sheet_rows = sheet_rows.selectExpr("*", f"CAST(NULL AS STRING) AS {name}")
    assert rows(loaders.loader_differences(sheet_rows, books)) == [
        ("infringing_urls", "Infringing_urls", False, False, 1, 1), ("infringing_urls", "Source_urls", True, True, 1, 1),
        ("infringing_urls", None, False, False, 2, 2), ("infringing_urls", None, True, False, 2, 2),
    ]
