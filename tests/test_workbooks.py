"""Workbook admission, validation and re-upload detection on uploads built
here (made-up file names and ids)."""

from __future__ import annotations

import datetime as dt

from takedown_lens.schema import WORKBOOKS_SCHEMA
from takedown_lens.sources.workbooks import duplicate_uploads, scan_workbook_files, with_workbook_flags

FIVE = ["Infringing_urls", "Source_urls", "Telegram", "SocialMediaPlatforms", "MobileApplications"]
NAMED = ["Enforcement_Sheet_Infringing", "enforcement_sheet_source", "telegram ", "SOCIALMEDIAPLATFORMS",
         "mobileapplications"]


def _workbooks(spark, rows):
    return spark.createDataFrame(rows, WORKBOOKS_SCHEMA)


def test_admission_by_last_extension(spark):
    t = dt.datetime(2024, 1, 1)
    names = ["a.xlsx", "b.XLSX", "c.Xlsx", "~$d.xlsx", "e.xls", "f.xlsm", "g.csv", "h.xlsx.bak", "xlsx", "i.xlsx "]
    df = _workbooks(spark, [(i, n, t, 1, FIVE) for i, n in enumerate(names)])
    admitted = sorted(r.file_name for r in scan_workbook_files(df).collect())
    assert admitted == ["a.xlsx", "b.XLSX", "c.Xlsx", "~$d.xlsx"]


def test_flags_for_both_loaders(spark):
    t = dt.datetime(2024, 1, 1)
    df = _workbooks(spark, [
        (1, "a.xlsx", t, 1, FIVE),
        (2, "b.xlsx", t, 1, NAMED),
        (3, "c.xlsx", t, 1, FIVE[:4]),
        (4, "d.xlsx", t, 1, None),
        (5, "e.xlsx", t, 1, FIVE + ["Notes"]),
    ])
    got = {r.file_id: r for r in with_workbook_flags(df).collect()}
    assert [got[i].positional_ok for i in (1, 2, 3, 4, 5)] == [True, True, False, False, True]
    assert got[1].named_found == 3 and got[1].missing_named == [
        "enforcement_sheet_infringing", "enforcement_sheet_source"]
    # 'telegram ' keeps its trailing space, so it does not match.
    assert got[2].named_found == 4 and got[2].missing_named == ["telegram"]
    assert got[4].readable is False and got[4].tab_count is None and got[4].named_found == 0


def test_duplicate_uploads(spark):
    t = dt.datetime(2024, 1, 1)
    df = _workbooks(spark, [
        (10, "w.xlsx", t + dt.timedelta(days=2), 100, FIVE),
        (11, "w.xlsx", t + dt.timedelta(days=1), 100, FIVE),
        (12, "w.xlsx", t + dt.timedelta(days=1), 100, FIVE),
        (13, "w.xlsx", t, 100, FIVE[::-1]),
        (14, "x.xlsx", t, 5, None),
        (15, "x.xlsx", t, 5, None),
        (16, "y.xlsx", t, 5, FIVE),
    ])
    got = sorted(tuple(r) for r in duplicate_uploads(df).collect())
    assert got == [("w.xlsx", 100, 3, 11, [10, 11, 12]), ("x.xlsx", 5, 2, 14, [14, 15])]


def test_without_reuploads_keeps_first_uploads_only(spark):
    from takedown_lens.sources.workbooks import without_reuploads

    t = dt.datetime(2024, 1, 1)
    wb = _workbooks(spark, [
        (1, "w.xlsx", t + dt.timedelta(days=1), 100, FIVE),
        (2, "w.xlsx", t, 100, FIVE),
        (3, "v.xlsx", t, 100, FIVE),
    ])
    findings = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "c")], "file_id bigint, url string")
    kept = sorted(tuple(r) for r in without_reuploads(findings, wb).collect())
    assert kept == [(2, "a"), (2, "b"), (3, "c")]
