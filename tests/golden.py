"""A small hand-built upload: one clean five-tab workbook with the thirteen
sheet rows whose results are worked out by hand, plus odd uploads (a CSV
file, a four-tab workbook, a re-upload, rows of an unknown file).  All
names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from takedown_lens.schema import FINDINGS_SCHEMA, RAW_SCHEMAS, SHEET_TABLES

LABELS = ["Infringing_urls", "Source_urls", "Telegram", "SocialMediaPlatforms", "MobileApplications"]

WORKBOOKS = [
    # file_id, file_name, uploaded_at, byte_size, tab_names
    (1, "week1.xlsx", dt.datetime(2024, 4, 10, 9, 0), 1000, LABELS),
    (2, "week1.csv", dt.datetime(2024, 4, 10, 9, 5), 500, ["Sheet1"]),
    (3, "four.XLSX", dt.datetime(2024, 4, 11, 9, 0), 800, LABELS[:4]),
    (4, "broken.xlsx", dt.datetime(2024, 4, 12, 9, 0), 10, None),
]

# (tab_pos, propertyname, fixtures, domainname, url, status, time, matchday, extra cells)
GOLDEN_ROWS = [
    (0, "League A", "F1", "a.example", "u1", "Removed", "2024-01-05 10:00:00", "Matchday 1", {}),
    (0, "League A", "F1", "a.example", "u1", "Approved", "2024-01-06 10:00:00", " matchday 1 ", {}),
    (0, "League A", "F2", "b.example", "u2", None, "2024-01-31 23:59:59", "MATCHDAY 10", {}),
    (1, None, "N/A", None, "", "Pending", "2024-04-01 00:00:00", None, {}),
    (1, "League B", "F3", "c.example", "u3", "Removed", "not a date", "Matchday 2", {}),
    (2, "League A", "F1", "chan1", "t1", "Removed", "2024-01-10 12:00:00", "Matchday 2",
     {"views": "100", "channelsubscribers": "1000", "channelstatus": "Suspended", "channeltype": "Public",
      "channelname": "One"}),
    (2, "League A", "F1", "chan1", "t2", "Pending", "01/11/2024 12:00", "Matchday 2",
     {"views": "1,200", "channelsubscribers": "1000", "channelstatus": "Suspended", "channeltype": "Public",
      "channelname": "One"}),
    (2, "League B", "F3", "chan2", "t3", "removed ", "2024-03-02T12:00:00", "Matchday 10",
     {"views": "50.5", "channelsubscribers": "300", "channelstatus": "Active", "channeltype": "Private",
      "channelname": None}),
    (2, "League B", "F2", "chan3", "t1", "Approved", "2024-03-03 12:00:00", None,
     {"views": None, "channelsubscribers": "1.2K", "channelstatus": None, "channeltype": "public",
      "channelname": "Three"}),
    (3, "League A", "F2", "video.example", "s1", "Removed", "2024-04-02 12:00:00", "Matchday 1",
     {"posts": 3, "engagement_rate": 0.5, "accountname": "x"}),
    (3, "League A", "F2", "video.example", "s2", "Pending", "2024-04-03 12:00:00", "Matchday 1",
     {"posts": None, "engagement_rate": 0.25, "accountname": "x"}),
    (3, "League B", "F3", "photo.example", "s3", "Approved", "2024-04-04 12:00:00", "Matchday 2",
     {"posts": 4, "engagement_rate": None, "accountname": "y"}),
    (4, "League B", "F3", "store.example", "m1", "Pending", "2024-04-05 12:00:00", None,
     {"appname": "app1", "downloads": 500}),
]

# Rows of other uploads, all left out by the positional load, with the
# reason expected for each: (file_id, tab_pos, reason).
ODD_ROWS = [(2, 0, "not_admitted"), (3, 0, "positional_tabs"), (99, 0, "unknown_workbook")]


def _table_rows(table: str) -> list[dict]:
    pos = SHEET_TABLES.index(table)
    out = []
    for i, (tab_pos, prop, fix, dom, url, status, ts, md, extra) in enumerate(GOLDEN_ROWS):
        if tab_pos != pos:
            continue
        out.append({"file_id": 1, "tab_pos": tab_pos, "tab_name": LABELS[tab_pos], "row_no": i + 2,
                    "propertyname": prop, "fixtures": fix, "domainname": dom, "url": url, "status": status,
                    "identification_timestamp": ts, "matchday": md, **extra})
    if pos == 0:
        for j, (file_id, tab_pos, _) in enumerate(ODD_ROWS):
            out.append({"file_id": file_id, "tab_pos": tab_pos, "tab_name": "x", "row_no": 2 + j,
                        "propertyname": "League C", "fixtures": "F9", "domainname": "z.example", "url": "z",
                        "status": "Removed", "identification_timestamp": "2024-02-01", "matchday": "Final"})
    return out


def _arrow_type(spark_type) -> pa.DataType:
    return {"long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "double": pa.float64()}[
        spark_type.typeName()
    ]


def write_golden_tables(folder: Path) -> Path:
    """Write the raw tables as ``<folder>/<table>.parquet`` files."""
    folder.mkdir(parents=True, exist_ok=True)
    wb_schema = pa.schema([("file_id", pa.int64()), ("file_name", pa.string()), ("uploaded_at", pa.timestamp("us")),
                           ("byte_size", pa.int64()), ("tab_names", pa.list_(pa.string()))])
    cols = list(zip(*WORKBOOKS))
    pq.write_table(pa.table([list(c) for c in cols], schema=wb_schema), folder / "workbooks.parquet")
    for table in SHEET_TABLES:
        schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in RAW_SCHEMAS[table].fields])
        rows = _table_rows(table)
        data = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(data, schema=schema), folder / f"{table}.parquet")
    return folder


def rows(df):
    """The rows of a result as sorted tuples."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def findings(spark, given: list[dict]):
    """Findings with the given cells, the others null."""
    upload = [StructField("uploaded_at", TimestampNTZType())] if "uploaded_at" in given[0] else []
    schema = StructType([*FINDINGS_SCHEMA.fields, *upload])
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in given], schema)
