"""The positional and name-mode loads stated as DuckDB SQL over the raw
tables (registered under their table names), used to check the Spark jobs
against an independent engine."""

from __future__ import annotations

from takedown_lens.functions import duckdb_sql as q
from takedown_lens.schema import (
    CLEAN_NAMES,
    DEFAULT_STATUS,
    FINDINGS_COLUMNS,
    NAMED_TABS,
    RAW_CELL_COLUMNS,
    RAW_CELL_TYPES,
    SHEET_TABLES,
    UNKNOWN,
)

TEXT_CELLS = tuple(c for c in RAW_CELL_COLUMNS if RAW_CELL_TYPES[c].typeName() == "string")
DEFAULTS = {
    "propertyname": UNKNOWN,
    "fixtures": UNKNOWN,
    "domainname": UNKNOWN,
    "url": UNKNOWN,
    "status": DEFAULT_STATUS,
}


def _raw_rows_sql() -> str:
    parts = [f"SELECT '{t}' AS source, * FROM {t}" for t in SHEET_TABLES]
    return " UNION ALL BY NAME ".join(parts)


def _workbook_flags_sql() -> str:
    return (
        "SELECT file_id, uploaded_at, "
        "coalesce(contains(file_name, '.') AND lower(split_part(file_name, '.', -1)) = 'xlsx', false) AS admitted, "
        "tab_names IS NOT NULL AS readable, len(tab_names) AS tab_count "
        "FROM workbooks"
    )


def _findings_sql() -> str:
    cells = []
    for raw in RAW_CELL_COLUMNS:
        if raw == "identification_timestamp":
            continue
        value = q.null_placeholder(raw) if raw in TEXT_CELLS else raw
        if raw in DEFAULTS:
            value = f"coalesce({value}, {q.quote(DEFAULTS[raw])})"
        cells.append(f"{value} AS {CLEAN_NAMES[raw]}")
    ts = q.parse_time(q.null_placeholder("identification_timestamp"))
    return (
        f"SELECT * FROM (SELECT r.file_id, {q.sheet_label('r.tab_pos')} AS sheet, r.row_no, "
        f"{ts} AS identified_at, w.uploaded_at, {', '.join(cells)} "
        f"FROM ({_raw_rows_sql()}) r JOIN ({_workbook_flags_sql()}) w ON r.file_id = w.file_id "
        f"WHERE w.admitted AND w.readable AND w.tab_count >= 5 AND r.tab_pos BETWEEN 0 AND 4) "
        f"WHERE identified_at IS NOT NULL"
    )


def _rejects_sql() -> str:
    ts = q.parse_time(q.null_placeholder("identification_timestamp"))
    reason = (
        "CASE WHEN w.file_id IS NULL THEN 'unknown_workbook' "
        "WHEN NOT w.admitted THEN 'not_admitted' "
        "WHEN NOT (w.readable AND coalesce(w.tab_count >= 5, false)) OR r.tab_pos NOT BETWEEN 0 AND 4 "
        "THEN 'positional_tabs' "
        f"WHEN {ts} IS NULL THEN 'no_time' END"
    )
    return (
        f"SELECT * FROM (SELECT r.source, r.file_id, r.row_no, {reason} AS reason, "
        f"r.identification_timestamp AS raw_time "
        f"FROM ({_raw_rows_sql()}) r LEFT JOIN ({_workbook_flags_sql()}) w ON r.file_id = w.file_id) "
        f"WHERE reason IS NOT NULL"
    )


def _normalised_sql() -> str:
    cells = []
    for raw in RAW_CELL_COLUMNS:
        value = q.null_placeholder(raw) if raw in TEXT_CELLS else raw
        if raw in ("propertyname", "fixtures"):
            value = q.normalise_text(value)
        cells.append(f"{value} AS {raw}")
    wanted = "CASE source " + " ".join(
        f"WHEN '{t}' THEN '{n}'" for t, n in zip(SHEET_TABLES, NAMED_TABS)
    ) + " END"
    return (
        f"SELECT r.file_id, lower(r.tab_name) AS sheet, r.row_no, {', '.join(cells)} "
        f"FROM ({_raw_rows_sql()}) r "
        f"WHERE lower(r.tab_name) = {wanted} "
        f"AND r.file_id IN (SELECT file_id FROM ({_workbook_flags_sql()}) WHERE admitted)"
    )


# Positional findings (with ``uploaded_at``) in DuckDB SQL.
FINDINGS_SQL = _findings_sql()
# Rows the positional load leaves out, with the reason, in DuckDB SQL.
INGEST_REJECTS_SQL = _rejects_sql()
# Name-mode rows in DuckDB SQL.
NORMALISED_SQL = _normalised_sql()
INGEST_FINDINGS_SQL = f"SELECT {', '.join(FINDINGS_COLUMNS)} FROM ({FINDINGS_SQL})"


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ", ".join(f"{name} AS ({sql})" for name, sql in ctes) + " " + body


def with_findings(body: str, *ctes: tuple[str, str]) -> str:
    """A query over the positional findings, named ``findings``, after any
    further named subqueries ``(name, sql)``."""
    return _with([("findings", FINDINGS_SQL), *ctes], body)


def with_normalised(body: str, *ctes: tuple[str, str]) -> str:
    """A query over the name-mode rows, named ``normalised``."""
    return _with([("normalised", NORMALISED_SQL), *ctes], body)

INGEST_FINDINGS_NORMALISED_SQL = NORMALISED_SQL
