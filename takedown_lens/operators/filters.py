"""The view filter: property, fixture list, inclusive time range and sheet."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takedown_lens.schema import SHEET_LABELS


def ntz_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal that keeps the clock time as written."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


@dataclass(frozen=True)
class FindingsFilter:
    """Optional narrowing of the findings behind every view.

    * ``property``: exact, case-sensitive match on the cleaned value
      (``Unknown`` included); ``None`` means no filter.
    * ``fixtures``: fixture must equal one of them; empty means no filter.
    * ``start``/``end``: ``identified_at`` between them, both ends inclusive,
      applied only when both are given.
    * ``sheet``: one sheet label.
    * ``view``: the sheet that a view is about, set by the view itself.  A
      Telegram view filtered to another sheet is empty.
    """

    property: str | None = None
    fixtures: tuple[str, ...] = ()
    start: datetime | str | None = None
    end: datetime | str | None = None
    sheet: str | None = None
    view: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "fixtures", tuple(self.fixtures or ()))
        if self.sheet is not None and self.sheet not in SHEET_LABELS:
            raise ValueError(f"unknown sheet label: {self.sheet!r}")

    def with_sheet(self, sheet: str) -> "FindingsFilter":
        return replace(self, view=sheet)

    def predicate(self) -> Column | None:
        parts = []
        if self.property is not None:
            parts.append(F.col("property") == F.lit(self.property))
        if self.fixtures:
            parts.append(F.col("fixture").isin(*self.fixtures))
        if self.start is not None and self.end is not None:
            parts.append(F.col("identified_at").between(ntz_literal(self.start), ntz_literal(self.end)))
        for sheet in (self.sheet, self.view):
            if sheet is not None:
                parts.append(F.col("sheet") == F.lit(sheet))
        return reduce(lambda a, b: a & b, parts) if parts else None

    def apply(self, findings: DataFrame) -> DataFrame:
        pred = self.predicate()
        return findings if pred is None else findings.where(pred)


def filtered_findings(findings: DataFrame, flt: FindingsFilter | None = None) -> DataFrame:
    """The detail rows behind every view: findings passing every given filter."""
    return findings if flt is None else flt.apply(findings)


def for_sheet(flt: FindingsFilter | None, sheet: str) -> FindingsFilter:
    """``flt`` narrowed to one sheet (the Telegram and social views)."""
    return (flt or FindingsFilter()).with_sheet(sheet)


def filtered_findings_job(spark, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    from takedown_lens.sources.ingest import load_findings

    return load_findings(spark, source_dir, flt)


def _filtered_findings_sql() -> str:
    from takedown_lens.sources.ingest_sql import INGEST_FINDINGS_SQL

    return INGEST_FINDINGS_SQL


# With no filter given, the detail rows are every finding (DuckDB SQL).
FILTERED_FINDINGS_SQL = _filtered_findings_sql()
