"""Time expressions: identification times typed as text, calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from takedown_lens.functions.text import strip_text

# ISO date, optionally with hh:mm or hh:mm:ss after a space or T, and a
# fraction of 1 to 6 digits after the seconds.
ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?$"
)
# Month-first date MM/DD/YYYY, optionally with a space and hh:mm[:ss].
US_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})((?: (?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?)$"
# Rewrites a month-first match into ISO order.
US_TO_ISO = "$3-$1-$2$4"


def parse_identification_time(c: Column | str) -> Column:
    """Typed identification time to ``timestamp_ntz``.

    Accepts ISO dates and date-times and month-first ``MM/DD/YYYY`` dates with
    an optional clock time; the clock time is kept as written, with no zone.
    Anything else (bare spreadsheet day numbers, impossible dates such as
    30 February, placeholders, junk) gives null.  The text pattern is checked
    first so that the cast never sees a form it would read differently.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = strip_text(c)
    iso = (
        F.when(s.rlike(ISO_TIME_PATTERN), s)
        .when(s.rlike(US_TIME_PATTERN), F.regexp_replace(s, US_TIME_PATTERN, US_TO_ISO))
    )
    return iso.try_cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def month_label(month: Column | str) -> Column:
    """English month abbreviation and year, e.g. ``Jan 2024``."""
    month = F.col(month) if isinstance(month, str) else month
    return F.date_format(month, "MMM yyyy")
