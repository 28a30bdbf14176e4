"""Number expressions: typed-text coercion, truncation, safe percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from takedown_lens.functions.text import strip_text

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.  Thousands
# separators, suffixes such as K, hexadecimal and NaN/inf words do not match.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def coerce_number(c: Column | str) -> Column:
    """Typed text to a double, null unless the stripped text is a plain number
    with a finite value."""
    c = F.col(c) if isinstance(c, str) else c
    s = strip_text(c)
    v = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def truncate_number(c: Column | str) -> Column:
    """``coerce_number`` truncated toward zero; null beyond the bigint range."""
    number = coerce_number(c)
    return F.when((number >= -(2.0**63)) & (number < 2.0**63), number).cast("bigint")


def safe_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double, 0 when ``whole`` is 0 or null."""
    return F.coalesce(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), F.lit(0.0))


def sum_or_zero(c: Column) -> Column:
    """Aggregate sum that is 0, not null, over no values."""
    return F.coalesce(F.sum(c), F.lit(0))
