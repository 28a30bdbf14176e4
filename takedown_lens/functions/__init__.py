"""Column expressions used by every job; all run inside Spark's JVM."""

from takedown_lens.functions.numbers import (
    coerce_number,
    safe_pct,
    sum_or_zero,
    truncate_number,
)
from takedown_lens.functions.text import (
    any_removed,
    count_removed,
    is_removed,
    is_removed_normalised,
    normalise_text,
    null_placeholder,
    site_name,
    strip_text,
    title_case,
    trailing_number,
)
from takedown_lens.functions.times import (
    month_label,
    month_start,
    parse_identification_time,
)

__all__ = [
    "coerce_number", "safe_pct", "sum_or_zero", "truncate_number",
    "any_removed", "count_removed", "is_removed", "is_removed_normalised", "normalise_text", "null_placeholder",
    "site_name", "strip_text", "title_case", "trailing_number",
    "month_label", "month_start", "parse_identification_time",
]
