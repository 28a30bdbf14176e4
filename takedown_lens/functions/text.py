"""Text cleaning expressions: placeholders, stripping, case and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from takedown_lens.schema import PLACEHOLDER_TEXTS, REMOVED_STATUSES, REMOVED_STATUSES_NORMALISED

# Every character that counts as white space when stripping cell text:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space, ogham space,
# en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A split point before every letter that follows a non-letter.
WORD_START = r"(?<=\P{L})(?=\p{L})"

# The ASCII digits that end a label.
TRAILING_DIGITS = r"(\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The placeholder texts as a SQL list; none holds a quote or backslash.
_PLACEHOLDER_SQL = "(" + ", ".join(f"'{t}'" for t in PLACEHOLDER_TEXTS) + ")"


def null_placeholder(c: Column | str) -> Column:
    """Null when the whole cell text is empty or a missing-value placeholder."""
    if isinstance(c, str):
        # One parsed expression instead of one literal per placeholder.
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN {_PLACEHOLDER_SQL} THEN NULL ELSE {name} END")
    return F.when(~c.isin(*PLACEHOLDER_TEXTS), c)


def strip_text(c: Column | str) -> Column:
    """Remove outer white space, tabs and no-break spaces included."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def normalise_text(c: Column | str) -> Column:
    """Lower-case and strip."""
    return F.lower(strip_text(c))


def site_name(c: Column | str) -> Column:
    """A site, channel or platform lower-cased and stripped, without one leading ``www.``."""
    return F.regexp_replace(normalise_text(c), "^www[.]", "")


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter and
    lower-case every other letter: ``match-day 3`` gives ``Match-Day 3``."""
    parts = F.split(_col(c), WORD_START)
    return F.array_join(
        F.transform(
            parts,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ),
        "",
    )


def trailing_number(c: Column | str) -> Column:
    """The digits that end a label as a bigint; null when it ends otherwise."""
    digits = F.regexp_extract(_col(c), TRAILING_DIGITS, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_removed(status: Column | str = "status") -> Column:
    """A completed takedown: status exactly ``Approved`` or ``Removed``."""
    return F.coalesce(_col(status).isin(*REMOVED_STATUSES), F.lit(False))


def is_removed_normalised(status: Column) -> Column:
    """Name-mode removal test on an already normalised status expression."""
    return F.coalesce(status.isin(*REMOVED_STATUSES_NORMALISED), F.lit(False))


def count_removed(status: Column | str = "status") -> Column:
    """Aggregate: rows of the group that are completed takedowns."""
    return F.count_if(is_removed(status))


def any_removed(status: Column | str = "status") -> Column:
    """Aggregate: whether any row of the group is a completed takedown."""
    return F.coalesce(F.bool_or(is_removed(status)), F.lit(False))
