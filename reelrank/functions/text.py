"""String expressions shared by cleaning, matching and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as whitespace: ASCII space and
# controls, the information separators, NEL, no-break space and the Unicode
# space separators, line and paragraph separators.
_UNICODE_SPACE = (
    r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
_EDGE_SPACE = rf"^[{_UNICODE_SPACE}]+|[{_UNICODE_SPACE}]+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces too)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_title(c: Column) -> Column:
    """Lower-case and strip all surrounding Unicode whitespace; null stays null."""
    return F.lower(strip_unicode(c))


def is_blank(c: Column) -> Column:
    """True for null or a value made only of Unicode whitespace."""
    return c.isNull() | (F.length(strip_unicode(c)) == 0)


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and no-break spaces stay)."""
    return F.trim(c)


def number_text(c: Column) -> Column:
    """A double as text: shortest form with at least one decimal, 3.0E-4 below 0.001."""
    return c.cast("double").cast("string")


def genres_text(c: Column) -> Column:
    """Pipe-separated genres as a readable comma-separated list."""
    return F.replace(c, F.lit("|"), F.lit(", "))


def labelled(label: str, value: Column) -> Column:
    """``label + value``, or null when the value is null (so concat_ws drops it)."""
    return F.concat(F.lit(label), value)
