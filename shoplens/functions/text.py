"""Text clean-up for reviews and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: with (?U), Java's \s covers the Unicode White_Space property (space, tab,
# newline, carriage return, form feed, vertical tab, U+0085, no-break and ideographic spaces and
# the other space separators). U+001C to U+001F are added because Python counts them too.
WHITE_SPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"

# Five consecutive digits: ASCII only, or any Unicode decimal digit (full-width included).
ASCII_ZIP = r"[0-9]{5}"
UNICODE_ZIP = r"(?U)\d{5}"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col: Column | str) -> Column:
    """Unicode lower case, runs of white space collapsed to one space, no space at either end.
    NULL stays NULL. Applying it twice gives the same text as applying it once."""
    collapsed = F.regexp_replace(F.lower(_c(col)), WHITE_SPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def ascii_zip(col: Column | str) -> Column:
    """First run of five ASCII digits, even inside a longer number; '' if none; NULL stays NULL."""
    return F.regexp_extract(_c(col), ASCII_ZIP, 0)


def unicode_zip_or_unknown(col: Column | str) -> Column:
    """First run of five Unicode decimal digits as written; 'UNKNOWN' when absent or NULL."""
    found = F.regexp_extract(_c(col), UNICODE_ZIP, 0)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit("UNKNOWN"))
