"""Calendar dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: Column | str) -> Column:
    """A `yyyy-MM-dd` text as a date; NULL when the text has another shape or names no real
    day (such as 2023-02-30). Never fails, with ANSI mode on or off."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def month_text(date_col: Column | str) -> Column:
    """The `yyyy-MM` month of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")
