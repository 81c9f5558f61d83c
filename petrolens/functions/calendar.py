"""Calendar columns derived from a DATE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Calendar year, month number and ISO 8601 week of a date.

    The week sits beside the *calendar* year, so 2023-01-01 is year 2023,
    week 52.
    """
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "week_of_year": F.weekofyear(d),
    }


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month, as a DATE."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")
