"""Tolerant parsing of feed text into dates and numbers, and text cleaning.

The feed sends dates and prices as text with assorted dirt.  A bad cell becomes
NULL instead of failing the job:

* a date qualifies only if the whole text is year-month-day with a 4-digit year
  and 1- or 2-digit month and day, and names a real calendar day;
* a number qualifies only if, inside optional ASCII white space, it is a
  decimal with optional sign and exponent, or ``inf``/``infinity`` in any case.
  ``NaN``, ``1,5``, ``1d`` or hexadecimal forms do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of a feed date: year-month-day.
DATE_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}\z"

# ASCII white space allowed around a number: space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"

# Whole-text shape of a feed number.
NUMBER_SHAPE = (
    r"(?i)^" + ASCII_SPACE + r"*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)"
    + ASCII_SPACE + r"*$"
)

# White space stripped from the ends of text cells: the Unicode White_Space
# characters plus the separators U+001C to U+001F.
WHITE_SPACE_CLASS = (
    r"[\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
OUTER_SPACE = "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + "+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_date(c: Column | str) -> Column:
    """Text -> DATE, NULL unless the whole text is a real year-month-day date."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def parse_feed_number(c: Column | str) -> Column:
    """Text -> DOUBLE, NULL unless the text is a plain decimal or infinity."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_SHAPE), c.try_cast("double"))


def clean_text(c: Column | str) -> Column:
    """Remove every double quote, then strip white space from both ends."""
    c = _col(c)
    return F.regexp_replace(F.translate(c, '"', ""), OUTER_SPACE, "")
