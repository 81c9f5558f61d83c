"""Division that yields NULL instead of failing on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when ``den`` is NULL or 0."""
    den = _col(den)
    return F.when(den != 0, _col(num) / den)


def relative_change(cur: Column | str, prev: Column | str) -> Column:
    """``(cur - prev) / prev`` as a fraction, NULL when ``prev`` is NULL or 0."""
    prev = _col(prev)
    return F.when(prev != 0, (_col(cur) - prev) / prev)
