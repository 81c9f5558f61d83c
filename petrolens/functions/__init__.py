"""Column expressions built only from ``pyspark.sql.functions``.

They stay inside whole-stage code generation: no Python runs per row.
"""

from petrolens.functions.arithmetic import relative_change, safe_ratio
from petrolens.functions.calendar import calendar_columns, month_start
from petrolens.functions.parsing import (
    clean_text,
    parse_feed_date,
    parse_feed_number,
)

__all__ = [
    "calendar_columns",
    "clean_text",
    "month_start",
    "parse_feed_date",
    "parse_feed_number",
    "relative_change",
    "safe_ratio",
]
