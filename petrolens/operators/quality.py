"""Data-quality audits: row counts and missing-value flags.

Each audit is one aggregation pass with no shuffle beyond a single-row merge.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def null_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``rows_read``, ``null_<c>`` for each column and ``flagged``.

    Only NULL counts; present but unparseable text does not.
    """
    counts = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]
    flagged = None
    for c in columns:
        cond = F.col(f"null_{c}") > 0
        flagged = cond if flagged is None else (flagged | cond)
    return (
        df.agg(F.count(F.lit(1)).alias("rows_read"), *counts)
        .withColumn("flagged", flagged)
    )


def warn_if_flagged(audit_row, source: str) -> None:
    """Log a warning for an audit row whose ``flagged`` is true."""
    if audit_row["flagged"]:
        detail = ", ".join(
            f"{k}={audit_row[k]}" for k in audit_row.asDict() if k.startswith("null_")
        )
        log.warning("%s has records with missing fields (%s); nothing removed", source, detail)
