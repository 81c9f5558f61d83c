"""Joins against reference tables whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest reference side, in rows, that is shipped whole to every executor.
# The sides joined this way are narrow (a few short text or date columns), so
# this bounds a broadcast to a few tens of megabytes.
BROADCAST_MAX_ROWS = 200_000


def join_reference(left: DataFrame, right: DataFrame, on: Sequence[str] | Column, how: str,
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``left`` with a reference table ``right``.

    ``right`` is counted first; it is broadcast only when it has at most
    ``max_rows`` rows, otherwise both sides are shuffled on the join key and
    adaptive execution handles skew.
    """
    if right.count() <= max_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)
