"""De-duplication operators.

``keep_first`` keeps, per key, the row that comes first in an explicit order.
It is written as a grouped ``min`` over a struct whose leading fields are the
order columns, not as a ``row_number`` window: the aggregate runs partially on
each input partition before the shuffle, so a key that holds a large share of
the rows is reduced to one candidate per partition instead of landing whole in
one task.  NULL keys form one group, as in a SQL ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST = "__first"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the one with the smallest ``order``.

    Rows tied on ``order`` are decided by the remaining columns, so the result
    is deterministic.  Column order is preserved.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    firsts = df.groupBy(*[F.col(k) for k in keys]).agg(F.min(packed).alias(_FIRST))
    return firsts.select(
        *[F.col(c) if c in keys else F.col(f"{_FIRST}.`{c}`").alias(c) for c in df.columns]
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one (NULL equals NULL)."""
    return df.distinct()
