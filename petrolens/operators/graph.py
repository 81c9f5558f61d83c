"""Connected components of linked rows.

Links are contracted by alternating two steps until nothing changes.  The large
step ties every larger neighbour of a node to the smallest node around it; the
small step does the same for the smaller ones.  Chains shorten by a constant
factor each round, so the number of rounds follows the logarithm of the longest
chain.  Smallest neighbours are grouped minima with partial aggregation, so a
node with very many links does not load one task.  Each round is checkpointed
to the shared work folder, which keeps the plan short and lets a lost executor
recompute only the last round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolens.session import work_root


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_step(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_step(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is tied to by any chain of links.

    Nodes that stand in no link, or in links to themselves or NULL only, are not returned."""
    work_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = links.distinct().checkpoint()
    before = _fingerprint(links)
    while True:
        links = _small_step(_large_step(links).distinct()).distinct().checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def label_components(rows: DataFrame, id_col: str, link_cols: Sequence[str]) -> DataFrame:
    """Return ``rows`` with a ``component`` column: the smallest ``id_col`` of the row's component.

    Two rows are linked when they hold the same non-NULL value in any of the
    link columns.  ``id_col`` must be unique."""
    work_root(rows.sparkSession)
    rows = rows.checkpoint()

    def links(column: str) -> DataFrame:
        first = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(id_col).alias("_first"))
        return rows.join(first, column).select(F.col(id_col).alias("_row"), "_first")

    found = connected_components(reduce(DataFrame.union, map(links, link_cols)), "_row", "_first")
    return rows.join(found, rows[id_col] == found["node"], "left").select(
        *rows.columns, F.coalesce("component", id_col).alias("component"))
