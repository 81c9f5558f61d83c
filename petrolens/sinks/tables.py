"""Publishing cleaned tables: versioned Parquet folders behind catalog tables.

Replacing a table never deletes or rewrites files in place.  Each write goes
to a fresh version folder ``<root>/<table>/v<UTC time>-<id>/``; only when every
table of a run has been written is each name re-pointed at its new folder, by
replacing a view.  A failed run therefore leaves every table as it was, and the earlier
versions stay available for rollback; pruning them is left to the operator.

Layouts: ``cluster_by_date`` and ``cluster_by_country`` deal the
rows into ranges before writing, so each file holds a contiguous, non-overlapping key
range sorted within the file -- Parquet min/max statistics then let a
date-range or single-country read skip most files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from petrolens.session import work_root

Layout = Callable[[DataFrame], DataFrame]

# Rows that a file should hold at most; only a single date or country with more rows spans files.
ROWS_PER_FILE = 2_000_000


def default_table_root(spark: SparkSession) -> str:
    """Tables live below the shared work folder unless a root is given."""
    return os.path.join(work_root(spark), "warehouse")


def in_ranges(df: DataFrame, key: str, rows_per_part: int, together: Sequence[str] | None = None) -> DataFrame:
    """Rows in partitions that hold separate ranges of ``key``, each numbered in the new column ``_part``.

    The ranges follow from the number of rows of each key.  A key with more than
    ``rows_per_part`` rows is dealt over partitions of its own, so it does not
    load one task; rows equal in the columns ``together`` (by default, in all) stay
    in one partition.  One row per key comes to the Spark driver: keys are dates or
    countries, whose number is bounded.
    """
    parts: list[tuple] = []
    part, room = 0, rows_per_part
    for value, n in df.groupBy(key).count().orderBy(F.asc_nulls_first(key)).collect():
        spread = -(-n // rows_per_part)
        if parts and n > room:
            part, room = part + 1, rows_per_part
        parts.append((value, part, spread))
        part, room = (part + spread, rows_per_part) if spread > 1 else (part, room - n)
    if not parts:
        return df.withColumn("_part", F.lit(0))
    ranges = F.broadcast(df.sparkSession.createDataFrame(parts, StructType([
        StructField("_key", df.schema[key].dataType), *StructType.fromDDL("_part int, _spread int")])))
    dealt = F.col("_part") + F.pmod(F.xxhash64(*(together or df.columns)), F.col("_spread")).cast("int")
    placed = df.join(ranges, df[key].eqNullSafe(ranges["_key"])).withColumn("_part", dealt)
    n_parts = max(first + spread for _, first, spread in parts)
    return placed.select(*df.columns, "_part").repartitionById(n_parts, "_part")


def cluster(df: DataFrame, key: str, order: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows in partitions that hold separate ranges of ``key``, sorted by ``order`` in each."""
    return in_ranges(df, key, rows_per_file).sortWithinPartitions(*order).select(*df.columns)


def cluster_by_date(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Non-overlapping date ranges per file, rows sorted by date in each."""
    return cluster(df, "date", ["date"], rows_per_file)


def cluster_by_country(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Non-overlapping country ranges per file, sorted by country and year."""
    return cluster(df, "country", ["country", "year"], rows_per_file)


def new_version_path(root: str, table: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(root, table, f"v{stamp}-{uuid.uuid4().hex[:8]}")


def write_version(df: DataFrame, root: str, table: str, layout: Layout | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and return its folder.

    A range layout counts its input before the shuffle that writes it, so
    the input is persisted for the write and computed once.
    """
    path = new_version_path(root, table)
    if layout is None:
        df.write.mode("errorifexists").parquet(path)
        return path
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        layout(kept).write.mode("errorifexists").parquet(path)
    finally:
        kept.unpersist()
    return path


def qualified(table: str, database: str | None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def _kind(spark: SparkSession, table: str, database: str | None) -> str | None:
    """What the catalog holds under the name; fails if that is a table that owns its data."""
    dotted = f"{database}.{table}" if database else table
    if not spark.catalog.tableExists(dotted):
        return None
    kind = spark.catalog.getTable(dotted).tableType
    if kind not in ("EXTERNAL", "VIEW"):
        raise RuntimeError(f"{qualified(table, database)} is a {kind} table; refusing to replace it")
    return kind


def point_tables(spark: SparkSession, paths: Mapping[str, str], database: str | None = None) -> None:
    """Make each name a view of its Parquet folder, in ``database`` (created if needed).

    All names are checked first, so a refused one leaves every table as it was.
    A view is then replaced by one statement, and readers never find it missing.
    An external table of that name is dropped once, which removes no data."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    kinds = {table: _kind(spark, table, database) for table in paths}
    for table, path in paths.items():
        if kinds[table] == "EXTERNAL":
            spark.sql(f"DROP TABLE IF EXISTS {qualified(table, database)}")
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(table, database)} AS SELECT * FROM parquet.`{path}`")


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str | None = None,
                   layouts: Mapping[str, Layout] | None = None, database: str | None = None) -> dict[str, str]:
    """Stage every table as a new version, then re-point all of them.

    Nothing is re-pointed unless every write succeeded.  Returns the version
    folder of each table.  With ``database`` (for example ``public``) the
    tables are registered there, so SQL can name them ``public.<table>``.
    """
    root = root or default_table_root(spark)
    layouts = layouts or {}
    staged = {name: write_version(df, root, name, layouts.get(name)) for name, df in tables.items()}
    point_tables(spark, staged, database)
    return staged


def publish_table(spark: SparkSession, table: str, df: DataFrame, root: str | None = None,
                  layout: Layout | None = None, database: str | None = None) -> DataFrame:
    """Replace one table (schema and rows) and return it as read back."""
    publish_tables(spark, {table: df}, root, {table: layout} if layout else None, database)
    return spark.table(qualified(table, database))
