"""A refresh that keeps the stored tables when a delivery has lost data.

A damaged source can still be read: a column arrives empty, or half the rows
are missing.  A plain refresh would overwrite good tables with it.  Here the new
tables are written first and compared with the stored ones column by column.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens.plans.publishing import LAYOUTS, RunDate, cleaned_tables
from petrolens.sinks.tables import default_table_root, point_tables, qualified, write_version

log = logging.getLogger(__name__)

MIN_KEPT = 0.9
COMPARISON = "table_name string, column_name string, stored_known long, new_known long, lost boolean, replaced boolean"


def _known(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return c != ""
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return (c != 0) & ~F.isnan(c)
    return c != 0 if isinstance(field.dataType, T.NumericType) else c.isNotNull()


def known_cells(table: DataFrame) -> dict[str, int]:
    """How many cells of each column say something: neither NULL, NaN, zero nor empty text."""
    counts = table.agg(*(F.count_if(_known(f)).alias(f"c{i}") for i, f in enumerate(table.schema))).first()
    return dict(zip(table.columns, counts))


def refresh_guarded(spark: SparkSession, sources: dict[str, DataFrame], run_date: RunDate = None, min_kept: float = MIN_KEPT,
                    table_root: str | None = None, database: str | None = None) -> DataFrame:
    """Clean the raw ``sources`` and replace the three tables, unless any column lost data.

    A column is lost if its known cells number less than ``min_kept`` times those of the
    stored table; one that is missing has none.  Then all three tables stay as they were
    and the lost columns are logged.  Returns the comparison, one row per table and column.
    A table that is not stored yet has nothing to lose."""
    root = table_root or default_table_root(spark)
    staged = {name: write_version(df, root, name, LAYOUTS.get(name)) for name, df in cleaned_tables(sources, run_date).items()}
    rows = []
    for name, path in staged.items():
        stored = known_cells(spark.table(qualified(name, database))) if spark.catalog.tableExists(qualified(name, database)) else {}
        new = known_cells(spark.read.parquet(path))
        rows += [(name, c, stored.get(c, 0), new.get(c, 0), new.get(c, 0) < min_kept * stored.get(c, 0)) for c in {**stored, **new}]
    lost = [f"{name}.{column}" for name, column, *_, is_lost in rows if is_lost]
    if lost:
        log.warning("data lost in %s; nothing replaced", ", ".join(lost))
    else:
        point_tables(spark, staged, database)
    return spark.createDataFrame([(*row, not lost) for row in rows], COMPARISON)
