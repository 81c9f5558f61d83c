"""Profiles of whole tables: missing values, distinct values and ranges of every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An error of about 0.8 % in the number of distinct values.
SKETCH_BITS = 14


def _present(field: T.StructField) -> Column:
    """The column, NULL where it is missing: NaN is."""
    column = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(column), column)
    return column


def _as_text(field: T.StructField) -> Column:
    """A text for each distinct value.  It is never empty, since sketches overlook empty texts."""
    column = _present(field)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        column = F.to_json(F.struct(column))
    elif isinstance(field.dataType, T.BinaryType):
        column = F.hex(column)
    elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        column = column + F.lit(0.0)  # minus zero is zero
    return F.concat(F.lit("="), column.cast("string"))


def _figures(field: T.StructField) -> Column:
    present = _present(field)
    number = present.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
    # Without any value there is no sketch to read.
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(present.isNotNull(), _as_text(field)), SKETCH_BITS))
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(present.isNull()).alias("n_missing"), F.coalesce(distinct, F.lit(0)).cast("long").alias("n_distinct"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of any table, from one pass over it and without a shuffle of its rows.

    ``n_missing`` counts NULL and NaN; empty texts are values.  ``n_distinct`` is estimated.  Numeric
    columns have their smallest and largest value."""
    return df.agg(F.array(*map(_figures, df.schema.fields)).alias("figures")).select(F.inline("figures"))
