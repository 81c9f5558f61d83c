"""What a new workbook edition changes, shown before it replaces the stored energy table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values closer than this share of the larger one differ by the order of addition alone.
TOLERANCE = 1e-9


def measures_of(df: DataFrame) -> list[str]:
    """The measure columns of an energy table: all of type DOUBLE."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def edition_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per country, year and measure that two cleaned editions give different values for.

    A value is the measure's sum over the edition's rows of the country and year; it is NULL where the
    edition has no such row, or lacks the measure.  ``change`` is ``added`` or ``removed`` if only the new
    or the old edition has the country and year, else ``changed``.

    Both editions are added up side by side in one grouped pass, so neither is joined with the other."""
    in_old, in_new = measures_of(old), measures_of(new)
    measures = list(dict.fromkeys([*in_old, *in_new]))

    def side(df: DataFrame, own: list[str], is_new: bool) -> DataFrame:
        values = [F.col(f"`{m}`") if m in own else F.lit(None).cast("double") for m in measures]
        return df.select("country", "year", F.lit(is_new).alias("is_new"), *(v.alias(f"m{k}") for k, v in enumerate(values)))

    def total(k: int, is_new: bool) -> F.Column:
        return F.sum(F.when(F.col("is_new") == is_new, F.col(f"m{k}")))

    sums = side(old, in_old, False).unionByName(side(new, in_new, True)).groupBy("country", "year").agg(
        F.bool_or(~F.col("is_new")).alias("had"), F.bool_or("is_new").alias("has"),
        F.array(*(F.struct(F.lit(m).alias("measure"), total(k, False).alias("old_value"), total(k, True).alias("new_value"))
                  for k, m in enumerate(measures))).alias("values"))
    change = F.when(~F.col("had"), "added").when(~F.col("has"), "removed").otherwise("changed")
    each = sums.select("country", "year", change.alias("change"), F.inline("values"))
    old_value, new_value = F.col("old_value"), F.col("new_value")
    apart = F.abs(old_value - new_value) >= TOLERANCE * F.greatest(F.abs(old_value), F.abs(new_value))
    differs = (old_value.isNull() != new_value.isNull()) | ((old_value != new_value) & apart)
    return each.where(differs).select(
        "country", "year", "measure", "change", "old_value", "new_value")
