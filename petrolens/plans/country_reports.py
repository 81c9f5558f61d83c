"""Reports over the country reference table (``geogist``).

The list repeats codes for alias rows (two names of one country), so a join
on a code can multiply rows; these reports find and group those aliases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.operators.graph import label_components
from petrolens.plans.cleaning import GEOGIST_SQL, geogist

CODE_COLUMNS = ["alpha_2_code", "alpha_3_code", "numeric_code"]


def code_collisions(countries: DataFrame) -> DataFrame:
    """Alpha-3 codes held by two or more rows, with the rows' names."""
    return (
        countries.where(F.col("alpha_3_code").isNotNull())
        .groupBy("alpha_3_code")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_join(F.array_sort(F.collect_set("country")), "|").alias("names"),
        )
        .where(F.col("n_rows") >= 2)
    )


def country_code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alpha-3 codes held by two or more rows, with the rows' names -- over the country cells of
    ``source_dir``, cleaned first."""
    return code_collisions(geogist(spark, source_dir))


COUNTRY_CODE_COLLISIONS_SQL = f"""
WITH geogist AS ({GEOGIST_SQL})
SELECT alpha_3_code, count(*) AS n_rows,
       array_to_string(list_sort(list_distinct(list(country))), '|') AS names
FROM geogist WHERE alpha_3_code IS NOT NULL
GROUP BY alpha_3_code HAVING count(*) >= 2
"""


def alias_groups(countries: DataFrame) -> DataFrame:
    """Every country row with the group of rows it is an alias of.

    Rows sharing any non-NULL two-letter, three-letter or numeric code are
    linked, directly or through a chain.  ``group_name`` is the smallest
    country name of the group, ``group_size`` its number of rows.
    """
    rows = countries.select("country", *CODE_COLUMNS).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    labelled = label_components(rows, "_row", CODE_COLUMNS)
    groups = labelled.groupBy("component").agg(
        F.min("country").alias("group_name"), F.count(F.lit(1)).alias("group_size")
    )
    return labelled.join(groups, ["component"], "inner").select(
        "country", *CODE_COLUMNS, "group_name", "group_size"
    )


def country_alias_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every country row with the group of rows it is an alias of -- over the country cells of
    ``source_dir``, cleaned first."""
    return alias_groups(geogist(spark, source_dir))
