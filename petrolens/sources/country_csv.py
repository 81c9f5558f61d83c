"""Scanning the country code list from its CSV file.

The file has a header row; each data line quotes the first field (a country
name may hold a comma) and writes every later field after a comma and a
space, so the opening quote of those fields is not at the field start and the
quotes are read as data (`` "NA"`` stays `` "NA"``); ``clean_countries``
removes them.  Empty fields are NULL; the text ``NA`` is never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrolens.schemas import COUNTRY_RAW_SCHEMA


def scan_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw cells of the country list at ``path`` (file or folder of files)."""
    return (
        spark.read.schema(COUNTRY_RAW_SCHEMA)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
