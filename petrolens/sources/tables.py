"""Reading the raw source tables stored as Parquet.

A source folder holds one ``<name>.parquet`` per table.  Reads are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PRICE_RECORDS = "price_records"
PRICE_RESPONSES = "price_responses"
ENERGY_PANEL = "energy_panel"
COUNTRY_CODES = "country_codes"


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))
