"""The history of each price: which value was the feed's latest word at which time.

The cleaned price table keeps the first record of a day.  The feed goes on
revising prices for up to years, so a report made last month cannot be repeated
from it.  The version table keeps every change with the time span in which it
held; ``prices_as_of`` reads it as of any past time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.plans.cleaning import DUCKDB_PARSED_PRICE_RECORDS_SQL, parse_price_records
from petrolens.sources.tables import PRICE_RECORDS, read_table


def version_history(raw: DataFrame) -> DataFrame:
    """One row per version of a series' price on a day, from raw price records.

    Records with a date, a price and a series are read in arrival order.  A version
    is a longest run of records with one price; a price that comes back after
    another is a new version.  ``valid_from`` is when its first record was fetched,
    ``valid_to`` when the next version's was, or NULL.  Versions fetched at one
    time leave the earlier of them an empty span.

    Copies of a record are dropped before the shuffle by day, so one that makes up
    much of the table does not land in one task."""
    key = ["series", "date"]
    records = (
        parse_price_records(raw.select(*S.RECORD_ARRIVAL_ORDER, "period", "value", "series"))
        .where("series IS NOT NULL AND date IS NOT NULL AND price_usd_per_unit IS NOT NULL")
        .select(*key, *S.RECORD_ARRIVAL_ORDER, "price_usd_per_unit")
        .distinct()
    )
    # The price orders copies of one record that differ in it.
    arrival = Window.partitionBy(*key).orderBy(*S.RECORD_ARRIVAL_ORDER, "price_usd_per_unit")
    before = F.lag("price_usd_per_unit").over(arrival)
    changes = records.withColumns({"before": before, "place": F.row_number().over(arrival)})
    changes = changes.where(F.col("before").isNull() | (F.col("before") != F.col("price_usd_per_unit")))
    versions = Window.partitionBy(*key).orderBy("place")
    return changes.select(
        *key,
        F.row_number().over(versions).cast("long").alias("version_no"),
        "price_usd_per_unit",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(versions).alias("valid_to"),
    )


def prices_as_of(versions: DataFrame, time: dt.datetime | str) -> DataFrame:
    """The latest price of every series and day among the records fetched up to ``time``."""
    at = F.lit(str(time)).cast("timestamp_ntz")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(holds).select("series", "date", "price_usd_per_unit")


def price_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each series' daily price, with the span in which it was the latest."""
    return version_history(read_table(spark, source_dir, PRICE_RECORDS))


PRICE_VERSION_HISTORY_SQL = f"""
WITH records AS (
  SELECT series, date, fetched_at, price_usd_per_unit AS price,
         row_number() OVER w AS place, lag(price_usd_per_unit) OVER w AS before
  FROM (SELECT DISTINCT series, date, fetched_at, request_id, record_pos, price_usd_per_unit
        FROM ({DUCKDB_PARSED_PRICE_RECORDS_SQL}) p
        WHERE series IS NOT NULL AND date IS NOT NULL AND price_usd_per_unit IS NOT NULL) d
  WINDOW w AS (PARTITION BY series, date ORDER BY fetched_at, request_id, record_pos, price_usd_per_unit)
)
SELECT series, date, row_number() OVER v AS version_no, price AS price_usd_per_unit,
       fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to
FROM records
WHERE before IS NULL OR before <> price
WINDOW v AS (PARTITION BY series, date ORDER BY place)
"""
