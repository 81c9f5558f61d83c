"""Schemas, column lists and the fixed values the cleaning rules depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# Keys of one record in the price feed's ``response.data`` array, in feed order.
FEED_RECORD_KEYS = [
    "period", "duoarea", "area-name", "product", "product-name",
    "process", "process-name", "series", "series-description", "value", "units",
]

# The same fields as column names (hyphens written as underscores).
RAW_PRICE_FIELDS = [k.replace("-", "_") for k in FEED_RECORD_KEYS]

# Arrival order of raw price records landed as a table, and of landed responses.
RECORD_ARRIVAL_ORDER = ["fetched_at", "request_id", "record_pos"]
RESPONSE_ARRIVAL_ORDER = ["requested_at", "request_id", "record_pos"]

# Key of the cleaned price table: one row per day, product and area name.
PRICE_KEY = ["date", "product", "area_name"]

# Columns of the cleaned price table, in order.
PETROLEUM_PRICES_COLUMNS = [
    "date", "duoarea", "area_name", "product", "product_name", "process",
    "process_name", "series", "series_description", "price_usd_per_unit", "units",
    "year", "month", "week_of_year", "data_source", "batch_run_date",
]

PETROLEUM_PRICES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("duoarea", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("process_name", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("series_description", T.StringType()),
    T.StructField("price_usd_per_unit", T.DoubleType()),
    T.StructField("units", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("week_of_year", T.IntegerType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("batch_run_date", T.DateType()),
])

# Raw price records as one row per feed record (the price_records table).
RAW_PRICE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("record_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_PRICE_FIELDS]
)

# Lineage tags written by the cleaning jobs.
PRICE_SOURCE_TAG = "EIA_API"
ENERGY_SOURCE_TAG = "OWID"

# Default cut-offs of the reports.
DEFAULT_PRICE_START = "2023-01-01"
MIN_ENERGY_YEAR = 2000

# Columns the energy workbook must carry (compared case-insensitively).
ENERGY_REQUIRED_COLUMNS = [
    "country", "year", "iso_code", "primary_energy_consumption",
    "coal_production", "gas_production", "oil_production",
]

# Country list: header of the CSV file -> raw column name -> cleaned column name.
COUNTRY_CSV_HEADER = [
    "Country", "Alpha-2 code", "Alpha-3 code", "Numeric code",
    "Latitude (average)", "Longitude (average)",
]
COUNTRY_RAW_COLUMNS = [
    "country", "alpha_2_code", "alpha_3_code", "numeric_code",
    "latitude_average", "longitude_average",
]
COUNTRY_RENAMES = {"latitude_average": "latitude", "longitude_average": "longitude"}

COUNTRY_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COUNTRY_RAW_COLUMNS])

# Names of the published tables.
PRICES_TABLE = "petroleum_prices"
ENERGY_TABLE = "energy_metrics"
COUNTRIES_TABLE = "geogist"
