"""Each step of the cleaning jobs and reports on its own, over the raw tables.

The jobs chain these steps; here each one runs alone over a raw table so it
can be inspected, timed and checked in isolation.  Every function
takes ``(spark, source_dir)``; the ``*_SQL`` constants state the same result
in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens import schemas as S
from petrolens.functions.calendar import calendar_columns, month_start
from petrolens.operators.dedup import distinct_rows
from petrolens.operators.projection import project_fields as project
from petrolens.operators.projection import rename_columns as rename
from petrolens.plans.cleaning import (
    DUCKDB_PARSED_PRICE_RECORDS_SQL,
    ENERGY_METRICS_SQL,
    energy_metrics,
    first_records_by_date,
    lower_case_columns,
    parse_price_records,
    run_date_literal,
)
from petrolens.sources.tables import ENERGY_PANEL, PRICE_RECORDS, read_table

RunDate = dt.date | str | None

# Feed field names -> cleaned price table names; names not present are ignored.
PRICE_RENAMES = {
    "period": "date",
    "area-name": "area_name",
    "product-name": "product_name",
    "process-name": "process_name",
    "series-description": "series_description",
    "value": "price_usd_per_unit",
}

PARSED_COLUMNS = ["request_id", "record_pos", "fetched_at", "period", "value", "date", "price_usd_per_unit"]
_FEED_LIST = ", ".join(S.RAW_PRICE_FIELDS)


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, PRICE_RECORDS)


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ENERGY_PANEL)


def _parsed(sql: str) -> str:
    return f"WITH parsed AS ({DUCKDB_PARSED_PRICE_RECORDS_SQL})\n{sql}"


# ----------------------------------------------------------------------------
# Projection and naming
# ----------------------------------------------------------------------------

def project_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven feed fields of every raw record, request metadata dropped."""
    return project(_records(spark, source_dir), {c: T.StringType() for c in S.RAW_PRICE_FIELDS})


PROJECT_FIELDS_SQL = f"SELECT {_FEED_LIST} FROM price_records"


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw price records under the cleaned table's column names."""
    return rename(_records(spark, source_dir), {k.replace("-", "_"): v for k, v in PRICE_RENAMES.items()})


RENAME_COLUMNS_SQL = """
SELECT request_id, record_pos, fetched_at, period AS date, duoarea, area_name, product, product_name,
       process, process_name, series, series_description, value AS price_usd_per_unit, units
FROM price_records
"""


def lowercase_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbook rows with every column name lower-cased."""
    return lower_case_columns(_panel(spark, source_dir))


LOWERCASE_COLUMNS_SQL = """
SELECT country, year, iso_code, population, gdp, primary_energy_consumption, coal_production,
       gas_production, oil_production, electricity_generation, renewables_share_energy,
       "Greenhouse_Gas_Emissions" AS greenhouse_gas_emissions, revision
FROM energy_panel
"""


# ----------------------------------------------------------------------------
# Missing values, lineage, filters
# ----------------------------------------------------------------------------

def drop_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed price records that have both a date and a price."""
    parsed = parse_price_records(_records(spark, source_dir)).select(*PARSED_COLUMNS)
    return parsed.dropna(subset=["date", "price_usd_per_unit"])


DROP_NULL_ROWS_SQL = _parsed("""
SELECT request_id, record_pos, fetched_at, period, value, date, price_usd_per_unit FROM parsed
WHERE date IS NOT NULL AND price_usd_per_unit IS NOT NULL
""")


def fill_numeric_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbook rows with every missing number set to 0; text stays NULL."""
    panel = _panel(spark, source_dir)
    numeric = [f.name for f in panel.schema.fields
               if isinstance(f.dataType, (T.IntegralType, T.FractionalType))]
    return panel.fillna(0, subset=numeric)


FILL_NUMERIC_NULLS_SQL = """
SELECT country, coalesce(year, 0) AS year, iso_code, coalesce(population, 0) AS population,
       coalesce(gdp, 0) AS gdp, coalesce(primary_energy_consumption, 0) AS primary_energy_consumption,
       coalesce(coal_production, 0) AS coal_production, coalesce(gas_production, 0) AS gas_production,
       coalesce(oil_production, 0) AS oil_production,
       coalesce(electricity_generation, 0) AS electricity_generation,
       coalesce(renewables_share_energy, 0) AS renewables_share_energy,
       coalesce("Greenhouse_Gas_Emissions", 0) AS "Greenhouse_Gas_Emissions",
       coalesce(revision, 0) AS revision
FROM energy_panel
"""


def tag_data_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbook rows with the constant lineage column ``data_source``."""
    return _panel(spark, source_dir).withColumn("data_source", F.lit(S.ENERGY_SOURCE_TAG))


TAG_DATA_SOURCE_SQL = "SELECT *, 'OWID' AS data_source FROM energy_panel"


def stamp_batch_date(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Workbook rows with the run's date (today unless given)."""
    return _panel(spark, source_dir).withColumn("batch_run_date", run_date_literal(run_date))


STAMP_BATCH_DATE_SQL = "SELECT *, current_date AS batch_run_date FROM energy_panel"


def filter_min_year(spark: SparkSession, source_dir: str, min_year: int = S.MIN_ENERGY_YEAR) -> DataFrame:
    """Workbook rows from ``min_year`` on (a NULL year fails the test)."""
    return _panel(spark, source_dir).where(F.col("year") >= min_year)


FILTER_MIN_YEAR_SQL = "SELECT * FROM energy_panel WHERE year >= 2000"


def filter_min_date(spark: SparkSession, source_dir: str, start: str = S.DEFAULT_PRICE_START) -> DataFrame:
    """Parsed price records dated from ``start`` on."""
    parsed = parse_price_records(_records(spark, source_dir)).select(*PARSED_COLUMNS)
    return parsed.where(F.col("date") >= F.lit(start).cast("date"))


FILTER_MIN_DATE_SQL = _parsed("""
SELECT request_id, record_pos, fetched_at, period, value, date, price_usd_per_unit FROM parsed
WHERE date >= DATE '2023-01-01'
""")


def filter_equals(spark: SparkSession, source_dir: str, country: str = "Colombia",
                  run_date: RunDate = None) -> DataFrame:
    """Energy rows of one country, matched exactly."""
    return energy_metrics(spark, source_dir, run_date).where(F.col("country") == F.lit(country))


FILTER_EQUALS_SQL = f"WITH e AS ({ENERGY_METRICS_SQL}) SELECT * FROM e WHERE country = 'Colombia'"


def filter_and_not_null(spark: SparkSession, source_dir: str, year: int = 2023,
                        run_date: RunDate = None) -> DataFrame:
    """Energy rows of one year that carry an ISO code."""
    energy = energy_metrics(spark, source_dir, run_date)
    return energy.where((F.col("year") == year) & F.col("iso_code").isNotNull())


FILTER_AND_NOT_NULL_SQL = (f"WITH e AS ({ENERGY_METRICS_SQL}) "
                           "SELECT * FROM e WHERE year = 2023 AND iso_code IS NOT NULL")


# ----------------------------------------------------------------------------
# Parsing and calendar
# ----------------------------------------------------------------------------

def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw period text with the date it parses to (NULL if none)."""
    parsed = parse_price_records(_records(spark, source_dir))
    return parsed.select("request_id", "record_pos", "period", "date")


PARSE_DATE_SQL = _parsed("SELECT request_id, record_pos, period, date FROM parsed")


def parse_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw value text with the price it parses to (NULL if none)."""
    parsed = parse_price_records(_records(spark, source_dir))
    return parsed.select("request_id", "record_pos", "value", "price_usd_per_unit")


PARSE_NUMBER_SQL = _parsed("SELECT request_id, record_pos, value, price_usd_per_unit FROM parsed")


def _dated(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_price_records(_records(spark, source_dir)).where(F.col("date").isNotNull())


def date_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar year and month of every parseable record date."""
    cal = calendar_columns("date")
    return _dated(spark, source_dir).select("request_id", "record_pos", "date",
                                            cal["year"].alias("year"), cal["month"].alias("month"))


DATE_YEAR_MONTH_SQL = _parsed("""
SELECT request_id, record_pos, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
FROM parsed WHERE date IS NOT NULL
""")


def date_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """ISO 8601 week of every parseable record date."""
    return _dated(spark, source_dir).select(
        "request_id", "record_pos", "date", calendar_columns("date")["week_of_year"].alias("week_of_year"))


DATE_ISO_WEEK_SQL = _parsed("""
SELECT request_id, record_pos, date, CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM parsed WHERE date IS NOT NULL
""")


def date_trunc_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """First day of the month of every parseable record date."""
    return _dated(spark, source_dir).select("request_id", "record_pos", "date",
                                            month_start("date").alias("month"))


DATE_TRUNC_MONTH_SQL = _parsed("""
SELECT request_id, record_pos, date, CAST(date_trunc('month', date) AS DATE) AS month
FROM parsed WHERE date IS NOT NULL
""")


# ----------------------------------------------------------------------------
# De-duplication and the left join
# ----------------------------------------------------------------------------

def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first valid record per (date, product, area_name) in arrival order."""
    valid = parse_price_records(_records(spark, source_dir)).where(
        F.col("date").isNotNull() & F.col("price_usd_per_unit").isNotNull())
    return first_records_by_date(valid, S.RECORD_ARRIVAL_ORDER)


DEDUP_KEEP_FIRST_SQL = _parsed("""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY date, product, area_name
                               ORDER BY fetched_at, request_id, record_pos) AS rn
  FROM parsed WHERE date IS NOT NULL AND price_usd_per_unit IS NOT NULL) WHERE rn = 1
""")


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbook rows with exact repeats removed (NULL equals NULL)."""
    return distinct_rows(_panel(spark, source_dir))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM energy_panel"


def join_left(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Each country-year's consumption growth with the country's mean growth
    attached by a left join on country."""
    from petrolens.plans.energy_reports import consumption_growth

    growth = consumption_growth(energy_metrics(spark, source_dir, run_date)).select(
        "country", "year", "consumption_growth")
    means = growth.groupBy("country").agg(F.avg("consumption_growth").alias("avg_consumption_growth"))
    return growth.join(means, "country", "left")


JOIN_LEFT_SQL = f"""
WITH energy_metrics AS ({ENERGY_METRICS_SQL}),
yearly AS (SELECT country, year, sum(primary_energy_consumption) AS t FROM energy_metrics
           WHERE year >= 2000 GROUP BY country, year),
g AS (SELECT country, year, t, lag(t) OVER (PARTITION BY country ORDER BY year) AS prev FROM yearly),
growth AS (SELECT country, year, CASE WHEN prev <> 0 THEN (t - prev) / prev END AS consumption_growth FROM g),
means AS (SELECT country, avg(consumption_growth) AS avg_consumption_growth FROM growth GROUP BY country)
SELECT growth.country, year, consumption_growth, avg_consumption_growth
FROM growth LEFT JOIN means ON growth.country = means.country
"""

