"""The nine standard price and energy reports, rebuilt together and stored as tables.

Both cleaned tables are written once and every report reads that copy, so all
reports show the same data and the raw records are parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrolens import schemas as S
from petrolens.plans import energy_reports, price_reports
from petrolens.plans.cleaning import clean_prices, energy_metrics
from petrolens.plans.price_reports import RunDate
from petrolens.session import new_run_dir
from petrolens.sinks.tables import publish_tables, write_version
from petrolens.sources.tables import PRICE_RECORDS, read_table

# Stored table -> the cleaned table it reads and its report.
REPORTS = {
    "energy_country_history": (S.ENERGY_TABLE, energy_reports.country_history),
    "energy_consumption_by_year": (S.ENERGY_TABLE, energy_reports.consumption_by_year),
    "energy_top_producers": (S.ENERGY_TABLE, energy_reports.top_producers),
    "energy_consumption_stats": (S.ENERGY_TABLE, energy_reports.consumption_stats),
    "energy_consumption_growth": (S.ENERGY_TABLE, energy_reports.consumption_growth),
    "price_area_names": (S.PRICES_TABLE, price_reports.area_names),
    "price_monthly_summary": (S.PRICES_TABLE, price_reports.monthly_summary),
    "price_daily_change": (S.PRICES_TABLE, price_reports.daily_change),
    "price_daily_rank": (S.PRICES_TABLE, price_reports.daily_rank),
}


def store_reports(spark: SparkSession, cleaned: dict[str, DataFrame], table_root: str | None = None,
                  database: str | None = None) -> DataFrame:
    """Store all standard reports over the ``cleaned`` tables and return how many rows each has.

    The stored reports are replaced together once all of them are written; a report
    that fails leaves the earlier ones in place."""
    reports = {name: report(cleaned[table]) for name, (table, report) in REPORTS.items()}
    stored = publish_tables(spark, reports, table_root, database=database)
    return spark.createDataFrame([(name, spark.read.parquet(path).count()) for name, path in stored.items()],
                                 "report_name string, n_rows long")


def standard_reports(spark: SparkSession, source_dir: str, run_date: RunDate = None,
                     table_root: str | None = None, database: str | None = None) -> DataFrame:
    """Clean the prices and energy figures of ``source_dir`` and store the nine standard reports over them."""
    stage = new_run_dir(spark, "standard-reports")
    tables = {S.PRICES_TABLE: clean_prices(read_table(spark, source_dir, PRICE_RECORDS), run_date, by_date=True), S.ENERGY_TABLE: energy_metrics(spark, source_dir, run_date)}
    cleaned = {name: spark.read.parquet(write_version(df, stage, name)) for name, df in tables.items()}
    return store_reports(spark, cleaned, table_root, database)


STANDARD_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*) AS n_rows FROM ({sql})" for name, sql in {
        "energy_country_history": energy_reports.ENERGY_COUNTRY_HISTORY_SQL,
        "energy_consumption_by_year": energy_reports.ENERGY_CONSUMPTION_BY_YEAR_SQL,
        "energy_top_producers": energy_reports.ENERGY_TOP_PRODUCERS_SQL,
        "energy_consumption_stats": energy_reports.ENERGY_CONSUMPTION_STATS_SQL,
        "energy_consumption_growth": energy_reports.ENERGY_CONSUMPTION_GROWTH_SQL,
        "price_area_names": price_reports.PRICE_AREA_NAMES_SQL,
        "price_monthly_summary": price_reports.PRICE_MONTHLY_SUMMARY_SQL,
        "price_daily_change": price_reports.PRICE_DAILY_CHANGE_SQL,
        "price_daily_rank": price_reports.PRICE_DAILY_RANK_SQL,
    }.items())
