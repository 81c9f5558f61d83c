"""A monthly price index per product from matched series.

Plain monthly averages move whenever other areas happen to report.  The index
compares each series with itself one month earlier and chains the mean changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens.functions.calendar import month_start
from petrolens.plans.cleaning import DUCKDB_PARSED_PRICE_RECORDS_SQL
from petrolens.plans.price_regimes import first_daily_prices
from petrolens.sources.tables import PRICE_RECORDS, read_table

ITEM = ["product", "series", "units"]


def monthly_index(daily: DataFrame) -> DataFrame:
    """The index of every product and month from the daily prices of its items (series and units).

    ``change`` is the geometric mean of the price ratios of the items that also had a
    price the month before, ``n_matched`` their number.  Without any the index starts
    again at 100 and ``base_month`` is that month."""
    monthly = daily.groupBy(*ITEM, month_start("date").alias("month")).agg(F.avg("price_usd_per_unit").alias("price"))
    history = Window.partitionBy(*ITEM).orderBy("month")
    growth = F.log("price") - F.lag(F.log("price")).over(history)
    matched = monthly.withColumn("growth", F.when(F.lag("month").over(history) == F.add_months("month", -1), growth))
    changes = matched.groupBy("product", "month").agg(F.count("growth").alias("n_matched"), F.avg("growth").alias("growth"))
    base = F.last(F.when(F.col("n_matched") == 0, F.col("month")), ignorenulls=True).over(Window.partitionBy("product").orderBy("month"))
    chain = Window.partitionBy("product", "base_month").orderBy("month")
    return changes.withColumn("base_month", base).select(
        "product", "month", "n_matched", F.exp("growth").alias("change"),
        (100 * F.exp(F.sum(F.coalesce("growth", F.lit(0.0))).over(chain))).alias("price_index"), "base_month")


def price_index_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index per product, moved only by series priced in both of two months."""
    raw = read_table(spark, source_dir, PRICE_RECORDS).where("product IS NOT NULL AND units IS NOT NULL")
    return monthly_index(first_daily_prices(raw, ITEM))


PRICE_INDEX_MONTHLY_SQL = f"""
WITH daily AS (
  SELECT product, series, units, date, price_usd_per_unit AS price
  FROM ({DUCKDB_PARSED_PRICE_RECORDS_SQL})
  WHERE date IS NOT NULL AND price_usd_per_unit > 0 AND price_usd_per_unit < 'infinity'::DOUBLE
    AND product IS NOT NULL AND series IS NOT NULL AND units IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product, series, units, date ORDER BY fetched_at, request_id, record_pos) = 1),
monthly AS (
  SELECT product, series, units, date_trunc('month', date)::DATE AS month, avg(price) AS price FROM daily GROUP BY ALL),
changes AS (
  SELECT m.product, m.month, count(p.price) AS n_matched, avg(ln(m.price / p.price)) AS growth
  FROM monthly m LEFT JOIN monthly p
    ON p.product = m.product AND p.series = m.series AND p.units = m.units AND p.month = m.month - INTERVAL 1 MONTH
  GROUP BY ALL),
based AS (
  SELECT *, max(CASE WHEN n_matched = 0 THEN month END) OVER (PARTITION BY product ORDER BY month) AS base_month FROM changes)
SELECT product, month, n_matched, exp(growth) AS change,
       100 * exp(sum(coalesce(growth, 0)) OVER (PARTITION BY product, base_month ORDER BY month)) AS price_index, base_month
FROM based
"""
