"""Reports over the cleaned daily price table (``petroleum_prices``).

Each report has a DataFrame form (``prices`` in, report out) and a job form
``name(spark, source_dir, ...)`` that cleans the raw ``price_records`` table of
``source_dir`` first.  Reports that sum prices add them across areas, and the
monthly summary across products and units as well: they are feed totals, not
like-for-like prices (``price_monthly_summary_by_units`` and
``price_monthly_by_product_area`` give those).

Every report aggregates before it windows, so a window partition holds at most
one row per calendar day of one product (and process), whatever the row count.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens.functions.arithmetic import relative_change, safe_ratio
from petrolens.functions.calendar import month_start
from petrolens.operators.series import (
    date_gaps,
    fill_forward_days,
    rank_descending,
    trailing_days_mean,
    with_previous,
)
from petrolens.plans.cleaning import PETROLEUM_PRICES_SQL, petroleum_prices
from petrolens.schemas import DEFAULT_PRICE_START
from petrolens.session import work_root

RunDate = dt.date | str | None

# Price table columns read by several reports; each job cleans only what it reads.
DAILY_COLUMNS = ["product_name", "process_name", "date", "price_usd_per_unit"]
WEEKLY_COLUMNS = ["product_name", "year", "week_of_year", "price_usd_per_unit"]
PRODUCT_AREA_COLUMNS = ["product", "process", "duoarea", "date", "price_usd_per_unit"]
SPREAD_COLUMNS = ["date", "product", "process", "duoarea", "area_name", "price_usd_per_unit"]


def _from(start: str | dt.date) -> F.Column:
    return F.col("date") >= F.lit(str(start)).cast("date")


def _with_prices(sql: str) -> str:
    return f"WITH petroleum_prices AS ({PETROLEUM_PRICES_SQL})\n{sql}"


# ----------------------------------------------------------------------------
# Core reports: area names, monthly summary, daily change, daily rank
# ----------------------------------------------------------------------------

def area_names(prices: DataFrame) -> DataFrame:
    """The area name of every cleaned row, duplicates kept."""
    return prices.select("area_name")


def price_area_names(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """The area name of every cleaned row, duplicates kept -- over the price records of
    ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['area_name'])
    return area_names(prices)


PRICE_AREA_NAMES_SQL = _with_prices("SELECT area_name FROM petroleum_prices")


def monthly_summary(prices: DataFrame, start: str | dt.date = DEFAULT_PRICE_START) -> DataFrame:
    """Mean, sum, minimum and maximum price per calendar month from ``start``,
    all products, areas and units mixed; ordered by month."""
    return (
        prices.where(_from(start))
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.avg("price_usd_per_unit").alias("avg_value"),
            F.sum("price_usd_per_unit").alias("total_value"),
            F.min("price_usd_per_unit").alias("min_value"),
            F.max("price_usd_per_unit").alias("max_value"),
        )
        .orderBy("month")
    )


def price_monthly_summary(spark: SparkSession, source_dir: str,
                          start: str = DEFAULT_PRICE_START, run_date: RunDate = None) -> DataFrame:
    """Mean, sum, minimum and maximum price per calendar month from ``start``, all products, areas
    and units mixed; ordered by month -- over the price records of ``source_dir``, cleaned
    first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['date', 'price_usd_per_unit'])
    return monthly_summary(prices, start)


PRICE_MONTHLY_SUMMARY_SQL = _with_prices("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       avg(price_usd_per_unit) AS avg_value, sum(price_usd_per_unit) AS total_value,
       min(price_usd_per_unit) AS min_value, max(price_usd_per_unit) AS max_value
FROM petroleum_prices WHERE date >= DATE '2023-01-01'
GROUP BY 1 ORDER BY 1
""")


def daily_change(prices: DataFrame, start: str | dt.date = DEFAULT_PRICE_START) -> DataFrame:
    """Summed price per (product_name, process_name, date) from ``start``, with
    the previous present day's value and the relative change (a fraction,
    NULL when there is no previous day or it is 0).  Missing days are not
    filled; rows before ``start`` are removed first."""
    daily = (
        prices.where(_from(start))
        .groupBy("product_name", "process_name", "date")
        .agg(F.sum("price_usd_per_unit").alias("daily_value"))
    )
    return with_previous(daily, ["product_name", "process_name"], "date", "daily_value",
                         "prev_value", "percent_change")


def price_daily_change(spark: SparkSession, source_dir: str,
                       start: str = DEFAULT_PRICE_START, run_date: RunDate = None) -> DataFrame:
    """Summed price per (product_name, process_name, date) from ``start``, with the previous
    present day's value and the relative change (a fraction, NULL when there is no previous day
    or it is 0). Missing days are not filled; rows before ``start`` are removed first -- over
    the price records of ``source_dir``, cleaned first. Ordered by product, process and date."""
    prices = petroleum_prices(spark, source_dir, run_date, DAILY_COLUMNS)
    return daily_change(prices, start).orderBy(
        F.asc_nulls_last("product_name"), F.asc_nulls_last("process_name"), F.asc("date")
    )


DAILY_VALUES_SQL = """
daily AS (
  SELECT product_name, process_name, date, sum(price_usd_per_unit) AS daily_value
  FROM petroleum_prices WHERE date >= DATE '2023-01-01'
  GROUP BY product_name, process_name, date),
changes AS (
  SELECT *, lag(daily_value) OVER (PARTITION BY product_name, process_name ORDER BY date) AS prev_value
  FROM daily),
daily_change AS (
  SELECT product_name, process_name, date, daily_value, prev_value,
         CASE WHEN prev_value <> 0 THEN (daily_value - prev_value) / prev_value END AS percent_change
  FROM changes)
"""

PRICE_DAILY_CHANGE_SQL = _with_prices(f""", {DAILY_VALUES_SQL}
SELECT * FROM daily_change
ORDER BY product_name NULLS LAST, process_name NULLS LAST, date
""")


def daily_rank(prices: DataFrame, start: str | dt.date = DEFAULT_PRICE_START) -> DataFrame:
    """Each product's days from ``start`` ranked by summed price, highest
    first; ties (equal to 9 decimals) share a rank and leave a gap."""
    daily = (
        prices.where(_from(start))
        .groupBy("product_name", "date")
        .agg(F.sum("price_usd_per_unit").alias("daily_value"))
    )
    ranked = rank_descending(daily, ["product_name"], "daily_value", "value_rank")
    return ranked.orderBy(F.asc_nulls_last("product_name"), F.asc("value_rank"))


def price_daily_rank(spark: SparkSession, source_dir: str,
                     start: str = DEFAULT_PRICE_START, run_date: RunDate = None) -> DataFrame:
    """Each product's days from ``start`` ranked by summed price, highest first; ties (equal to 9
    decimals) share a rank and leave a gap -- over the price records of ``source_dir``, cleaned
    first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['product_name', 'date', 'price_usd_per_unit'])
    return daily_rank(prices, start)


PRICE_DAILY_RANK_SQL = _with_prices("""
, daily AS (
  SELECT product_name, date, sum(price_usd_per_unit) AS daily_value
  FROM petroleum_prices WHERE date >= DATE '2023-01-01'
  GROUP BY product_name, date)
SELECT product_name, date, daily_value,
       CAST(rank() OVER (PARTITION BY product_name ORDER BY round(daily_value, 9) DESC) AS INTEGER)
         AS value_rank
FROM daily ORDER BY product_name NULLS LAST, value_rank
""")


# ----------------------------------------------------------------------------
# Grouped statistics
# ----------------------------------------------------------------------------

def weekly_summary(prices: DataFrame) -> DataFrame:
    """Price statistics per product name, calendar year and ISO week as stored."""
    return prices.groupBy("product_name", "year", "week_of_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("price_usd_per_unit").alias("avg_price"),
        F.min("price_usd_per_unit").alias("min_price"),
        F.max("price_usd_per_unit").alias("max_price"),
    )


def price_weekly_summary(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Price statistics per product name, calendar year and ISO week as stored -- over the price
    records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, WEEKLY_COLUMNS)
    return weekly_summary(prices)


PRICE_WEEKLY_SUMMARY_SQL = _with_prices("""
SELECT product_name, year, week_of_year, count(*) AS n_rows, avg(price_usd_per_unit) AS avg_price,
       min(price_usd_per_unit) AS min_price, max(price_usd_per_unit) AS max_price
FROM petroleum_prices GROUP BY product_name, year, week_of_year
""")


def monthly_by_product_area(prices: DataFrame) -> DataFrame:
    """Like-for-like monthly price per product, process and area code."""
    return prices.groupBy("product", "process", "duoarea", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("price_usd_per_unit").alias("avg_price"),
        F.min("price_usd_per_unit").alias("min_price"),
        F.max("price_usd_per_unit").alias("max_price"),
    )


def price_monthly_by_product_area(spark: SparkSession, source_dir: str,
                                  run_date: RunDate = None) -> DataFrame:
    """Like-for-like monthly price per product, process and area code -- over the price records of
    ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, PRODUCT_AREA_COLUMNS)
    return monthly_by_product_area(prices)


PRICE_MONTHLY_BY_PRODUCT_AREA_SQL = _with_prices("""
SELECT product, process, duoarea, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS n_days, avg(price_usd_per_unit) AS avg_price,
       min(price_usd_per_unit) AS min_price, max(price_usd_per_unit) AS max_price
FROM petroleum_prices GROUP BY product, process, duoarea, 4
""")


def monthly_summary_by_units(prices: DataFrame, start: str | dt.date = DEFAULT_PRICE_START) -> DataFrame:
    """Monthly statistics from ``start`` split by unit of measure."""
    return (
        prices.where(_from(start))
        .groupBy("units", month_start("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("price_usd_per_unit").alias("avg_value"),
            F.sum("price_usd_per_unit").alias("total_value"),
            F.min("price_usd_per_unit").alias("min_value"),
            F.max("price_usd_per_unit").alias("max_value"),
        )
    )


def price_monthly_summary_by_units(spark: SparkSession, source_dir: str,
                                   start: str = DEFAULT_PRICE_START,
                                   run_date: RunDate = None) -> DataFrame:
    """Monthly statistics from ``start`` split by unit of measure -- over the price records of
    ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['units', 'date', 'price_usd_per_unit'])
    return monthly_summary_by_units(prices, start)


PRICE_MONTHLY_SUMMARY_BY_UNITS_SQL = _with_prices("""
SELECT units, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows,
       avg(price_usd_per_unit) AS avg_value, sum(price_usd_per_unit) AS total_value,
       min(price_usd_per_unit) AS min_value, max(price_usd_per_unit) AS max_value
FROM petroleum_prices WHERE date >= DATE '2023-01-01' GROUP BY units, 2
""")


def daily_coverage(prices: DataFrame) -> DataFrame:
    """Areas, series and rows reporting each product on each day."""
    return prices.groupBy("date", "product").agg(
        F.count_distinct("duoarea").alias("n_areas"),
        F.count_distinct("series").alias("n_series"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def price_daily_coverage(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Areas, series and rows reporting each product on each day -- over the price records of
    ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['date', 'product', 'duoarea', 'series'])
    return daily_coverage(prices)


PRICE_DAILY_COVERAGE_SQL = _with_prices("""
SELECT date, product, count(DISTINCT duoarea) AS n_areas, count(DISTINCT series) AS n_series,
       count(*) AS n_rows
FROM petroleum_prices GROUP BY date, product
""")


def units_conflicts(prices: DataFrame) -> DataFrame:
    """Products reported in two or more distinct units."""
    units = F.array_sort(F.collect_set("units"))
    return (
        prices.groupBy("product")
        .agg(
            units.alias("_units"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("units").isNull()).alias("n_null_units"),
        )
        .where(F.size("_units") >= 2)
        .select("product", F.array_join("_units", "|").alias("units_list"), "n_rows", "n_null_units")
    )


def price_units_conflicts(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Products reported in two or more distinct units -- over the price records of ``source_dir``,
    cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['product', 'units'])
    return units_conflicts(prices)


PRICE_UNITS_CONFLICTS_SQL = _with_prices("""
SELECT product, array_to_string(list_sort(list_distinct(list(units))), '|') AS units_list,
       count(*) AS n_rows, count(*) FILTER (WHERE units IS NULL) AS n_null_units
FROM petroleum_prices GROUP BY product
HAVING count(DISTINCT units) >= 2
""")


def latest_by_series(prices: DataFrame) -> DataFrame:
    """Latest date, mean price on it, rows on it and distinct days per series."""
    per_day = (
        prices.where(F.col("series").isNotNull())
        .groupBy("series", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("price_usd_per_unit").alias("p"))
    )
    latest = F.max(F.struct("date", "p", "n"))
    return per_day.groupBy("series").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_days")).select(
        "series",
        F.col("_l.date").alias("latest_date"),
        F.col("_l.p").alias("latest_price"),
        F.col("_l.n").alias("n_rows_latest"),
        "n_days",
    )


def price_latest_by_series(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Latest date, mean price on it, rows on it and distinct days per series -- over the price
    records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['series', 'date', 'price_usd_per_unit'])
    return latest_by_series(prices)


PRICE_LATEST_BY_SERIES_SQL = _with_prices("""
, per_day AS (
  SELECT series, date, count(*) AS n, avg(price_usd_per_unit) AS p
  FROM petroleum_prices WHERE series IS NOT NULL GROUP BY series, date)
SELECT series, max(date) AS latest_date, arg_max(p, date) AS latest_price,
       arg_max(n, date) AS n_rows_latest, count(*) AS n_days
FROM per_day GROUP BY series
""")


# ----------------------------------------------------------------------------
# Reports built on the daily change series
# ----------------------------------------------------------------------------

def rolling_7day_avg(prices: DataFrame, start: str | dt.date = DEFAULT_PRICE_START) -> DataFrame:
    """Trailing seven-calendar-day mean of the daily summed price."""
    daily = daily_change(prices, start).select("product_name", "process_name", "date", "daily_value")
    return trailing_days_mean(daily, ["product_name", "process_name"], "date", "daily_value", 7,
                              "avg_7d", "days_in_window")


def price_rolling_7day_avg(spark: SparkSession, source_dir: str,
                           start: str = DEFAULT_PRICE_START, run_date: RunDate = None) -> DataFrame:
    """Trailing seven-calendar-day mean of the daily summed price -- over the price records of
    ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, DAILY_COLUMNS)
    return rolling_7day_avg(prices, start)


PRICE_ROLLING_7DAY_AVG_SQL = _with_prices(f""", {DAILY_VALUES_SQL}
SELECT product_name, process_name, date, daily_value,
       avg(daily_value) OVER w AS avg_7d, CAST(count(daily_value) OVER w AS INTEGER) AS days_in_window
FROM daily
WINDOW w AS (PARTITION BY product_name, process_name ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
""")


def spike_flags(prices: DataFrame, start: str | dt.date = DEFAULT_PRICE_START,
                threshold: float = 0.5) -> DataFrame:
    """Daily change rows whose relative change exceeds ``threshold`` in size."""
    return daily_change(prices, start).where(F.abs("percent_change") > F.lit(threshold))


def price_spike_flags(spark: SparkSession, source_dir: str, start: str = DEFAULT_PRICE_START,
                      threshold: float = 0.5, run_date: RunDate = None) -> DataFrame:
    """Daily change rows whose relative change exceeds ``threshold`` in size -- over the price
    records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, DAILY_COLUMNS)
    return spike_flags(prices, start, threshold)


PRICE_SPIKE_FLAGS_SQL = _with_prices(f""", {DAILY_VALUES_SQL}
SELECT * FROM daily_change WHERE abs(percent_change) > 0.5
""")


def volatility_monthly(prices: DataFrame, start: str | dt.date = DEFAULT_PRICE_START) -> DataFrame:
    """Count, sample standard deviation and largest size of the daily relative
    changes per product name, process name and month."""
    return (
        daily_change(prices, start)
        .where(F.col("percent_change").isNotNull())
        .groupBy("product_name", "process_name", month_start("date").alias("month"))
        .agg(
            F.count("percent_change").alias("n_changes"),
            F.stddev_samp("percent_change").alias("stddev_change"),
            F.max(F.abs("percent_change")).alias("max_abs_change"),
        )
    )


def price_volatility_monthly(spark: SparkSession, source_dir: str,
                             start: str = DEFAULT_PRICE_START, run_date: RunDate = None) -> DataFrame:
    """Count, sample standard deviation and largest size of the daily relative changes per product
    name, process name and month -- over the price records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, DAILY_COLUMNS)
    return volatility_monthly(prices, start)


PRICE_VOLATILITY_MONTHLY_SQL = _with_prices(f""", {DAILY_VALUES_SQL}
SELECT product_name, process_name, CAST(date_trunc('month', date) AS DATE) AS month,
       count(percent_change) AS n_changes, stddev_samp(percent_change) AS stddev_change,
       max(abs(percent_change)) AS max_abs_change
FROM daily_change WHERE percent_change IS NOT NULL
GROUP BY product_name, process_name, 3
""")


def yoy_monthly(prices: DataFrame) -> DataFrame:
    """Monthly mean price per product name against the same month a year earlier.

    The year-earlier value comes from a one-point range frame twelve months
    back on a month index, so no self-join is needed.
    """
    monthly = prices.groupBy("product_name", month_start("date").alias("month")).agg(
        F.avg("price_usd_per_unit").alias("avg_price")
    )
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("product_name").orderBy(idx).rangeBetween(-12, -12)
    return monthly.withColumn("prev_year_avg", F.max("avg_price").over(w)).withColumn(
        "yoy_change", relative_change("avg_price", "prev_year_avg")
    )


def price_yoy_monthly(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Monthly mean price per product name against the same month a year earlier -- over the price
    records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['product_name', 'date', 'price_usd_per_unit'])
    return yoy_monthly(prices)


PRICE_YOY_MONTHLY_SQL = _with_prices("""
, monthly AS (
  SELECT product_name, CAST(date_trunc('month', date) AS DATE) AS month,
         avg(price_usd_per_unit) AS avg_price
  FROM petroleum_prices GROUP BY product_name, 2)
SELECT m.product_name, m.month, m.avg_price, p.avg_price AS prev_year_avg,
       CASE WHEN p.avg_price <> 0 THEN (m.avg_price - p.avg_price) / p.avg_price END AS yoy_change
FROM monthly m LEFT JOIN monthly p
  ON m.product_name IS NOT DISTINCT FROM p.product_name
 AND p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
""")


def area_spread(prices: DataFrame, reference_area: str = "NUS") -> DataFrame:
    """Each area's price against the reference area's mean price for the same
    day, product and process.

    The reference side is first reduced to one row per (date, product,
    process), so it is bounded by the calendar and the fixed product and
    process lists, and joins without multiplying rows.
    """
    is_ref = F.col("duoarea") == F.lit(reference_area)
    ref = (
        prices.where(is_ref)
        .groupBy("date", "product", "process")
        .agg(F.avg("price_usd_per_unit").alias("reference_price"))
    )
    others = prices.where(~F.coalesce(is_ref, F.lit(False)))
    joined = others.join(ref, ["date", "product", "process"], "inner")
    return joined.select(
        "date", "product", "process", "duoarea", "area_name", "price_usd_per_unit", "reference_price",
        (F.col("price_usd_per_unit") - F.col("reference_price")).alias("spread"),
        safe_ratio("price_usd_per_unit", "reference_price").alias("ratio"),
    )


def price_area_spread(spark: SparkSession, source_dir: str, reference_area: str = "NUS",
                      run_date: RunDate = None) -> DataFrame:
    """Each area's price against the reference area's mean price for the same day, product and
    process -- over the price records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, SPREAD_COLUMNS)
    return area_spread(prices, reference_area)


PRICE_AREA_SPREAD_SQL = _with_prices("""
, ref AS (
  SELECT date, product, process, avg(price_usd_per_unit) AS reference_price
  FROM petroleum_prices WHERE duoarea = 'NUS' GROUP BY date, product, process)
SELECT p.date, p.product, p.process, p.duoarea, p.area_name, p.price_usd_per_unit, r.reference_price,
       p.price_usd_per_unit - r.reference_price AS spread,
       CASE WHEN r.reference_price <> 0 THEN p.price_usd_per_unit / r.reference_price END AS ratio
FROM petroleum_prices p JOIN ref r
  ON p.date = r.date AND p.product = r.product AND p.process = r.process
WHERE p.duoarea IS DISTINCT FROM 'NUS'
""")


# ----------------------------------------------------------------------------
# Series shape: gaps and forward fill
# ----------------------------------------------------------------------------

def series_gaps(prices: DataFrame) -> DataFrame:
    """Runs of missing days inside each series."""
    days = prices.where(F.col("series").isNotNull()).select("series", "date").distinct()
    return date_gaps(days, ["series"], "date")


def price_series_gaps(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Runs of missing days inside each series -- over the price records of ``source_dir``, cleaned
    first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['series', 'date'])
    return series_gaps(prices)


PRICE_SERIES_GAPS_SQL = _with_prices("""
, days AS (SELECT DISTINCT series, date FROM petroleum_prices WHERE series IS NOT NULL),
nexts AS (SELECT series, date, lead(date) OVER (PARTITION BY series ORDER BY date) AS nxt FROM days)
SELECT series, CAST(date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - date - 1 AS INTEGER) AS missing_days
FROM nexts WHERE nxt - date > 1
""")


def gap_fill_forward(prices: DataFrame) -> DataFrame:
    """Daily price per series on every day from its first to its last date,
    absent days carrying the latest earlier price."""
    per_day = (
        prices.where(F.col("series").isNotNull())
        .groupBy("series", "date")
        .agg(F.avg("price_usd_per_unit").alias("price"))
    )
    return fill_forward_days(per_day, ["series"], "date", "price", "day")


def price_gap_fill_forward(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Daily price per series on every day from its first to its last date, absent days carrying
    the latest earlier price -- over the price records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['series', 'date', 'price_usd_per_unit'])
    return gap_fill_forward(prices)


PRICE_GAP_FILL_FORWARD_SQL = _with_prices("""
, per_day AS (
  SELECT series, date, avg(price_usd_per_unit) AS price
  FROM petroleum_prices WHERE series IS NOT NULL GROUP BY series, date),
spans AS (
  SELECT series, date, price, coalesce(lead(date) OVER (PARTITION BY series ORDER BY date) - 1, date) AS last_day
  FROM per_day)
SELECT series, CAST(d.day AS DATE) AS day, price, CAST(d.day AS DATE) <> date AS filled, date AS source_date
FROM spans, LATERAL (SELECT unnest(generate_series(date::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY)) AS day) d
""")


# ----------------------------------------------------------------------------
# Cross-product correlation
# ----------------------------------------------------------------------------

def product_correlation(prices: DataFrame, start: str | dt.date = DEFAULT_PRICE_START,
                        min_days: int = 3) -> DataFrame:
    """Pearson correlation of daily summed prices for every pair of product
    names over their common days (at least ``min_days``); NULL where either
    value never changes.

    The daily values, one row per product and day, are joined to themselves on
    the day, and each pair's correlation is a grouped aggregate that combines
    before the shuffle.  They are checkpointed so the price table is cleaned
    once for both sides.
    """
    work_root(prices.sparkSession)
    daily = (
        prices.where(_from(start) & F.col("product_name").isNotNull())
        .groupBy("product_name", "date")
        .agg(F.sum("price_usd_per_unit").alias("v"))
        .checkpoint(eager=True)
    )
    a = daily.select("date", F.col("product_name").alias("product_a"), F.col("v").alias("a"))
    b = daily.select("date", F.col("product_name").alias("product_b"), F.col("v").alias("b"))
    varying = (F.min("a") != F.max("a")) & (F.min("b") != F.max("b"))
    return (
        a.join(b, "date").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_days"), F.when(varying, F.corr("a", "b")).alias("correlation"))
        .where(F.col("n_days") >= min_days)
    )


def price_product_correlation(spark: SparkSession, source_dir: str,
                              start: str = DEFAULT_PRICE_START, run_date: RunDate = None) -> DataFrame:
    """Pearson correlation of daily summed prices for every pair of product names over their common
    days (at least ``min_days``) -- over the price records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['product_name', 'date', 'price_usd_per_unit'])
    return product_correlation(prices, start)


PRICE_PRODUCT_CORRELATION_SQL = _with_prices("""
, daily AS (
  SELECT product_name, date, sum(price_usd_per_unit) AS v
  FROM petroleum_prices WHERE date >= DATE '2023-01-01' AND product_name IS NOT NULL
  GROUP BY product_name, date)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS n_days,
       CASE WHEN var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS correlation
FROM daily a JOIN daily b ON a.date = b.date AND a.product_name < b.product_name
GROUP BY 1, 2 HAVING count(*) >= 3
""")


# ----------------------------------------------------------------------------
# Approximate one-pass statistics
# ----------------------------------------------------------------------------

def approx_distinct_series(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per month (relative standard
    deviation ``rsd``) and the exact row count."""
    return prices.groupBy(month_start("date").alias("month")).agg(
        F.approx_count_distinct("series", rsd).alias("n_series"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def price_approx_distinct_series(spark: SparkSession, source_dir: str,
                                 run_date: RunDate = None) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per month (relative standard deviation ``rsd``)
    and the exact row count -- over the price records of ``source_dir``, cleaned first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['date', 'series'])
    return approx_distinct_series(prices)


def approx_median_monthly(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of price per product name and month (rank error
    at most 1/``accuracy`` of the group) and the exact row count."""
    q = F.percentile_approx("price_usd_per_unit", [0.25, 0.5, 0.75], accuracy)
    return (
        prices.groupBy("product_name", month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select("product_name", "month", "n_rows",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def price_approx_median_monthly(spark: SparkSession, source_dir: str,
                                run_date: RunDate = None) -> DataFrame:
    """Approximate quartiles of price per product name and month (rank error at most 1/``accuracy``
    of the group) and the exact row count -- over the price records of ``source_dir``, cleaned
    first."""
    prices = petroleum_prices(spark, source_dir, run_date, ['product_name', 'date', 'price_usd_per_unit'])
    return approx_median_monthly(prices)


# ----------------------------------------------------------------------------
# Feed freshness
# ----------------------------------------------------------------------------

def series_freshness(prices: DataFrame, raw: DataFrame) -> DataFrame:
    """Per series: its latest day and how many days that lies before the
    feed's latest fetch, to spot series the feed stopped sending.

    The latest fetch is one value read from the raw records first.
    """
    latest_fetch = raw.agg(F.max("fetched_at")).first()[0]
    if latest_fetch is None:
        return prices.sparkSession.createDataFrame(
            [], "series string, last_date date, n_days bigint, days_behind int")
    fetch_day = F.lit(latest_fetch.date()).cast("date")
    return (
        prices.where(F.col("series").isNotNull())
        .groupBy("series")
        .agg(F.max("date").alias("last_date"), F.count_distinct("date").alias("n_days"))
        .withColumn("days_behind", F.datediff(fetch_day, F.col("last_date")))
    )


def price_series_freshness(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Per series: its latest day and how many days that lies before the feed's latest fetch, to
    spot series the feed stopped sending -- over the price records of ``source_dir``, cleaned
    first."""
    from petrolens.sources.tables import PRICE_RECORDS, read_table

    raw = read_table(spark, source_dir, PRICE_RECORDS)
    prices = petroleum_prices(spark, source_dir, run_date, ['series', 'date'])
    return series_freshness(prices, raw)


PRICE_SERIES_FRESHNESS_SQL = _with_prices("""
SELECT series, max(date) AS last_date, count(DISTINCT date) AS n_days,
       CAST((SELECT max(fetched_at) FROM price_records)::DATE - max(date) AS INTEGER) AS days_behind
FROM petroleum_prices WHERE series IS NOT NULL GROUP BY series
""")
