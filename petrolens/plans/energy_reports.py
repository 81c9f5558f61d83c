"""Reports over the energy metrics table (``energy_metrics``).

Each report has a DataFrame form (``energy`` in, report out) and a job form
``name(spark, source_dir, ...)`` that cleans the raw ``energy_panel`` table of
``source_dir`` first.  Missing measures are already 0 in that table, which
lowers means and minimums and turns a missing year into a growth of -1.
Yearly totals include rows without an ISO code (regional aggregates) unless a
report says otherwise, so they can count a country twice.

Per-country series are first aggregated to one row per (country, year), so
every window partition is bounded by the number of calendar years.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens.functions.arithmetic import safe_ratio
from petrolens.operators.joins import join_reference
from petrolens.operators.series import (
    interpolate_years,
    rank_descending_spread,
    top_k_per_group,
    with_previous,
)
from petrolens.plans.cleaning import ENERGY_METRICS_SQL, GEOGIST_SQL, energy_metrics, geogist
from petrolens.schemas import MIN_ENERGY_YEAR

RunDate = dt.date | str | None

CONSUMPTION = "primary_energy_consumption"


def _production() -> F.Column:
    """coal + gas + oil as a sum of three sums (NULL if any sum is NULL)."""
    return F.sum("coal_production") + F.sum("gas_production") + F.sum("oil_production")


def _with_energy(sql: str) -> str:
    return f"WITH energy_metrics AS ({ENERGY_METRICS_SQL})\n{sql}"


def _with_energy_and_geo(sql: str) -> str:
    return f"WITH energy_metrics AS ({ENERGY_METRICS_SQL}), geogist AS ({GEOGIST_SQL})\n{sql}"


def _yearly(energy: DataFrame, *aggs: F.Column) -> DataFrame:
    return energy.groupBy("country", "year").agg(*aggs)


# ----------------------------------------------------------------------------
# Core reports: history, yearly total, top producers, statistics, growth
# ----------------------------------------------------------------------------

def country_history(energy: DataFrame, country: str = "Colombia") -> DataFrame:
    """Every row of one country (exact match), ordered by year."""
    return energy.where(F.col("country") == F.lit(country)).orderBy("year")


def energy_country_history(spark: SparkSession, source_dir: str, country: str = "Colombia",
                           run_date: RunDate = None) -> DataFrame:
    """Every row of one country (exact match), ordered by year -- over the workbook rows of
    ``source_dir``, cleaned first."""
    return country_history(energy_metrics(spark, source_dir, run_date), country)


ENERGY_COUNTRY_HISTORY_SQL = _with_energy(
    "SELECT * FROM energy_metrics WHERE country = 'Colombia' ORDER BY year"
)


def consumption_by_year(energy: DataFrame, min_year: int = MIN_ENERGY_YEAR) -> DataFrame:
    """Total consumption per year from ``min_year``, aggregates included."""
    return (
        energy.where(F.col("year") >= min_year)
        .groupBy("year")
        .agg(F.sum(CONSUMPTION).alias("total_energy_consumption"))
    )


def energy_consumption_by_year(spark: SparkSession, source_dir: str,
                               run_date: RunDate = None) -> DataFrame:
    """Total consumption per year from ``min_year``, aggregates included -- over the workbook rows
    of ``source_dir``, cleaned first."""
    return consumption_by_year(energy_metrics(spark, source_dir, run_date))


ENERGY_CONSUMPTION_BY_YEAR_SQL = _with_energy("""
SELECT year, sum(primary_energy_consumption) AS total_energy_consumption
FROM energy_metrics WHERE year >= 2000 GROUP BY year
""")


def top_producers(energy: DataFrame, year: int = 2023, limit: int | None = None) -> DataFrame:
    """Coal + gas + oil production per coded country in ``year``, largest
    first (NULL first), ties by country; every country unless ``limit``."""
    out = (
        energy.where((F.col("year") == year) & F.col("iso_code").isNotNull())
        .groupBy("country")
        .agg(_production().alias("energy_production"))
        .orderBy(F.desc_nulls_first("energy_production"), F.asc("country"))
    )
    return out.limit(limit) if limit is not None else out


def energy_top_producers(spark: SparkSession, source_dir: str, year: int = 2023,
                         limit: int | None = None, run_date: RunDate = None) -> DataFrame:
    """Coal + gas + oil production per coded country in ``year``, largest first (NULL first), ties
    by country; every country unless ``limit`` -- over the workbook rows of ``source_dir``,
    cleaned first."""
    return top_producers(energy_metrics(spark, source_dir, run_date), year, limit)


ENERGY_TOP_PRODUCERS_SQL = _with_energy("""
SELECT country, sum(coal_production) + sum(gas_production) + sum(oil_production) AS energy_production
FROM energy_metrics WHERE year = 2023 AND iso_code IS NOT NULL
GROUP BY country ORDER BY 2 DESC NULLS FIRST, country
""")


def consumption_stats(energy: DataFrame) -> DataFrame:
    """Mean, minimum and maximum consumption per country over all its rows."""
    return energy.groupBy("country").agg(
        F.avg(CONSUMPTION).alias("avg_consumption"),
        F.min(CONSUMPTION).alias("min_consumption"),
        F.max(CONSUMPTION).alias("max_consumption"),
    )


def energy_consumption_stats(spark: SparkSession, source_dir: str,
                             run_date: RunDate = None) -> DataFrame:
    """Mean, minimum and maximum consumption per country over all its rows -- over the workbook
    rows of ``source_dir``, cleaned first."""
    return consumption_stats(energy_metrics(spark, source_dir, run_date))


ENERGY_CONSUMPTION_STATS_SQL = _with_energy("""
SELECT country, avg(primary_energy_consumption) AS avg_consumption,
       min(primary_energy_consumption) AS min_consumption,
       max(primary_energy_consumption) AS max_consumption
FROM energy_metrics GROUP BY country
""")


def consumption_growth(energy: DataFrame, min_year: int = MIN_ENERGY_YEAR) -> DataFrame:
    """Per country and year: totals, growth of consumption on the previous
    present year, and the country's mean growth on every row; ordered.

    The mean is a window over the country instead of a self-join, so the
    yearly totals are computed once and shuffled once more only as
    aggregated rows.
    """
    yearly = _yearly(
        energy.where(F.col("year") >= min_year),
        F.sum(CONSUMPTION).alias("total_consumption"),
        _production().alias("total_production"),
    )
    grown = with_previous(yearly, ["country"], "year", "total_consumption", "_prev",
                          "consumption_growth")
    w = Window.partitionBy("country")
    return (
        grown.select(
            "country", "year", "total_consumption", "total_production", "consumption_growth",
            F.avg("consumption_growth").over(w).alias("avg_consumption_growth"),
        )
        .orderBy("country", "year")
    )


def energy_consumption_growth(spark: SparkSession, source_dir: str,
                              run_date: RunDate = None) -> DataFrame:
    """Per country and year: totals, growth of consumption on the previous present year, and the
    country's mean growth on every row; ordered -- over the workbook rows of ``source_dir``,
    cleaned first."""
    return consumption_growth(energy_metrics(spark, source_dir, run_date))


ENERGY_CONSUMPTION_GROWTH_SQL = _with_energy("""
, yearly AS (
  SELECT country, year, sum(primary_energy_consumption) AS total_consumption,
         sum(coal_production) + sum(gas_production) + sum(oil_production) AS total_production
  FROM energy_metrics WHERE year >= 2000 GROUP BY country, year),
g AS (
  SELECT *, lag(total_consumption) OVER (PARTITION BY country ORDER BY year) AS prev FROM yearly),
growth AS (
  SELECT country, year, total_consumption, total_production,
         CASE WHEN prev <> 0 THEN (total_consumption - prev) / prev END AS consumption_growth
  FROM g)
SELECT *, avg(consumption_growth) OVER (PARTITION BY country) AS avg_consumption_growth
FROM growth ORDER BY country, year
""")


# ----------------------------------------------------------------------------
# Yearly country panels
# ----------------------------------------------------------------------------

def top_producers_by_year(energy: DataFrame, k: int = 10, min_year: int = MIN_ENERGY_YEAR) -> DataFrame:
    """The ``k`` largest coal + gas + oil producers of every year, coded rows only."""
    yearly = _yearly(
        energy.where((F.col("year") >= min_year) & F.col("iso_code").isNotNull()),
        _production().alias("energy_production"),
    )
    order = [F.desc_nulls_first("energy_production"), F.asc("country")]
    return top_k_per_group(yearly, ["year"], order, k).select(
        "year", "position", "country", "energy_production")


def energy_top_producers_by_year(spark: SparkSession, source_dir: str, k: int = 10,
                                 run_date: RunDate = None) -> DataFrame:
    """The ``k`` largest coal + gas + oil producers of every year, coded rows only -- over the
    workbook rows of ``source_dir``, cleaned first."""
    return top_producers_by_year(energy_metrics(spark, source_dir, run_date), k)


ENERGY_TOP_PRODUCERS_BY_YEAR_SQL = _with_energy("""
, y AS (
  SELECT year, country, sum(coal_production) + sum(gas_production) + sum(oil_production) AS energy_production
  FROM energy_metrics WHERE year >= 2000 AND iso_code IS NOT NULL GROUP BY year, country),
r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY energy_production DESC NULLS FIRST, country) AS INTEGER) AS position,
         country, energy_production FROM y)
SELECT * FROM r WHERE position <= 10
""")


def production_mix(energy: DataFrame) -> DataFrame:
    """Share of coal, gas and oil in fossil production per country and year."""
    yearly = _yearly(
        energy,
        F.sum("coal_production").alias("coal"),
        F.sum("gas_production").alias("gas"),
        F.sum("oil_production").alias("oil"),
    )
    total = F.col("coal") + F.col("gas") + F.col("oil")
    return yearly.select(
        "country", "year", total.alias("total_production"),
        safe_ratio("coal", total).alias("coal_share"),
        safe_ratio("gas", total).alias("gas_share"),
        safe_ratio("oil", total).alias("oil_share"),
    )


def energy_production_mix(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Share of coal, gas and oil in fossil production per country and year -- over the workbook
    rows of ``source_dir``, cleaned first."""
    return production_mix(energy_metrics(spark, source_dir, run_date))


ENERGY_PRODUCTION_MIX_SQL = _with_energy("""
, y AS (
  SELECT country, year, sum(coal_production) AS coal, sum(gas_production) AS gas, sum(oil_production) AS oil
  FROM energy_metrics GROUP BY country, year)
SELECT country, year, coal + gas + oil AS total_production,
       CASE WHEN coal + gas + oil <> 0 THEN coal / (coal + gas + oil) END AS coal_share,
       CASE WHEN coal + gas + oil <> 0 THEN gas / (coal + gas + oil) END AS gas_share,
       CASE WHEN coal + gas + oil <> 0 THEN oil / (coal + gas + oil) END AS oil_share
FROM y
""")


def production_growth(energy: DataFrame) -> DataFrame:
    """Year-on-year growth of fossil production per country, with its mean."""
    yearly = _yearly(energy, _production().alias("total_production"))
    grown = with_previous(yearly, ["country"], "year", "total_production", "_prev", "production_growth")
    return grown.select(
        "country", "year", "total_production", "production_growth",
        F.avg("production_growth").over(Window.partitionBy("country")).alias("avg_production_growth"),
    )


def energy_production_growth(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Year-on-year growth of fossil production per country, with its mean -- over the workbook
    rows of ``source_dir``, cleaned first."""
    return production_growth(energy_metrics(spark, source_dir, run_date))


ENERGY_PRODUCTION_GROWTH_SQL = _with_energy("""
, y AS (
  SELECT country, year, sum(coal_production) + sum(gas_production) + sum(oil_production) AS total_production
  FROM energy_metrics GROUP BY country, year),
g AS (SELECT *, lag(total_production) OVER (PARTITION BY country ORDER BY year) AS prev FROM y),
r AS (SELECT country, year, total_production,
             CASE WHEN prev <> 0 THEN (total_production - prev) / prev END AS production_growth FROM g)
SELECT *, avg(production_growth) OVER (PARTITION BY country) AS avg_production_growth FROM r
""")


def consumption_rank_by_year(energy: DataFrame) -> DataFrame:
    """Coded countries ranked by total consumption within each year.

    A year holds every coded country and sub-national entity of that year, a
    number that grows with the data, so the ranking is spread over range
    slices instead of one task per year.
    """
    yearly = _yearly(energy.where(F.col("iso_code").isNotNull()),
                     F.sum(CONSUMPTION).alias("total_consumption"))
    ranked = rank_descending_spread(yearly, ["year"], "total_consumption", "consumption_rank")
    return ranked.select("year", "country", "total_consumption", "consumption_rank")


def energy_consumption_rank_by_year(spark: SparkSession, source_dir: str,
                                    run_date: RunDate = None) -> DataFrame:
    """Coded countries ranked by total consumption within each year -- over the workbook rows of
    ``source_dir``, cleaned first."""
    return consumption_rank_by_year(energy_metrics(spark, source_dir, run_date))


ENERGY_CONSUMPTION_RANK_BY_YEAR_SQL = _with_energy("""
, y AS (
  SELECT year, country, sum(primary_energy_consumption) AS total_consumption
  FROM energy_metrics WHERE iso_code IS NOT NULL GROUP BY year, country)
SELECT year, country, total_consumption,
       CAST(rank() OVER (PARTITION BY year ORDER BY round(total_consumption, 9) DESC) AS INTEGER) AS consumption_rank
FROM y
""")


def consumption_cagr(energy: DataFrame) -> DataFrame:
    """Compound annual growth between each country's first and last years
    with positive consumption (at least two such years)."""
    yearly = _yearly(energy, F.sum(CONSUMPTION).alias("total")).where(F.col("total") > 0)
    ends = yearly.groupBy("country").agg(
        F.min(F.struct("year", "total")).alias("_f"),
        F.max(F.struct("year", "total")).alias("_l"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") >= 2)
    span = F.col("_l.year") - F.col("_f.year")
    return ends.select(
        "country",
        F.col("_f.year").alias("first_year"),
        F.col("_l.year").alias("last_year"),
        F.col("_f.total").alias("first_value"),
        F.col("_l.total").alias("last_value"),
        (F.pow(F.col("_l.total") / F.col("_f.total"), F.lit(1.0) / span) - 1).alias("cagr"),
    )


def energy_consumption_cagr(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Compound annual growth between each country's first and last years with positive consumption
    (at least two such years) -- over the workbook rows of ``source_dir``, cleaned first."""
    return consumption_cagr(energy_metrics(spark, source_dir, run_date))


ENERGY_CONSUMPTION_CAGR_SQL = _with_energy("""
, y AS (
  SELECT country, year, sum(primary_energy_consumption) AS total
  FROM energy_metrics GROUP BY country, year HAVING sum(primary_energy_consumption) > 0),
e AS (
  SELECT country, min(year) AS first_year, max(year) AS last_year,
         arg_min(total, year) AS first_value, arg_max(total, year) AS last_value
  FROM y GROUP BY country HAVING count(*) >= 2)
SELECT *, pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1 AS cagr FROM e
""")


def per_capita(energy: DataFrame) -> DataFrame:
    """Consumption per person for each country and year."""
    yearly = _yearly(energy, F.sum(CONSUMPTION).alias("consumption"),
                     F.sum("population").alias("population"))
    return yearly.withColumn("consumption_per_capita", safe_ratio("consumption", "population"))


def energy_per_capita(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Consumption per person for each country and year -- over the workbook rows of
    ``source_dir``, cleaned first."""
    return per_capita(energy_metrics(spark, source_dir, run_date))


ENERGY_PER_CAPITA_SQL = _with_energy("""
SELECT country, year, sum(primary_energy_consumption) AS consumption, sum(population) AS population,
       CASE WHEN sum(population) <> 0 THEN sum(primary_energy_consumption) / sum(population) END
         AS consumption_per_capita
FROM energy_metrics GROUP BY country, year
""")


def gap_interpolation(energy: DataFrame) -> DataFrame:
    """Each country's consumption on every year from its first to its last,
    absent years interpolated on a straight line."""
    yearly = _yearly(energy, F.sum(CONSUMPTION).alias("total_consumption"))
    return interpolate_years(yearly, ["country"], "year", "total_consumption")


def energy_gap_interpolation(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Each country's consumption on every year from its first to its last, absent years
    interpolated on a straight line -- over the workbook rows of ``source_dir``, cleaned first."""
    return gap_interpolation(energy_metrics(spark, source_dir, run_date))


ENERGY_GAP_INTERPOLATION_SQL = _with_energy("""
, y AS (
  SELECT country, year, sum(primary_energy_consumption) AS v FROM energy_metrics GROUP BY country, year),
s AS (
  SELECT country, year AS y0, v AS v0, lead(year) OVER w AS y1, lead(v) OVER w AS v1
  FROM y WINDOW w AS (PARTITION BY country ORDER BY year))
SELECT country, CAST(g.year AS BIGINT) AS year,
       CASE WHEN g.year = y0 THEN v0 ELSE v0 + (v1 - v0) * (g.year - y0) / (y1 - y0) END AS total_consumption,
       g.year <> y0 AS interpolated
FROM s, LATERAL (SELECT unnest(range(y0, coalesce(y1, y0 + 1))) AS year) g
""")


def regions_vs_countries(energy: DataFrame) -> DataFrame:
    """Yearly consumption of coded rows against rows without an ISO code."""
    coded = F.col("iso_code").isNotNull()
    with_code = F.coalesce(F.sum(F.when(coded, F.col(CONSUMPTION))), F.lit(0.0))
    without_code = F.coalesce(F.sum(F.when(~coded, F.col(CONSUMPTION))), F.lit(0.0))
    return energy.groupBy("year").agg(
        with_code.alias("with_code"), without_code.alias("without_code")
    ).withColumn("all_rows", F.col("with_code") + F.col("without_code"))


def energy_regions_vs_countries(spark: SparkSession, source_dir: str,
                                run_date: RunDate = None) -> DataFrame:
    """Yearly consumption of coded rows against rows without an ISO code -- over the workbook rows
    of ``source_dir``, cleaned first."""
    return regions_vs_countries(energy_metrics(spark, source_dir, run_date))


ENERGY_REGIONS_VS_COUNTRIES_SQL = _with_energy("""
, y AS (
  SELECT year,
         coalesce(sum(primary_energy_consumption) FILTER (WHERE iso_code IS NOT NULL), 0) AS with_code,
         coalesce(sum(primary_energy_consumption) FILTER (WHERE iso_code IS NULL), 0) AS without_code
  FROM energy_metrics GROUP BY year)
SELECT year, with_code, without_code, with_code + without_code AS all_rows FROM y
""")


def latest_by_country(energy: DataFrame) -> DataFrame:
    """Each country's most recent year with its totals and row count."""
    yearly = _yearly(
        energy,
        F.sum(CONSUMPTION).alias("total_consumption"),
        _production().alias("total_production"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    latest = F.max(F.struct("year", "total_consumption", "total_production", "n_rows"))
    return yearly.groupBy("country").agg(latest.alias("_l")).select(
        "country",
        F.col("_l.year").alias("latest_year"),
        F.col("_l.total_consumption").alias("total_consumption"),
        F.col("_l.total_production").alias("total_production"),
        F.col("_l.n_rows").alias("n_rows"),
    )


def energy_latest_by_country(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Each country's most recent year with its totals and row count -- over the workbook rows of
    ``source_dir``, cleaned first."""
    return latest_by_country(energy_metrics(spark, source_dir, run_date))


ENERGY_LATEST_BY_COUNTRY_SQL = _with_energy("""
, y AS (
  SELECT country, year, sum(primary_energy_consumption) AS total_consumption,
         sum(coal_production) + sum(gas_production) + sum(oil_production) AS total_production,
         count(*) AS n_rows
  FROM energy_metrics GROUP BY country, year)
SELECT country, year AS latest_year, total_consumption, total_production, n_rows
FROM y QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC) = 1
""")


def share_of_world(energy: DataFrame, world_name: str = "World") -> DataFrame:
    """Each coded country's share of the world aggregate's consumption per year.

    The world side has one row per year, so it is bounded by the calendar and
    joins as a broadcast after a size check.
    """
    world = (
        energy.where(F.col("country") == F.lit(world_name))
        .groupBy("year")
        .agg(F.sum(CONSUMPTION).alias("world_total"))
    )
    coded = _yearly(energy.where(F.col("iso_code").isNotNull()),
                    F.sum(CONSUMPTION).alias("total_consumption"))
    joined = join_reference(coded, world, ["year"], "inner")
    return joined.select(
        "country", "year", "total_consumption", "world_total",
        safe_ratio("total_consumption", "world_total").alias("share"),
    )


def energy_share_of_world(spark: SparkSession, source_dir: str, world_name: str = "World",
                          run_date: RunDate = None) -> DataFrame:
    """Each coded country's share of the world aggregate's consumption per year -- over the
    workbook rows of ``source_dir``, cleaned first."""
    return share_of_world(energy_metrics(spark, source_dir, run_date), world_name)


ENERGY_SHARE_OF_WORLD_SQL = _with_energy("""
, w AS (
  SELECT year, sum(primary_energy_consumption) AS world_total
  FROM energy_metrics WHERE country = 'World' GROUP BY year),
c AS (
  SELECT country, year, sum(primary_energy_consumption) AS total_consumption
  FROM energy_metrics WHERE iso_code IS NOT NULL GROUP BY country, year)
SELECT c.country, c.year, c.total_consumption, w.world_total,
       CASE WHEN w.world_total <> 0 THEN c.total_consumption / w.world_total END AS share
FROM c JOIN w ON c.year = w.year
""")


def trend_forecast(energy: DataFrame, target_year: int = 2025, min_years: int = 3) -> DataFrame:
    """Least-squares line of yearly consumption per country (at least
    ``min_years`` years), its fit and its value in ``target_year``."""
    yearly = _yearly(energy, F.sum(CONSUMPTION).alias("y")).withColumn("x", F.col("year").cast("double"))
    fit = yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    ).where(F.col("n_years") >= min_years)
    return fit.select(
        "country", "n_years", "slope", "intercept",
        F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2"),
        (F.col("intercept") + F.col("slope") * F.lit(float(target_year))).alias("forecast"),
    )


def energy_trend_forecast(spark: SparkSession, source_dir: str, target_year: int = 2025,
                          run_date: RunDate = None) -> DataFrame:
    """Least-squares line of yearly consumption per country (at least ``min_years`` years), its fit
    and its value in ``target_year`` -- over the workbook rows of ``source_dir``, cleaned first."""
    return trend_forecast(energy_metrics(spark, source_dir, run_date), target_year)


ENERGY_TREND_FORECAST_SQL = _with_energy("""
, y AS (
  SELECT country, CAST(year AS DOUBLE) AS x, sum(primary_energy_consumption) AS y
  FROM energy_metrics GROUP BY country, year)
SELECT country, count(*) AS n_years, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2,
       regr_intercept(y, x) + regr_slope(y, x) * 2025 AS forecast
FROM y GROUP BY country HAVING count(*) >= 3
""")


def country_year_duplicates(energy: DataFrame) -> DataFrame:
    """Country-years with several cleaned rows and their consumption range."""
    return (
        energy.groupBy("country", "year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(CONSUMPTION).alias("min_consumption"),
            F.max(CONSUMPTION).alias("max_consumption"),
        )
        .where(F.col("n_rows") > 1)
    )


def energy_country_year_duplicates(spark: SparkSession, source_dir: str,
                                   run_date: RunDate = None) -> DataFrame:
    """Country-years with several cleaned rows and their consumption range -- over the workbook
    rows of ``source_dir``, cleaned first."""
    return country_year_duplicates(energy_metrics(spark, source_dir, run_date))


ENERGY_COUNTRY_YEAR_DUPLICATES_SQL = _with_energy("""
SELECT country, year, count(*) AS n_rows, min(primary_energy_consumption) AS min_consumption,
       max(primary_energy_consumption) AS max_consumption
FROM energy_metrics GROUP BY country, year HAVING count(*) > 1
""")


def approx_percentiles(energy: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of coded country totals
    per year (rank error at most 1/``accuracy``), with the exact count."""
    totals = _yearly(energy.where(F.col("iso_code").isNotNull()), F.sum(CONSUMPTION).alias("t"))
    q = F.percentile_approx("t", [0.1, 0.5, 0.9], accuracy)
    return (
        totals.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_countries"), q.alias("_q"))
        .select("year", "n_countries",
                F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def energy_approx_percentiles(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of coded country totals per year (rank error at
    most 1/``accuracy``), with the exact count -- over the workbook rows of ``source_dir``,
    cleaned first."""
    return approx_percentiles(energy_metrics(spark, source_dir, run_date))


# ----------------------------------------------------------------------------
# Energy joined with the country table
# ----------------------------------------------------------------------------

def with_country_codes(energy: DataFrame, countries: DataFrame) -> DataFrame:
    """Every energy row with the two-letter code and coordinates of each
    country row sharing its ISO code (left join; shared codes multiply rows).

    The country table is a reference list; it is broadcast after a size check.
    """
    geo = countries.select(
        F.col("alpha_3_code"),
        F.col("country").alias("geo_country"),
        "alpha_2_code", "latitude", "longitude",
    )
    joined = join_reference(energy, geo, energy["iso_code"] == geo["alpha_3_code"], "left")
    return joined.select(
        energy["country"], "year", "iso_code", CONSUMPTION,
        "geo_country", "alpha_2_code", "latitude", "longitude",
    )


def energy_with_country_codes(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Every energy row with the two-letter code and coordinates of each country row sharing its
    ISO code (left join; shared codes multiply rows) -- over the workbook rows of
    ``source_dir``, cleaned first."""
    return with_country_codes(energy_metrics(spark, source_dir, run_date), geogist(spark, source_dir))


ENERGY_WITH_COUNTRY_CODES_SQL = _with_energy_and_geo("""
SELECT e.country, e.year, e.iso_code, e.primary_energy_consumption, g.country AS geo_country,
       g.alpha_2_code, g.latitude, g.longitude
FROM energy_metrics e LEFT JOIN geogist g ON e.iso_code = g.alpha_3_code
""")


def codes_without_country(energy: DataFrame, countries: DataFrame) -> DataFrame:
    """ISO codes of the energy table that match no alpha-3 code."""
    codes = (
        energy.where(F.col("iso_code").isNotNull())
        .groupBy("iso_code")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.array_join(F.array_sort(F.collect_set("country")), "|").alias("countries"))
    )
    known = countries.where(F.col("alpha_3_code").isNotNull()).select(
        F.col("alpha_3_code").alias("iso_code")).distinct()
    return join_reference(codes, known, ["iso_code"], "left_anti")


def energy_codes_without_country(spark: SparkSession, source_dir: str,
                                 run_date: RunDate = None) -> DataFrame:
    """ISO codes of the energy table that match no alpha-3 code -- over the workbook rows of
    ``source_dir``, cleaned first."""
    return codes_without_country(energy_metrics(spark, source_dir, run_date), geogist(spark, source_dir))


ENERGY_CODES_WITHOUT_COUNTRY_SQL = _with_energy_and_geo("""
SELECT iso_code, count(*) AS n_rows, array_to_string(list_sort(list_distinct(list(country))), '|') AS countries
FROM energy_metrics
WHERE iso_code IS NOT NULL AND iso_code NOT IN (SELECT alpha_3_code FROM geogist WHERE alpha_3_code IS NOT NULL)
GROUP BY iso_code
""")


def code_coverage_by_year(energy: DataFrame, countries: DataFrame) -> DataFrame:
    """Per year: coded energy rows, how many of them match an alpha-3 code
    of the country table, and that share -- to watch the join degrade as
    codes change."""
    known = countries.where(F.col("alpha_3_code").isNotNull()).select(
        F.col("alpha_3_code").alias("iso_code")).distinct().withColumn("_known", F.lit(True))
    coded = energy.where(F.col("iso_code").isNotNull()).select("year", "iso_code")
    matched = join_reference(coded, known, ["iso_code"], "left")
    return (
        matched.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_coded"), F.count("_known").alias("n_matched"))
        .withColumn("match_share", F.col("n_matched") / F.col("n_coded"))
    )


def energy_code_coverage_by_year(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Per year: coded energy rows, how many of them match an alpha-3 code of the country table,
    and that share -- to watch the join degrade as codes change -- over the workbook rows of
    ``source_dir``, cleaned first."""
    return code_coverage_by_year(energy_metrics(spark, source_dir, run_date), geogist(spark, source_dir))


ENERGY_CODE_COVERAGE_BY_YEAR_SQL = _with_energy_and_geo("""
, known AS (SELECT DISTINCT alpha_3_code FROM geogist WHERE alpha_3_code IS NOT NULL)
SELECT year, count(*) AS n_coded, count(k.alpha_3_code) AS n_matched,
       count(k.alpha_3_code) / count(*) AS match_share
FROM energy_metrics e LEFT JOIN known k ON e.iso_code = k.alpha_3_code
WHERE e.iso_code IS NOT NULL GROUP BY year
""")


def self_sufficiency(energy: DataFrame) -> DataFrame:
    """Per country and year: fossil production (coal + gas + oil), primary
    consumption and their ratio -- above 1 a net producer, below 1 reliant
    on imports or other sources; NULL when consumption is 0."""
    yearly = _yearly(energy, _production().alias("fossil_production"),
                     F.sum(CONSUMPTION).alias("consumption"))
    return yearly.withColumn("production_to_consumption",
                             safe_ratio("fossil_production", "consumption"))


def energy_self_sufficiency(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Per country and year: fossil production (coal + gas + oil), primary consumption and their
    ratio -- above 1 a net producer, below 1 reliant on imports or other sources; NULL when
    consumption is 0 -- over the workbook rows of ``source_dir``, cleaned first."""
    return self_sufficiency(energy_metrics(spark, source_dir, run_date))


ENERGY_SELF_SUFFICIENCY_SQL = _with_energy("""
SELECT country, year, sum(coal_production) + sum(gas_production) + sum(oil_production) AS fossil_production,
       sum(primary_energy_consumption) AS consumption,
       CASE WHEN sum(primary_energy_consumption) <> 0
            THEN (sum(coal_production) + sum(gas_production) + sum(oil_production)) / sum(primary_energy_consumption)
       END AS production_to_consumption
FROM energy_metrics GROUP BY country, year
""")
