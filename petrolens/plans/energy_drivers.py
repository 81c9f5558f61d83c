"""What drives a country's energy consumption: people, output per person, or energy per output.

Consumption is the product of the three.  Each one's part in a change is the
logarithm of its ratio, weighted so that the parts add up to the change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens.plans.cleaning import ENERGY_METRICS_SQL, energy_metrics
from petrolens.plans.price_reports import RunDate

_MEASURES = {"population": "population", "gdp": "gdp", "consumption": "primary_energy_consumption"}


def growth_drivers(energy: DataFrame) -> DataFrame:
    """The change in consumption of each country since its last complete year, and its three parts.

    A year is complete if population, output and consumption are all known, that is
    above 0; each is the mean of its known values.  Parts are rounded to 3 decimals."""
    known = {name: F.avg(F.when((F.col(c) > 0) & ~F.isnan(F.col(c).cast("double")), F.col(c))).alias(name) for name, c in _MEASURES.items()}
    yearly = energy.groupBy("country", "year").agg(*known.values()).dropna(subset=list(known))
    years = Window.partitionBy("country").orderBy("year")
    both = yearly.withColumns({f"prev_{c}": F.lag(c).over(years) for c in ("year", *known)}).where("prev_year IS NOT NULL")

    def grown(c: str) -> Column:
        return F.log(F.col(c) / F.col(f"prev_{c}"))

    change = F.col("consumption") - F.col("prev_consumption")
    # log1p stays exact where consumption hardly changed.
    weight = F.when(change == 0, F.col("consumption")).otherwise(change / F.log1p(change / F.col("prev_consumption")))
    parts = {"population_effect": grown("population"), "affluence_effect": grown("gdp") - grown("population"),
             "intensity_effect": grown("consumption") - grown("gdp")}
    return both.select("country", "year", "prev_year", change.alias("change"),
                       *(F.round(weight * part, 3).alias(name) for name, part in parts.items()))


def energy_growth_drivers(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """How much of each country's change in energy consumption is due to population, output per person
    and energy per output."""
    return growth_drivers(energy_metrics(spark, source_dir, run_date))


ENERGY_GROWTH_DRIVERS_SQL = f"""
WITH yearly AS (
  SELECT country, year, avg(population) FILTER (WHERE population > 0) AS p, avg(gdp) FILTER (WHERE gdp > 0) AS g,
         avg(primary_energy_consumption) FILTER (WHERE primary_energy_consumption > 0) AS e
  FROM ({ENERGY_METRICS_SQL}) GROUP BY country, year HAVING p IS NOT NULL AND g IS NOT NULL AND e IS NOT NULL),
steps AS (
  SELECT *, lag(year) OVER w AS prev_year, lag(p) OVER w AS p0, lag(g) OVER w AS g0, lag(e) OVER w AS e0
  FROM yearly WINDOW w AS (PARTITION BY country ORDER BY year)),
weighted AS (SELECT *, CASE WHEN e = e0 THEN e ELSE (e - e0) / ln(e / e0) END AS weight FROM steps WHERE prev_year IS NOT NULL)
SELECT country, year, prev_year, e - e0 AS change, round(weight * ln(p / p0), 3) AS population_effect,
       round(weight * ln((g / p) / (g0 / p0)), 3) AS affluence_effect, round(weight * ln((e / g) / (e0 / g0)), 3) AS intensity_effect
FROM weighted
"""
