"""Stored summaries of the price table that answer many questions without reading it again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.plans.cleaning import PETROLEUM_PRICES_SQL, petroleum_prices
from petrolens.sinks.tables import publish_table

DAILY_SKETCHES_TABLE = "price_daily_sketches"

# Keeps the error in rank at about a fifth of a percent, however many sketches are merged.
SKETCH_SIZE = 1600
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

Periods = Sequence[tuple[dt.date | str, dt.date | str]]


# ----------------------------------------------------------------------------
# Quantiles of any period
# ----------------------------------------------------------------------------

def daily_sketches(prices: DataFrame) -> DataFrame:
    """One row per product, units and day: the number of prices and a sketch of their distribution."""
    return prices.groupBy("product", "units", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.kll_sketch_agg_double("price_usd_per_unit", SKETCH_SIZE).alias("sketch"),
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("date").alias("period_start"), end.cast("date").alias("period_end"))


def _periods_of_day(periods: Periods | None) -> Column:
    """The periods that ``date`` lies in; its calendar quarter and year unless some are given."""
    if periods is None:
        quarter, year = F.trunc("date", "quarter"), F.trunc("date", "year")
        return F.array(_span(quarter, F.date_sub(F.add_months(quarter, 3), 1)), _span(year, F.date_sub(F.add_months(year, 12), 1)))
    spans = F.array_distinct(F.array(*(_span(F.lit(str(start)), F.lit(str(end))) for start, end in periods)))
    return F.filter(spans, lambda p: F.col("date").between(p["period_start"], p["period_end"]))


def period_quantiles(sketches: DataFrame, periods: Periods | None = None) -> DataFrame:
    """Approximate quantiles per product, units and period, from daily sketches alone.

    ``periods`` lists first and last days, both inclusive; by default every calendar
    quarter and year with a row counts."""
    if periods is not None and not periods:
        raise ValueError("no periods given")
    merged = (
        sketches.withColumn("period", F.explode(_periods_of_day(periods)))
        .groupBy("product", "units", "period.period_start", "period.period_end")
        .agg(F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    return merged.select("product", "units", "period_start", "period_end", "n_rows", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))


def price_quantiles_any_period(spark: SparkSession, source_dir: str, periods: Periods | None = None,
                               table_root: str | None = None) -> DataFrame:
    """Summarise every day of the price table once, store the summaries, and answer the periods from them."""
    prices = petroleum_prices(spark, source_dir, columns=["date", "product", "price_usd_per_unit", "units"])
    return period_quantiles(publish_table(spark, DAILY_SKETCHES_TABLE, daily_sketches(prices), table_root), periods)


# ----------------------------------------------------------------------------
# Totals at all levels
# ----------------------------------------------------------------------------

LEVELS = {"month": "all_months", "duoarea": "all_areas", "product": "all_products"}


def totals_all_levels(prices: DataFrame) -> DataFrame:
    """Totals per units, month, area and product, and every subtotal that leaves some of the last three out.

    Units are never left out.  The table is added up once, at the finest level; the subtotals come from
    those sums.  ``all_*`` tells a subtotal from the rows whose own value is NULL."""
    finest = prices.groupBy("units", F.trunc("date", "month").alias("month"), "duoarea", "product").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price_usd_per_unit").alias("total"),
        F.min("price_usd_per_unit").alias("least"), F.max("price_usd_per_unit").alias("most"))
    names = list(LEVELS)
    sets = [["units", *(c for k, c in enumerate(names) if kept >> k & 1)] for kept in range(1 << len(names))]
    return finest.groupingSets(sets, "units", *names).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in LEVELS.items()),
        F.sum("n").alias("n_rows"), F.sum("total").alias("total_value"), (F.sum("total") / F.sum("n")).alias("avg_value"),
        F.min("least").alias("min_value"), F.max("most").alias("max_value"))


def price_totals_all_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price totals per month, area and product with every subtotal, in each unit of measure."""
    return totals_all_levels(petroleum_prices(spark, source_dir, columns=["date", "duoarea", "product", "price_usd_per_unit", "units"]))


def _level_sql(kept: int) -> str:
    """One level on its own, as a plain grouped query."""
    keys, shown, flags = ["units"], ["units"], []
    for k, (name, flag) in enumerate(LEVELS.items()):
        if kept >> k & 1:
            keys.append(name)
        shown.append(name if kept >> k & 1 else f"NULL AS {name}")
        flags.append(f"{not kept >> k & 1} AS {flag}")
    return f"""
SELECT {", ".join(shown + flags)}, count(*) AS n_rows, sum(price) AS total_value, avg(price) AS avg_value,
       min(price) AS min_value, max(price) AS max_value
FROM prices GROUP BY {", ".join(keys)}"""


PRICE_TOTALS_ALL_LEVELS_SQL = f"""
WITH prices AS (
  SELECT units, CAST(date_trunc('month', date) AS DATE) AS month, duoarea, product, price_usd_per_unit AS price
  FROM ({PETROLEUM_PRICES_SQL}) p
)""" + "\nUNION ALL".join(_level_sql(kept) for kept in reversed(range(8)))
