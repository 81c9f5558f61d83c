"""Reports that compare prices across processes and products, and prices with production.

The cleaned price table keeps one record per day, product and area, so reports
that compare processes read the valid raw records instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.functions.calendar import month_start
from petrolens.functions.parsing import OUTER_SPACE
from petrolens.operators.dedup import keep_first
from petrolens.plans.cleaning import (
    DUCKDB_PARSED_PRICE_RECORDS_SQL,
    ENERGY_METRICS_SQL,
    PETROLEUM_PRICES_SQL,
    energy_metrics,
    parse_price_records,
    petroleum_prices,
)
from petrolens.sources.tables import PRICE_RECORDS, read_table

RunDate = dt.date | str | None

GALLONS_PER_BARREL = 42
# Columns that hold a code, and the column that names it.
CODE_NAMES = {"area": ("duoarea", "area_name"), "product": ("product", "product_name"),
              "process": ("process", "process_name"), "series": ("series", "series_description")}


def _valid_records(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = parse_price_records(read_table(spark, source_dir, PRICE_RECORDS))
    return parsed.where(F.col("date").isNotNull() & F.col("price_usd_per_unit").isNotNull())


def code_names(records: DataFrame) -> DataFrame:
    """Each code with the name that most of its rows carry, ties to the smallest name."""
    pairs = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code"),
                               F.regexp_replace(name, OUTER_SPACE, "").alias("name")) for kind, (code, name) in CODE_NAMES.items()))
    named = records.select(F.inline(pairs)).where(F.col("code").isNotNull())
    named = named.withColumn("name", F.when(F.col("name") != "", F.col("name")))
    counted = named.groupBy("kind", "code", "name").agg(F.count(F.lit(1)).alias("n"))
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))
    return counted.groupBy("kind", "code").agg(
        commonest["name"].alias("name"), F.count("name").alias("n_names"), F.sum("n").alias("n_rows"))


def price_code_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code lists of areas, products, processes and series with one name per code."""
    return code_names(read_table(spark, source_dir, PRICE_RECORDS))


PRICE_CODE_NAMES_SQL = """
WITH named AS (
  SELECT 'area' AS kind, duoarea AS code, area_name AS name FROM price_records
  UNION ALL SELECT 'product', product, product_name FROM price_records
  UNION ALL SELECT 'process', process, process_name FROM price_records
  UNION ALL SELECT 'series', series, series_description FROM price_records),
counted AS (
  SELECT kind, code, nullif(trim(name, e' \\t\\n\\r'), '') AS name, count(*) AS n FROM named WHERE code IS NOT NULL GROUP BY ALL)
SELECT kind, code, first(name ORDER BY name IS NULL, n DESC, name) AS name, count(name) AS n_names, sum(n)::BIGINT AS n_rows
FROM counted GROUP BY kind, code
"""


def process_spread(records: DataFrame, retail: str = "VR0", wholesale: str = "VW2") -> DataFrame:
    """Retail less wholesale price per day, product, area and units, where there are both."""
    key = ["date", "product", "duoarea", "units"]
    first = keep_first(
        records.where(F.col("process").isin(retail, wholesale)).select(*key, "process", *S.RECORD_ARRIVAL_ORDER, "price_usd_per_unit"),
        [*key, "process"], S.RECORD_ARRIVAL_ORDER)
    price = {p: F.max(F.when(F.col("process") == p, F.col("price_usd_per_unit"))) for p in (retail, wholesale)}
    both = first.groupBy(*key).agg(price[retail].alias("retail_price"), price[wholesale].alias("wholesale_price")).dropna(
        subset=["retail_price", "wholesale_price"])
    return both.withColumn("spread", F.col("retail_price") - F.col("wholesale_price"))


def price_process_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread between retail and wholesale prices, from the first valid record of each."""
    return process_spread(_valid_records(spark, source_dir))


PRICE_PROCESS_SPREAD_SQL = f"""
WITH first AS (
  SELECT date, product, duoarea, units, process, price_usd_per_unit AS price
  FROM ({DUCKDB_PARSED_PRICE_RECORDS_SQL})
  WHERE date IS NOT NULL AND price_usd_per_unit IS NOT NULL AND process IN ('VR0', 'VW2')
  QUALIFY row_number() OVER (PARTITION BY date, product, duoarea, units, process ORDER BY fetched_at, request_id, record_pos) = 1)
SELECT r.date, r.product, r.duoarea, r.units, r.price AS retail_price, w.price AS wholesale_price, r.price - w.price AS spread
FROM first r JOIN first w ON r.date = w.date AND r.product IS NOT DISTINCT FROM w.product
  AND r.duoarea IS NOT DISTINCT FROM w.duoarea AND r.units IS NOT DISTINCT FROM w.units
WHERE r.process = 'VR0' AND w.process = 'VW2'
"""


def refining_margin(records: DataFrame, gasoline: str = "QG01", diesel: str = "QD01", crude: str = "QC01") -> DataFrame:
    """Per month and area, what two barrels of gasoline and one of diesel fetch above three of
    crude, per barrel.  The crude price is that of all areas."""
    spot = records.where((F.col("process") == "VS1") & F.col("units").isin("$/GAL", "$/BBL") & F.col("product").isin(gasoline, diesel, crude))
    barrel = F.when(F.col("units") == "$/GAL", F.col("price_usd_per_unit") * GALLONS_PER_BARREL).otherwise(F.col("price_usd_per_unit"))
    key = ["date", "product", "duoarea"]
    first = keep_first(spot.select(*key, *S.RECORD_ARRIVAL_ORDER, barrel.alias("price")), key, S.RECORD_ARRIVAL_ORDER)
    first = first.withColumn("month", month_start("date"))
    per_area = first.groupBy("month", "duoarea").agg(
        F.avg(F.when(F.col("product") == gasoline, F.col("price"))).alias("gasoline_price"),
        F.avg(F.when(F.col("product") == diesel, F.col("price"))).alias("diesel_price")).dropna(subset=["gasoline_price", "diesel_price"])
    crude_price = first.where(F.col("product") == crude).groupBy("month").agg(F.avg("price").alias("crude_price"))
    margin = (2 * F.col("gasoline_price") + F.col("diesel_price")) / 3 - F.col("crude_price")
    return per_area.join(crude_price, "month").withColumn("margin", margin)


def price_refining_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly refining margin per area at spot prices, from the first valid record of each day."""
    return refining_margin(_valid_records(spark, source_dir))


PRICE_REFINING_MARGIN_SQL = f"""
WITH first AS (
  SELECT date_trunc('month', date)::DATE AS month, product, duoarea,
         price_usd_per_unit * CASE units WHEN '$/GAL' THEN 42 ELSE 1 END AS price
  FROM ({DUCKDB_PARSED_PRICE_RECORDS_SQL})
  WHERE date IS NOT NULL AND price_usd_per_unit IS NOT NULL AND process = 'VS1' AND units IN ('$/GAL', '$/BBL')
  QUALIFY row_number() OVER (PARTITION BY date, product, duoarea ORDER BY fetched_at, request_id, record_pos) = 1),
area AS (
  SELECT month, duoarea, avg(price) FILTER (WHERE product = 'QG01') AS gasoline_price,
         avg(price) FILTER (WHERE product = 'QD01') AS diesel_price FROM first GROUP BY ALL),
crude AS (SELECT month, avg(price) AS crude_price FROM first WHERE product = 'QC01' GROUP BY month)
SELECT month, duoarea, gasoline_price, diesel_price, crude_price, (2 * gasoline_price + diesel_price) / 3 - crude_price AS margin
FROM area JOIN crude USING (month) WHERE gasoline_price IS NOT NULL AND diesel_price IS NOT NULL
"""


def output_value(energy: DataFrame, prices: DataFrame, barrels_per_twh: float = 588_000,
                 mmbtu_per_twh: float = 3_412_142) -> DataFrame:
    """Market value of each country's yearly oil and gas production at the year's mean prices."""
    def mean_price(product: str, units: str):
        return F.avg(F.when((F.col("product") == product) & (F.col("units") == units), F.col("price_usd_per_unit")))

    yearly = prices.groupBy(F.year("date").cast("long").alias("year")).agg(
        mean_price("QC01", "$/BBL").alias("oil"), mean_price("QN01", "$/MMBTU").alias("gas")).where("oil IS NOT NULL OR gas IS NOT NULL")
    produced = energy.where(F.col("iso_code").isNotNull()).groupBy("country", F.col("year").cast("long").alias("year")).agg(
        F.sum("oil_production").alias("oil_twh"), F.sum("gas_production").alias("gas_twh"))
    return produced.join(yearly, "year").select(
        "country", "year", (F.col("oil_twh") * barrels_per_twh * F.col("oil")).alias("oil_value"),
        (F.col("gas_twh") * mmbtu_per_twh * F.col("gas")).alias("gas_value"))


def energy_output_value(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """What each country's yearly oil and gas production was worth."""
    prices = petroleum_prices(spark, source_dir, run_date, ["date", "product", "units", "price_usd_per_unit"])
    return output_value(energy_metrics(spark, source_dir, run_date), prices)


ENERGY_OUTPUT_VALUE_SQL = f"""
WITH yearly AS (
  SELECT year(date) AS year, avg(price_usd_per_unit) FILTER (WHERE product = 'QC01' AND units = '$/BBL') AS oil,
         avg(price_usd_per_unit) FILTER (WHERE product = 'QN01' AND units = '$/MMBTU') AS gas
  FROM ({PETROLEUM_PRICES_SQL}) GROUP BY 1)
SELECT country, e.year, sum(oil_production) * 588000 * any_value(oil) AS oil_value, sum(gas_production) * 3412142 * any_value(gas) AS gas_value
FROM ({ENERGY_METRICS_SQL}) e JOIN yearly y ON e.year = y.year
WHERE iso_code IS NOT NULL AND (oil IS NOT NULL OR gas IS NOT NULL) GROUP BY country, e.year
"""
