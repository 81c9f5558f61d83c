"""Audits of the raw sources and of what the cleaning removes.

These reports explain the cleaned tables: which raw records were rejected and
why, which texts failed to parse, where the feed disagreed with itself and
how late records arrive.  All of them read the raw tables directly and use the
same parsing and keep-first rules as the cleaning jobs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.functions.parsing import parse_feed_date, parse_feed_number
from petrolens.operators.dedup import keep_first
from petrolens.operators.profile import column_profile
from petrolens.operators.quality import null_audit
from petrolens.plans.cleaning import (
    DUCKDB_PARSED_PRICE_RECORDS_SQL,
    lower_case_columns,
    parse_price_records,
)
from petrolens.session import work_root
from petrolens.sinks.tables import publish_table
from petrolens.sources.tables import (
    COUNTRY_CODES,
    ENERGY_PANEL,
    PRICE_RECORDS,
    read_table,
)

ORDER = S.RECORD_ARRIVAL_ORDER


def _valid() -> F.Column:
    return F.col("date").isNotNull() & F.col("price_usd_per_unit").isNotNull()


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, PRICE_RECORDS)


def _with_parsed(sql: str) -> str:
    return f"WITH parsed AS ({DUCKDB_PARSED_PRICE_RECORDS_SQL})\n{sql}"


# ----------------------------------------------------------------------------
# Row counts and missing fields
# ----------------------------------------------------------------------------

def price_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether any raw record lacks a value or units; nothing is removed."""
    return null_audit(_records(spark, source_dir), ["value", "units"])


PRICE_NULL_AUDIT_SQL = """
SELECT count(*) AS rows_read, count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE units IS NULL) AS null_units,
       count(*) FILTER (WHERE value IS NULL OR units IS NULL) > 0 AS flagged
FROM price_records
"""


def row_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source: its name and its number of rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("source"), "rows_read")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read from each raw source of the refresh, repeats included."""
    return row_counts({n: read_table(spark, source_dir, n)
                       for n in (PRICE_RECORDS, ENERGY_PANEL, COUNTRY_CODES)})


SOURCE_ROW_COUNTS_SQL = """
SELECT 'price_records' AS source, count(*) AS rows_read FROM price_records
UNION ALL SELECT 'energy_panel', count(*) FROM energy_panel
UNION ALL SELECT 'country_codes', count(*) FROM country_codes
"""


def source_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """``column_profile`` of every source, with the source's name."""
    return reduce(DataFrame.unionByName, (
        column_profile(df).select(F.lit(name).alias("source_table"), "*") for name, df in sources.items()))


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values, distinct values and range of every column of the refresh's raw sources."""
    return source_profile({n: read_table(spark, source_dir, n) for n in (PRICE_RECORDS, ENERGY_PANEL, COUNTRY_CODES)})


# ----------------------------------------------------------------------------
# Parsing and rejection
# ----------------------------------------------------------------------------

def parsed_records(raw: DataFrame) -> DataFrame:
    """Every raw record with its parsed date and price; nothing dropped."""
    return parse_price_records(raw).select(
        "request_id", "record_pos", "fetched_at", "period", "value", "date", "price_usd_per_unit"
    )


def price_parsed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw record with its parsed date and price; nothing dropped -- over the raw tables of
    ``source_dir``."""
    return parsed_records(_records(spark, source_dir))


PRICE_PARSED_RECORDS_SQL = _with_parsed("""
SELECT request_id, record_pos, fetched_at, period, value, date, price_usd_per_unit FROM parsed
""")


def rejected_rows(raw: DataFrame, arrival_order: list[str] = ORDER) -> DataFrame:
    """Every raw record the cleaned table does not keep, with the reason:
    ``bad_date``, else ``bad_value``, else ``duplicate_key`` (not the first
    valid record of its key, or a repeated copy of the kept one).

    Equal records are counted, which combines before the shuffle, so a record
    copied into a large share of the rows never lands whole in one task.  The
    kept record of each key is found among the distinct ones; one copy of it is
    taken off its count, and the rest are returned that many times.
    """
    shown = ["request_id", "record_pos", "fetched_at", "period", "product", "area_name", "value"]
    reason = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("price_usd_per_unit").isNull(), F.lit("bad_value"))
        .otherwise(F.lit("duplicate_key"))
    )
    counted = parse_price_records(raw.select(*shown)).groupBy(*shown, "date", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    work_root(raw.sparkSession)
    counted = counted.checkpoint()
    kept = keep_first(counted.where("reason = 'duplicate_key'").select(*shown, "date"), S.PRICE_KEY, arrival_order)
    kept = kept.select(*(F.col(c).alias(f"_{c}") for c in shown))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in shown)) & (F.col("reason") == "duplicate_key")
    left = F.col("n") - F.when(F.col("_value").isNotNull(), 1).otherwise(0)
    return (
        counted.join(kept, same, "left").withColumn("n", left).where("n > 0")
        .select(*shown, "reason", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("col")
    )


QUARANTINE_TABLE = "price_records_rejected"


def price_rejected_rows(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Rejected raw records, written to the quarantine table and read back."""
    return publish_table(spark, QUARANTINE_TABLE, rejected_rows(_records(spark, source_dir)), table_root)


PRICE_REJECTED_ROWS_SQL = _with_parsed("""
, v AS (
  SELECT request_id, record_pos,
         row_number() OVER (PARTITION BY date, product, area_name ORDER BY fetched_at, request_id, record_pos) AS rn
  FROM parsed WHERE date IS NOT NULL AND price_usd_per_unit IS NOT NULL),
kept AS (SELECT DISTINCT request_id, record_pos FROM v WHERE rn = 1),
f AS (
  SELECT p.*, k.request_id IS NOT NULL AS is_kept,
         row_number() OVER (PARTITION BY p.request_id, p.record_pos) AS cp
  FROM parsed p LEFT JOIN kept k ON p.request_id = k.request_id AND p.record_pos = k.record_pos)
SELECT request_id, record_pos, fetched_at, period, product, area_name, value,
       CASE WHEN date IS NULL THEN 'bad_date' WHEN price_usd_per_unit IS NULL THEN 'bad_value'
            ELSE 'duplicate_key' END AS reason
FROM f
WHERE NOT (is_kept AND cp = 1 AND date IS NOT NULL AND price_usd_per_unit IS NOT NULL)
""")


def unparsed_values(raw: DataFrame) -> DataFrame:
    """Distinct period and value texts that fail to parse, with their counts."""
    periods = (
        raw.where(F.col("period").isNotNull() & parse_feed_date("period").isNull())
        .groupBy(F.col("period").alias("raw_text")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("period").alias("field"), "raw_text", "n_rows")
    )
    values = (
        raw.where(F.col("value").isNotNull() & parse_feed_number("value").isNull())
        .groupBy(F.col("value").alias("raw_text")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("value").alias("field"), "raw_text", "n_rows")
    )
    return periods.unionByName(values)


def price_unparsed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct period and value texts that fail to parse, with their counts -- over the raw tables
    of ``source_dir``."""
    return unparsed_values(_records(spark, source_dir))


PRICE_UNPARSED_VALUES_SQL = _with_parsed("""
SELECT 'period' AS field, period AS raw_text, count(*) AS n_rows FROM parsed
WHERE period IS NOT NULL AND date IS NULL GROUP BY period
UNION ALL
SELECT 'value', value, count(*) FROM parsed
WHERE value IS NOT NULL AND price_usd_per_unit IS NULL GROUP BY value
""")


# ----------------------------------------------------------------------------
# Disagreement and revision inside the feed
# ----------------------------------------------------------------------------

def key_conflicts(raw: DataFrame, arrival_order: list[str] = ORDER) -> DataFrame:
    """Keys of the cleaned table whose valid records disagree on the price.

    Aggregated in two steps -- per (key, price), then per key -- so each step
    is a plain grouped aggregate with map-side combining.
    """
    valid = parse_price_records(raw).where(_valid())
    per_price = valid.groupBy(*S.PRICE_KEY, "price_usd_per_unit").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*arrival_order)).alias("_first"),
    )
    return (
        per_price.groupBy(*S.PRICE_KEY)
        .agg(
            F.sum("_n").alias("n_records"),
            F.count(F.lit(1)).alias("n_prices"),
            F.min("price_usd_per_unit").alias("min_price"),
            F.max("price_usd_per_unit").alias("max_price"),
            F.min(F.struct("_first", "price_usd_per_unit")).alias("_kept"),
        )
        .where(F.col("n_prices") >= 2)
        .select(*S.PRICE_KEY, "n_records", "n_prices", "min_price", "max_price",
                F.col("_kept.price_usd_per_unit").alias("kept_price"))
    )


def price_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the cleaned table whose valid records disagree on the price -- over the raw tables
    of ``source_dir``."""
    return key_conflicts(_records(spark, source_dir))


PRICE_KEY_CONFLICTS_SQL = _with_parsed("""
SELECT date, product, area_name, count(*) AS n_records, count(DISTINCT price_usd_per_unit) AS n_prices,
       min(price_usd_per_unit) AS min_price, max(price_usd_per_unit) AS max_price,
       arg_min(price_usd_per_unit, (fetched_at, request_id, record_pos)) AS kept_price
FROM parsed WHERE date IS NOT NULL AND price_usd_per_unit IS NOT NULL
GROUP BY date, product, area_name HAVING count(DISTINCT price_usd_per_unit) >= 2
""")


def value_revisions(raw: DataFrame, arrival_order: list[str] = ORDER) -> DataFrame:
    """Per series and day with two or more distinct prices: the first and last
    price in arrival order, their fetch times and the number of prices."""
    valid = parse_price_records(raw).where(_valid() & F.col("series").isNotNull())
    order = F.struct(*arrival_order)
    per_price = valid.groupBy("series", "date", "price_usd_per_unit").agg(
        F.min(order).alias("_f"), F.max(order).alias("_l")
    )
    out = per_price.groupBy("series", "date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct("_f", "price_usd_per_unit")).alias("_first"),
        F.max(F.struct("_l", "price_usd_per_unit")).alias("_last"),
    )
    return out.where(F.col("n_versions") >= 2).select(
        "series", "date",
        F.col("_first.price_usd_per_unit").alias("first_price"),
        F.col("_last.price_usd_per_unit").alias("last_price"),
        "n_versions",
        F.col(f"_first._f.{arrival_order[0]}").alias("first_fetched_at"),
        F.col(f"_last._l.{arrival_order[0]}").alias("last_fetched_at"),
    )


def price_value_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series and day with two or more distinct prices: the first and last price in arrival
    order, their fetch times and the number of prices -- over the raw tables of ``source_dir``."""
    return value_revisions(_records(spark, source_dir))


PRICE_VALUE_REVISIONS_SQL = _with_parsed("""
SELECT series, date,
       arg_min(price_usd_per_unit, (fetched_at, request_id, record_pos)) AS first_price,
       arg_max(price_usd_per_unit, (fetched_at, request_id, record_pos)) AS last_price,
       count(DISTINCT price_usd_per_unit) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM parsed WHERE date IS NOT NULL AND price_usd_per_unit IS NOT NULL AND series IS NOT NULL
GROUP BY series, date HAVING count(DISTINCT price_usd_per_unit) >= 2
""")


def late_arrivals(raw: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per fetch day: records describing a day more than ``lag_days`` old."""
    dated = raw.select(
        F.to_date("fetched_at").alias("fetch_date"), parse_feed_date("period").alias("date")
    ).where(F.col("date").isNotNull())
    lag = F.datediff("fetch_date", "date")
    late = lag > F.lit(lag_days)
    return (
        dated.groupBy("fetch_date")
        .agg(
            F.count_if(late).alias("n_late"),
            F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .where(F.col("n_late") > 0)
    )


def price_late_arrivals(spark: SparkSession, source_dir: str, lag_days: int = 7) -> DataFrame:
    """Per fetch day: records describing a day more than ``lag_days`` old -- over the raw tables of
    ``source_dir``."""
    return late_arrivals(_records(spark, source_dir), lag_days)


PRICE_LATE_ARRIVALS_SQL = _with_parsed("""
, d AS (SELECT CAST(fetched_at AS DATE) AS fetch_date, CAST(fetched_at AS DATE) - date AS lag
        FROM parsed WHERE date IS NOT NULL)
SELECT fetch_date, count(*) FILTER (WHERE lag > 7) AS n_late,
       CAST(max(lag) FILTER (WHERE lag > 7) AS INTEGER) AS max_lag_days, count(*) AS n_records
FROM d GROUP BY fetch_date HAVING count(*) FILTER (WHERE lag > 7) > 0
""")


def top_areas(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` areas sending the most raw records, with their counts.

    Counts are exact: a grouped count combines on each partition before the
    shuffle, so it is one pass whose shuffle carries one row per area and
    partition -- the same cost as a sketch, without its error.
    """
    return (
        raw.groupBy("duoarea").agg(F.count(F.lit(1)).alias("n_records"))
        .orderBy(F.desc("n_records"), F.asc_nulls_first("duoarea"))
        .limit(k)
    )


def price_top_areas_approx(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` areas sending the most raw records, with their counts -- over the raw tables of
    ``source_dir``."""
    return top_areas(_records(spark, source_dir), k)


# ----------------------------------------------------------------------------
# Energy cleaning
# ----------------------------------------------------------------------------

def energy_rejections(raw: DataFrame, min_year: int = S.MIN_ENERGY_YEAR) -> DataFrame:
    """Raw workbook rows removed by the energy cleaning, counted by reason."""
    df = lower_case_columns(raw)
    reason = (
        F.when(F.col("year").isNull() | (F.col("year") < min_year), F.lit("before_2000"))
        .when(F.col("country").isNull(), F.lit("null_country"))
    )
    tagged = df.withColumn("_reason", reason)
    dropped = tagged.where(F.col("_reason").isNotNull()).groupBy(F.col("_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    dupes = (
        tagged.where(F.col("_reason").isNull()).drop("_reason")
        .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.sum(F.col("_c") - 1).alias("n_rows"))
        .select(F.lit("duplicate").alias("reason"), "n_rows")
    )
    return dropped.unionByName(dupes).where(F.col("n_rows") > 0)


def energy_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw workbook rows removed by the energy cleaning, counted by reason -- over the raw tables
    of ``source_dir``."""
    return energy_rejections(read_table(spark, source_dir, ENERGY_PANEL))


ENERGY_REJECTED_ROWS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN year IS NULL OR year < 2000 THEN 'before_2000'
                 WHEN country IS NULL THEN 'null_country' END AS reason
  FROM energy_panel),
k AS (SELECT * EXCLUDE (reason) FROM t WHERE reason IS NULL),
r AS (
  SELECT reason, count(*) AS n_rows FROM t WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL
  SELECT 'duplicate', (SELECT count(*) FROM k) - (SELECT count(*) FROM (SELECT DISTINCT * FROM k) d))
SELECT reason, CAST(n_rows AS BIGINT) AS n_rows FROM r WHERE n_rows > 0
"""
