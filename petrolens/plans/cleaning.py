"""The three cleaning jobs: raw price records, workbook rows and country cells
into the ``petroleum_prices``, ``energy_metrics`` and ``geogist`` tables.

Each ``clean_*`` function is a pure DataFrame -> DataFrame plan.  The
``*_table`` functions read the raw table from a source folder and clean it.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; tests compare the Spark plans with them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolens import schemas as S
from petrolens.functions.calendar import calendar_columns
from petrolens.functions.parsing import clean_text, parse_feed_date, parse_feed_number
from petrolens.operators.dedup import distinct_rows, keep_first
from petrolens.sinks.tables import in_ranges
from petrolens.sources.tables import COUNTRY_CODES, ENERGY_PANEL, PRICE_RECORDS, read_table


def run_date_literal(run_date: dt.date | str | None) -> Column:
    """The batch date column: the given date, or today's date when omitted."""
    if run_date is None:
        return F.current_date()
    return F.lit(str(run_date)).cast("date")


# ----------------------------------------------------------------------------
# Prices
# ----------------------------------------------------------------------------

def parse_price_records(raw: DataFrame) -> DataFrame:
    """Add ``date`` and ``price_usd_per_unit`` parsed from ``period`` and
    ``value``; unparseable text gives NULL, nothing is dropped."""
    return raw.withColumns({
        "date": parse_feed_date("period"),
        "price_usd_per_unit": parse_feed_number("value"),
    })


# Records that one task sorts to find the first ones; some hundred bytes each.
RECORDS_PER_TASK = 500_000


def first_records_by_date(records: DataFrame, arrival_order: Sequence[str],
                          records_per_task: int | None = None) -> DataFrame:
    """The first record of each price key, in partitions that hold separate ranges of dates, sorted by date.

    The records are shuffled once, for the choice and for the layout, and no task
    sorts a whole file of them.  They are read twice, so they should come from a table."""
    dealt = in_ranges(records, "date", records_per_task or RECORDS_PER_TASK, S.PRICE_KEY)
    return keep_first(dealt, [*S.PRICE_KEY, "_part"], arrival_order).sortWithinPartitions("date").select(*records.columns)


def clean_prices(raw: DataFrame, run_date: dt.date | str | None = None,
                 arrival_order: Sequence[str] = tuple(S.RECORD_ARRIVAL_ORDER),
                 columns: Sequence[str] | None = None, by_date: bool = False,
                 records_per_task: int | None = None) -> DataFrame:
    """Raw price records -> the cleaned daily price table.

    Dates and prices are parsed tolerantly; rows missing either are dropped.
    Of the rest, the first record in ``arrival_order`` is kept per
    (date, product, area_name) -- NULL keys equal each other, so a revised
    value delivered later never replaces the first one.  Calendar year, month
    and ISO week and two lineage columns are added.  The key leaves out
    process and series, so different series of one area and day collapse.

    ``columns`` limits the output to those table columns (in table order).
    Only they ride along through the keep-first shuffle, which matters for a
    report that reads two columns of a wide table; the kept rows are the same.
    ``by_date`` lays the rows out by date, as files of the stored table hold them;
    ``records_per_task`` then says how many records one task takes.
    """
    wanted = list(S.PETROLEUM_PRICES_COLUMNS) if columns is None else [
        c for c in S.PETROLEUM_PRICES_COLUMNS if c in set(columns)]
    unknown = set(columns or []) - set(S.PETROLEUM_PRICES_COLUMNS)
    if unknown:
        raise ValueError(f"not columns of the price table: {sorted(unknown)}")
    parsed = parse_price_records(raw).where(
        F.col("date").isNotNull() & F.col("price_usd_per_unit").isNotNull()
    )
    payload = [c for c in S.PETROLEUM_PRICES_COLUMNS[:11] if c in wanted or c in S.PRICE_KEY]
    staged = parsed.select(*arrival_order, *payload)
    kept = first_records_by_date(staged, arrival_order, records_per_task) if by_date else keep_first(staged, S.PRICE_KEY, list(arrival_order))
    extra = {
        **calendar_columns("date"),
        "data_source": F.lit(S.PRICE_SOURCE_TAG),
        "batch_run_date": run_date_literal(run_date),
    }
    return kept.select(*payload).withColumns({k: v for k, v in extra.items() if k in wanted}).select(*wanted)


def petroleum_prices(spark: SparkSession, source_dir: str,
                     run_date: dt.date | str | None = None,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """``clean_prices`` over the ``price_records`` table of ``source_dir``
    (only ``columns`` of it, if given)."""
    return clean_prices(read_table(spark, source_dir, PRICE_RECORDS), run_date, columns=columns)


# DuckDB: the feed's number and date rules, and the cleaned price table.
DUCKDB_NUMBER_TEXT = r"(?i)[ \t\n\x0B\f\r]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)[ \t\n\x0B\f\r]*"
DUCKDB_PARSED_PRICE_RECORDS_SQL = rf"""
SELECT *,
       CASE WHEN regexp_full_match(period, '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
            THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS date,
       CASE WHEN regexp_full_match(value, '{DUCKDB_NUMBER_TEXT}')
            THEN TRY_CAST(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)
       END AS price_usd_per_unit
FROM price_records
"""

PETROLEUM_PRICES_SQL = f"""
SELECT date, duoarea, area_name, product, product_name, process, process_name, series,
       series_description, price_usd_per_unit, units,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       'EIA_API' AS data_source, current_date AS batch_run_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY date, product, area_name
                               ORDER BY fetched_at, request_id, record_pos) AS rn
  FROM ({DUCKDB_PARSED_PRICE_RECORDS_SQL}) p
  WHERE date IS NOT NULL AND price_usd_per_unit IS NOT NULL
) r
WHERE rn = 1
"""


# ----------------------------------------------------------------------------
# Energy
# ----------------------------------------------------------------------------

def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; fail if two names collide."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        seen: dict[str, str] = {}
        clashes = []
        for c in df.columns:
            if c.lower() in seen:
                clashes.append(f"{seen[c.lower()]!r}/{c!r}")
            seen.setdefault(c.lower(), c)
        raise ValueError(f"column names collide once lower-cased: {', '.join(clashes)}")
    return df.toDF(*lowered)


def check_energy_columns(df: DataFrame) -> None:
    present = {c.lower() for c in df.columns}
    missing = [c for c in S.ENERGY_REQUIRED_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"energy workbook lacks required columns: {missing}")


def clean_energy(raw: DataFrame, run_date: dt.date | str | None = None,
                 min_year: int = S.MIN_ENERGY_YEAR) -> DataFrame:
    """Workbook rows -> the energy metrics table.

    Keeps years from ``min_year`` and named countries, lower-cases the column
    names, removes rows equal in every column, then sets missing numbers to 0
    (text stays NULL).  Because the distinct step runs before the fill, two
    rows that differ only by NULL against 0 both remain.  Any extra workbook
    column passes through.
    """
    check_energy_columns(raw)
    df = lower_case_columns(raw)
    df = df.where((F.col("year") >= min_year) & F.col("country").isNotNull())
    df = distinct_rows(df)
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.IntegralType, T.FractionalType))]
    df = df.fillna(0, subset=numeric)
    return df.withColumns({
        "data_source": F.lit(S.ENERGY_SOURCE_TAG),
        "batch_run_date": run_date_literal(run_date),
    })


def energy_metrics(spark: SparkSession, source_dir: str,
                   run_date: dt.date | str | None = None) -> DataFrame:
    """``clean_energy`` over the ``energy_panel`` table of ``source_dir``."""
    return clean_energy(read_table(spark, source_dir, ENERGY_PANEL), run_date)


ENERGY_MEASURES = [
    "population", "gdp", "primary_energy_consumption", "coal_production", "gas_production",
    "oil_production", "electricity_generation", "renewables_share_energy",
    "greenhouse_gas_emissions", "revision",
]
_energy_fill = ",\n       ".join(f"coalesce({c}, 0) AS {c}" for c in ENERGY_MEASURES)
ENERGY_METRICS_SQL = f"""
SELECT country, year, iso_code,
       {_energy_fill},
       'OWID' AS data_source, current_date AS batch_run_date
FROM (
  SELECT DISTINCT country, year, iso_code, population, gdp, primary_energy_consumption,
         coal_production, gas_production, oil_production, electricity_generation,
         renewables_share_energy, "Greenhouse_Gas_Emissions" AS greenhouse_gas_emissions,
         revision
  FROM energy_panel
  WHERE year >= 2000 AND country IS NOT NULL
) d
"""


# ----------------------------------------------------------------------------
# Countries
# ----------------------------------------------------------------------------

def clean_countries(raw: DataFrame) -> DataFrame:
    """Scanned country cells -> the country reference table.

    Every text cell loses its double quotes and its outer white space; nothing
    is cast (``NA`` stays the text NA) and every row is kept, aliases included.
    The two coordinate columns are renamed.
    """
    cols = []
    for f in raw.schema.fields:
        c = clean_text(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        cols.append(c.alias(S.COUNTRY_RENAMES.get(f.name, f.name)))
    return raw.select(*cols)


def geogist(spark: SparkSession, source_dir: str) -> DataFrame:
    """``clean_countries`` over the ``country_codes`` table of ``source_dir``."""
    return clean_countries(read_table(spark, source_dir, COUNTRY_CODES))


DUCKDB_WHITE_SPACE = (
    r"[\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def _duckdb_clean(c: str, alias: str) -> str:
    ws = DUCKDB_WHITE_SPACE
    return f"regexp_replace(replace({c}, '\"', ''), '^{ws}+|{ws}+$', '', 'g') AS {alias}"


GEOGIST_SQL = "SELECT " + ", ".join(
    _duckdb_clean(c, S.COUNTRY_RENAMES.get(c, c)) for c in S.COUNTRY_RAW_COLUMNS
) + " FROM country_codes"
