"""The guarded refresh and the stored standard reports."""

import pytest
from pyspark.sql import functions as F

from petrolens.plans import energy_reports, standard_reports
from petrolens.plans.guarded_refresh import known_cells, refresh_guarded
from petrolens.sources.tables import COUNTRY_CODES, ENERGY_PANEL, PRICE_RECORDS, read_table
from tests.helpers import assert_same_rows, duckdb_over, rows_of


@pytest.fixture()
def database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS guarded")
    return "guarded"


def test_unknown_cells_are_null_nan_zero_and_empty(spark):
    rows = [("a", 1.0, 1, True), ("", 0.0, 0, False), (None, float("nan"), None, None), (" ", -2.0, 3, True)]
    assert known_cells(spark.createDataFrame(rows, "t string, x double, `n.n` long, b boolean")) == {"t": 2, "x": 2, "n.n": 2, "b": 3}


def test_a_delivery_that_lost_a_column_replaces_nothing(spark, sf_small, scratch, database):
    whole = {name: read_table(spark, sf_small, name) for name in (PRICE_RECORDS, ENERGY_PANEL, COUNTRY_CODES)}

    def refresh(sources, **options):
        rows = refresh_guarded(spark, sources, "2024-01-01", table_root=scratch, database=database, **options).collect()
        return {f"{r['table_name']}.{r['column_name']}" for r in rows if r["lost"]}, {r["replaced"] for r in rows}, rows

    some = whole | {PRICE_RECORDS: whole[PRICE_RECORDS].where("record_pos % 20 <> 0")}
    assert refresh(some)[:2] == (set(), {True})
    stored = spark.table("guarded.petroleum_prices").count()

    harmed = whole | {ENERGY_PANEL: whole[ENERGY_PANEL].withColumn("gdp", F.lit(None).cast("double"))}
    assert refresh(harmed)[:2] == ({"energy_metrics.gdp"}, {False})
    assert spark.table("guarded.petroleum_prices").count() == stored
    assert known_cells(spark.table("guarded.energy_metrics"))["gdp"] > 0

    short = whole | {ENERGY_PANEL: whole[ENERGY_PANEL].drop("revision")}
    lost, replaced, rows = refresh(short)
    assert (lost, replaced) == ({"energy_metrics.revision"}, {False})
    assert [r["new_known"] for r in rows if r["column_name"] == "revision"] == [0]

    assert refresh(whole)[:2] == (set(), {True})
    assert spark.table("guarded.petroleum_prices").count() > stored
    assert refresh(harmed, min_kept=0)[:2] == (set(), {True})


def test_standard_reports_are_stored_and_counted(spark, sf_small, scratch, database):
    for _ in range(2):
        counts = standard_reports.standard_reports(spark, sf_small, table_root=scratch, database=database)
        want = duckdb_over(sf_small).sql(standard_reports.STANDARD_REPORTS_SQL).fetchall()
        assert len(want) == 9
        assert_same_rows(rows_of(counts), want)
    stored = spark.table("guarded.energy_consumption_growth")
    assert_same_rows(rows_of(stored), rows_of(energy_reports.energy_consumption_growth(spark, sf_small)))
