"""Estimates of missing energy figures: which get one, and how good they are on hidden figures."""

import logging
import math

import pytest

from petrolens.plans.energy_estimates import energy_missing_estimates, estimate_errors, measure_cells, with_estimates


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hidden_values_are_estimated_better_than_by_zero_or_the_median(spark, data_root, folder):
    cells = measure_cells(spark.read.parquet(f"{data_root}/{folder}/energy_panel.parquet"))
    errors = {r.measure: r for r in estimate_errors(cells).collect()}
    assert len(errors) == 9 and all(r.n_hidden > 100 for r in errors.values())
    assert all(r.error < r.error_of_zero for r in errors.values())
    assert errors["primary_energy_consumption"].error < errors["primary_energy_consumption"].error_of_median


def test_every_gap_and_nothing_else_gets_an_estimate(spark, sf_small, caplog):
    rows = spark.read.parquet(f"{sf_small}/energy_panel.parquet").collect()
    measures = [name for name, kind in spark.read.parquet(f"{sf_small}/energy_panel.parquet").dtypes if kind == "double"]
    cells = {}
    for r in rows:
        if r.year is not None and r.year >= 2000 and r.country is not None:
            for m in measures:
                missing = r[m] is None or math.isnan(r[m])
                cells[r.country, r.year, m.lower()] = cells.get((r.country, r.year, m.lower()), True) and missing
    with caplog.at_level(logging.INFO, logger="petrolens.plans.energy_estimates"):
        found = {(r.country, r.year, r.measure): r.estimate for r in energy_missing_estimates(spark, sf_small).collect()}
    assert found.keys() == {cell for cell, missing in cells.items() if missing}
    assert all(0 <= x < math.inf for x in found.values())
    assert sum("hidden values" in message for message in caplog.messages) == 9


CELLS = "country string, year long, measure string, value double"


def test_odd_tables(spark):
    nothing = spark.createDataFrame([("A", 2001, "coal", None), ("A", 2002, "coal", None)], CELLS)
    assert [r.estimate for r in with_estimates(nothing).collect()] == [0.0, 0.0]
    assert with_estimates(nothing.limit(0)).count() == 0
    some = spark.createDataFrame([("A", 2001, "coal", 5.0), ("A", 2002, "coal", None), ("A", 9_000_000_000, "coal", None),
                                  ("B", 2001, "coal", -3.0), ("B", 2002, "coal", math.inf), ("B", 2003, "coal", None)], CELLS)
    found = {(r.country, r.year): r.estimate for r in with_estimates(some).collect()}
    assert {k for k, x in found.items() if x is not None} == {("A", 2002), ("A", 9_000_000_000), ("B", 2003)}
    assert all(0 <= x < 100 for x in found.values() if x is not None)


def test_gaps_in_a_steady_series_are_filled_from_its_neighbours(spark):
    rows = [(f"c{k}", y, m, (k + 1) * f * 1.05 ** (y - 2000)) for k in range(30) for y in range(2000, 2020) for f, m in ((1, "coal"), (40, "gas"))]
    gaps = [(c, y, m, None if (c, y, m) == ("c9", 2010, "gas") else v) for c, y, m, v in rows]
    found = with_estimates(spark.createDataFrame(gaps, CELLS)).where("value IS NULL").collect()
    assert [r.estimate for r in found] == [pytest.approx(400 * 1.05 ** 10, rel=0.1)]
