"""Level shifts of price series: planted ones, and all divisions tried one by one."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from petrolens.plans.price_regimes import cheapest_division, first_daily_prices, price_regime_changes, price_regimes
from petrolens.schemas import RAW_PRICE_RECORD_SCHEMA

D0 = dt.date(2024, 1, 1)


def _cost(values, bounds, penalty):
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(bounds, bounds[1:]))


@pytest.mark.parametrize("seed", range(12))
def test_no_other_division_is_cheaper(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 12))
    values = rng.normal(0, 0.1, n) + np.repeat(rng.normal(0, 0.5, n), 3)[:n]
    every = [[0, *cuts, n] for k in range(n) for cuts in combinations(range(1, n), k)]
    found = cheapest_division(values, 0.05)
    least = min(_cost(values, b, 0.05) for b in every)
    assert _cost(values, found, 0.05) == pytest.approx(least, abs=1e-8)
    assert len(found) == min(len(b) for b in every if _cost(values, b, 0.05) <= least + 1e-10)


def test_long_series_are_divided_as_cheaply_as_by_looking_at_every_start():
    rng = np.random.default_rng(5)
    values = rng.normal(0, 0.1, 200) + np.repeat(rng.normal(0, 0.3, 5), 40)
    least = [0.0]
    for t in range(1, len(values) + 1):
        least.append(min(least[s] + _cost(values, [s, t], 0.05) for s in range(t)))
    assert _cost(values, cheapest_division(values, 0.05), 0.05) == pytest.approx(least[-1], abs=1e-8)


def test_equal_costs_give_the_fewest_runs():
    # Two values a distance d apart cost d * d / 2 as one run, here exactly one more penalty.
    assert cheapest_division(np.array([0.0, 0.5]), 0.125) == [0, 2]
    assert cheapest_division(np.zeros(50), 0.05) == [0, 50]


def _daily(spark, prices, series="S", units="$/GAL"):
    rows = [(series, units, D0 + dt.timedelta(days=i), p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "series string, units string, date date, price_usd_per_unit double")


def test_planted_shifts_are_found_to_the_day_whatever_the_unit(spark):
    noise = np.random.default_rng(3).normal(0, 0.01, 300)
    prices = np.exp(noise) * np.repeat([2.0, 3.0, 2.5], 100)
    for factor in (1.0, 42.0):
        found = price_regimes(_daily(spark, (factor * prices).tolist(), units=None)).orderBy("regime_no").collect()
        assert [(r["start_date"] - D0).days for r in found] == [0, 100, 200]
        assert [r["n_days"] for r in found] == [100, 100, 100]
        assert found[0]["change"] is None and found[1]["change"] == pytest.approx(0.5, abs=0.01)
        assert found[2]["price"] == pytest.approx(2.5 * factor, rel=0.01)
        assert found[0]["units"] is None


def test_only_the_first_usable_price_of_a_day_counts(spark):
    def record(request, period, value, series="S", units="u"):
        row = dict.fromkeys(RAW_PRICE_RECORD_SCHEMA.names)
        row |= {"request_id": request, "record_pos": 0, "fetched_at": dt.datetime(2024, 2, 1), "period": period,
                "value": value, "series": series, "units": units}
        return tuple(row[c] for c in RAW_PRICE_RECORD_SCHEMA.names)

    rows = [record(3, "2024-01-01", "9"), record(2, "2024-01-01", "2"), record(1, "2024-01-01", "-1"), record(1, "2024-01-01", "inf"),
            record(1, "n/a", "5"), record(1, "2024-01-01", "7", series=None), record(4, "2024-01-01", "3", units=None)]
    found = first_daily_prices(spark.createDataFrame(rows, RAW_PRICE_RECORD_SCHEMA)).collect()
    assert sorted((r["units"] or "", r["price_usd_per_unit"]) for r in found) == [("", 3.0), ("u", 2.0)]


def test_regimes_cover_every_priced_day_once(spark, sf_small, data_root):
    for folder in (sf_small, f"{data_root}/odd"):
        found = price_regime_changes(spark, folder)
        days = first_daily_prices(spark.read.parquet(f"{folder}/price_records.parquet"))
        assert found.groupBy().sum("n_days").first()[0] == days.count()
        assert found.where("start_date > end_date OR (regime_no = 1) <> (change IS NULL)").count() == 0
