"""Anomaly scores, forecasts and clusters on series built here, with known answers."""

import datetime as dt
import math

from petrolens.plans.price_models import anomaly_scores, series_clusters, series_forecast

D0 = dt.date(2024, 1, 1)
COLS = ("series string, date date, product string, duoarea string, price_usd_per_unit double")


def _prices(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_spike_is_flagged_and_quiet_days_are_not(spark):
    rows = [("S1", D0 + dt.timedelta(days=i), "P", "A", 3.0 + 0.01 * (i % 3)) for i in range(40)]
    rows[30] = ("S1", D0 + dt.timedelta(days=30), "P", "A", 30.0)
    rows.append(("S2", D0, "P", "B", 1.0))
    out = {(r["series"], r["date"]): r for r in anomaly_scores(_prices(spark, rows)).collect()}
    assert out[("S1", D0 + dt.timedelta(days=30))]["is_anomaly"]
    assert sum(r["is_anomaly"] for r in out.values()) == 1
    assert out[("S2", D0)]["n_baseline"] == 0 and not out[("S2", D0)]["is_anomaly"]


def test_linear_history_is_extended_exactly(spark):
    rows = [("L", D0 + dt.timedelta(days=2 * i), "P", "A", 10.0 + 0.5 * i) for i in range(20)]
    rows += [("C", D0, "P", "A", 7.0), ("C", D0 + dt.timedelta(days=1), "P", "A", 8.0)]
    out = {(r["series"], r["horizon"]): r for r in series_forecast(_prices(spark, rows), horizon=3).collect()}
    last = D0 + dt.timedelta(days=38)
    for h in (1, 2, 3):
        r = out[("L", h)]
        assert r["forecast_date"] == last + dt.timedelta(days=h)
        assert math.isclose(r["forecast_price"], 19.5 + 0.25 * h, rel_tol=1e-9)
        assert out[("C", h)]["forecast_price"] == 8.0


def test_days_too_old_to_weigh_carry_the_last_price_forward(spark):
    old = [("O", dt.date(1960 + k, 1, 1), "P", "A", 1.0 + k) for k in range(4)]
    found = series_forecast(_prices(spark, [*old, ("O", D0, "P", "A", 5.0)]), horizon=2).collect()
    assert [(r["forecast_price"], r["slope_per_day"]) for r in found] == [(5.0, 0.0)] * 2


def test_opposite_movers_fall_in_different_clusters(spark):
    rows = []
    for s in range(6):
        sign = 1 if s < 3 else -1
        for w in range(30):
            price = 5.0 + sign * (0.4 if w % 2 else -0.4) + 0.01 * s
            rows.append((f"S{s}", D0 + dt.timedelta(days=7 * w), "P", f"A{s}", price))
    out = {r["series"]: r["cluster"] for r in series_clusters(_prices(spark, rows), k=2).collect()}
    assert len(out) == 6
    assert out["S0"] == out["S1"] == out["S2"] != out["S3"] == out["S4"] == out["S5"]


def _series_frame(spark, sf_dir):
    from petrolens.plans.cleaning import petroleum_prices
    from petrolens.plans.price_models import SERIES_COLUMNS, series_days

    days = series_days(petroleum_prices(spark, sf_dir, "2024-01-01", SERIES_COLUMNS))
    return days, days.select("series", "date", "price").toPandas().sort_values(["series", "date"])


def test_anomaly_scores_match_a_pandas_rolling_window(spark, sf_small):
    import pandas as pd

    days, frame = _series_frame(spark, sf_small)
    from petrolens.plans.price_models import anomaly_scores

    prices = days.select("series", "date", "product", "duoarea", days["price"].alias("price_usd_per_unit"))
    got = anomaly_scores(prices).select("series", "date", "n_baseline", "baseline_mean", "z_score").toPandas()
    prev = frame.groupby("series")["price"].shift(1)
    frame = frame.assign(_prev=prev)
    roll = frame.groupby("series")["_prev"].rolling(30, min_periods=1)
    frame["mean"] = roll.mean().reset_index(level=0, drop=True)
    frame["std"] = roll.std().reset_index(level=0, drop=True)
    frame["n"] = roll.count().reset_index(level=0, drop=True)
    merged = frame.merge(got, on=["series", "date"])
    assert len(merged) == len(frame) == len(got)
    assert (merged["n"].fillna(0).astype(int) == merged["n_baseline"]).all()
    both = merged["mean"].notna()
    assert ((merged.loc[both, "mean"] - merged.loc[both, "baseline_mean"]).abs() < 1e-9).all()
    z = (merged["price"] - merged["mean"]) / merged["std"]
    has_z = merged["std"].gt(0) & merged["std"].notna()
    assert ((z[has_z] - merged.loc[has_z, "z_score"]).abs() <= 1e-6 * (1 + z[has_z].abs())).all()
    assert merged.loc[~has_z, "z_score"].isna().all()
    assert pd.api.types.is_float_dtype(merged["z_score"])


def test_forecast_matches_a_weighted_numpy_line_fit(spark, sf_small):
    import numpy as np

    from petrolens.plans.price_models import series_forecast

    days, frame = _series_frame(spark, sf_small)
    prices = days.select("series", "date", "product", "duoarea", days["price"].alias("price_usd_per_unit"))
    got = series_forecast(prices, horizon=2, half_life_days=60).where("horizon = 2").toPandas().set_index("series")
    assert set(got.index) == set(frame["series"])
    checked = 0
    for series, g in frame.groupby("series"):
        x = np.array([d.toordinal() for d in g["date"]], dtype=float)
        x -= x.max()
        y = g["price"].to_numpy()
        assert got.loc[series, "n_obs"] == len(g)
        if len(g) < 3:
            assert got.loc[series, "forecast_price"] == y[-1]
        elif x[-3] > -600:  # older weights are too small for a comparison
            slope, intercept = np.polyfit(x, y, 1, w=2 ** (x / 120))  # numpy squares the weights
            want = intercept + slope * 2
            assert abs(got.loc[series, "forecast_price"] - want) <= 1e-5 * (1 + abs(want)), series
            checked += 1
    assert checked > 10


def test_every_series_has_a_cluster(spark, sf_small):
    days, frame = _series_frame(spark, sf_small)
    prices = days.select("series", "date", "product", "duoarea", days["price"].alias("price_usd_per_unit"))
    found = series_clusters(prices).toPandas()
    assert sorted(found["series"]) == sorted(frame["series"].unique())
    assert found["cluster"].notna().all()
