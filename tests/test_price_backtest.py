"""Forecasts of past months: compared prices by brute force, and no look into the future."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from petrolens.plans.cleaning import clean_prices
from petrolens.plans.forecast_backtest import _known, backtest, mean_errors


def _days(records):
    """Price of each series and day in the table that these records give."""
    prices = clean_prices(records, columns=["date", "series", "price_usd_per_unit"]).toPandas()
    prices = prices[prices["series"].notna() & (prices["price_usd_per_unit"].abs() < float("inf"))]
    return prices.groupby(["series", "date"])["price_usd_per_unit"].mean()


def test_rows_equal_tables_built_at_each_origin(spark, sf_mid):
    records = spark.read.parquet(f"{sf_mid}/price_records.parquet")
    found = backtest(records).toPandas()
    assert not found.duplicated(["origin", "series", "date"]).any()
    assert found["forecast"].abs().lt(float("inf")).all()
    now = _days(records)
    months = clean_prices(records, columns=["date"]).select(F.trunc("date", "month")).distinct().toPandas().iloc[:, 0]
    want = {}
    for origin in sorted(months)[-6:]:
        known = _days(records.where(F.col("fetched_at") < F.lit(str(origin)).cast("timestamp_ntz"))).reset_index()
        last = known[known["date"] < origin].sort_values("date").groupby("series")["price_usd_per_unit"].last()
        for (series, date), price in now.items():
            if origin <= date < origin + dt.timedelta(days=28) and series in last:
                want[origin, series, date] = (round(price, 9), round(last[series], 9))
    got = {(r.origin, r.series, r.date): (round(r.actual, 9), round(r.last_price, 9)) for r in found.itertuples()}
    assert got == want
    errors = mean_errors(spark.createDataFrame(found)).first()
    assert errors["forecast"] < errors["last_price"]


def test_later_records_change_no_forecast(spark, sf_small):
    records = spark.read.parquet(f"{sf_small}/price_records.parquet")
    before = backtest(records).toPandas()
    origin = before["origin"].max()
    changed = records.withColumn("value", F.when(F.col("fetched_at") >= F.lit(str(origin)).cast("timestamp_ntz"), "999").otherwise(F.col("value")))
    after = backtest(changed).toPandas()
    both = pd.merge(before, after, on=["origin", "series", "date"])
    assert len(both) and (both["forecast_x"] == both["forecast_y"]).all()


def test_history_takes_one_row_per_day_for_all_origins(spark):
    day, origins = dt.date(2024, 1, 5), [dt.date(2024, 3, 1), dt.date(2024, 2, 1), dt.date(2024, 1, 1)]
    rows = [("s", "b", day, dt.datetime(2024, 1, 6), 1.0), ("s", "a", day, dt.datetime(2024, 2, 1), 3.0),
            ("s", "a", dt.date(2024, 3, 1), dt.datetime(2024, 3, 1), 9.0)]
    kept = spark.createDataFrame(rows, "series string, product string, date date, fetched_at timestamp_ntz, price double")
    assert [tuple(r) for r in _known(kept, origins).collect()] == [("s", day, 2.0, 1.0, None, "a", "b", None)]


def test_no_records(spark, sf_small):
    assert backtest(spark.read.parquet(f"{sf_small}/price_records.parquet").limit(0)).count() == 0
