"""Price versions, stored summaries, column profiles and edition changes against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from petrolens.operators.profile import column_profile
from petrolens.plans.cleaning import clean_energy, parse_price_records, petroleum_prices
from petrolens.plans.energy_editions import edition_changes
from petrolens.plans.price_history import prices_as_of, version_history
from petrolens.plans.price_summaries import daily_sketches, period_quantiles, price_quantiles_any_period
from petrolens.plans.quality_reports import source_column_profile
from tests.helpers import duckdb_over

RECORD = "request_id long, record_pos int, fetched_at timestamp_ntz, period string, value string, series string"
T0 = dt.datetime(2024, 1, 1)


def _records(spark, fetches):
    """Made-up records of one series and day: (hour fetched, price text)."""
    rows = [(k, 0, T0 + dt.timedelta(hours=hour), "2024-01-01", value, "S") for k, (hour, value) in enumerate(fetches)]
    return spark.createDataFrame(rows, RECORD)


def test_a_price_that_returns_is_a_new_version(spark):
    raw = _records(spark, [(0, "2"), (1, "2.0"), (2, "3"), (3, "n/a"), (4, " 2 "), (4, "2")])
    found = version_history(raw.union(raw)).orderBy("version_no").collect()
    hours = [((r.valid_from - T0).seconds // 3600, r.valid_to and (r.valid_to - T0).seconds // 3600) for r in found]
    assert [(r.version_no, r.price_usd_per_unit) for r in found] == [(1, 2.0), (2, 3.0), (3, 2.0)]
    assert hours == [(0, 2), (2, 4), (4, None)]


def test_reads_as_of_a_time_equal_the_latest_records(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/price_records.parquet")
    versions = version_history(raw).cache()
    records = parse_price_records(raw).where("date IS NOT NULL AND price_usd_per_unit IS NOT NULL AND series IS NOT NULL")
    records = sorted(map(tuple, records.select("fetched_at", "request_id", "record_pos", "series", "date", "price_usd_per_unit").collect()))
    for at in (0, len(records) // 3, len(records) - 1):
        time = records[at][0]
        latest = {(series, date): price for fetched, _, _, series, date, price in records if fetched <= time}
        found = prices_as_of(versions, time).collect()
        assert len(found) == len(latest)
        assert {(r.series, r.date): r.price_usd_per_unit for r in found} == latest


def _within(values, price, q, error=0.01):
    return sum(v < price for v in values) <= (q + error) * len(values) and sum(v <= price for v in values) >= (q - error) * len(values)


def test_quantiles_of_any_period_come_from_the_stored_days(spark, sf_mid, scratch):
    prices = petroleum_prices(spark, sf_mid, columns=["date", "product", "price_usd_per_unit", "units"])
    rows = prices.collect()
    periods = [("2023-02-03", "2024-11-20"), (dt.date(2022, 1, 1), "2022-01-01"), ("2023-02-03", "2024-11-20")]
    for given in (None, periods):
        groups = defaultdict(list)
        for r in rows:
            if given:
                spans = {tuple(dt.date.fromisoformat(str(d)) for d in p) for p in given}
                spans = [p for p in spans if p[0] <= r.date <= p[1]]
            else:
                quarter = dt.date(r.date.year, r.date.month - (r.date.month - 1) % 3, 1)
                after = dt.date(quarter.year + quarter.month // 10, (quarter.month + 2) % 12 + 1, 1)
                spans = [(quarter, after - dt.timedelta(days=1)), (dt.date(r.date.year, 1, 1), dt.date(r.date.year, 12, 31))]
            for span in spans:
                groups[r.product, r.units, *span].append(r.price_usd_per_unit)
        found = price_quantiles_any_period(spark, sf_mid, given, scratch).collect()
        assert {tuple(r)[:4]: r.n_rows for r in found} == {k: len(v) for k, v in groups.items()}
        for r in found:
            values = groups[tuple(r)[:4]]
            assert all(_within(values, price, q) for price, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)))


def test_merged_sketches_keep_their_error(spark):
    dice = random.Random(2)
    rows = [("P", None, dt.date(2024, 1, 1) + dt.timedelta(days=k % 300), dice.lognormvariate(0, 2)) for k in range(60_000)]
    prices = spark.createDataFrame(rows, "product string, units string, date date, price_usd_per_unit double")
    found = period_quantiles(daily_sketches(prices), [("2024-01-01", "2025-01-01")]).first()
    values = [r[3] for r in rows]
    assert found.n_rows == 60_000
    assert all(_within(values, price, q, 0.005) for price, q in ((found.p10, 0.1), (found.p50, 0.5), (found.p90, 0.9)))
    with pytest.raises(ValueError):
        period_quantiles(daily_sketches(prices), [])


def test_profile_equals_exact_counts(spark, sf_mid):
    con = duckdb_over(sf_mid)
    found = {(r.source_table, r.column_name): r for r in source_column_profile(spark, sf_mid).collect()}
    seen = set()
    for table in ("price_records", "energy_panel", "country_codes"):
        for name, kind, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            number = kind in ("DOUBLE", "BIGINT", "INTEGER")
            present = f"nullif({name}, 'NaN'::DOUBLE)" if kind == "DOUBLE" else name
            low, high = (f"{f}({present})" if number else "NULL" for f in ("min", "max"))
            n, some, distinct, low, high = con.execute(f"SELECT count(*), count({present}), count(DISTINCT {present}), {low}, {high} FROM {table}").fetchone()
            r = found[table, name]
            assert (r.n_rows, r.n_missing, r.min_number, r.max_number) == (n, n - some, low, high), name
            assert abs(r.n_distinct - distinct) <= 0.05 * distinct, name
            seen.add((table, name))
    assert seen == set(found)


def test_profile_of_columns_of_any_type(spark):
    df = spark.sql("""
        SELECT * FROM VALUES (1, '', ARRAY(1, 2), 'NaN'::DOUBLE, TRUE, NULL), (2, 'a', ARRAY(1, 2), 0.0::DOUBLE, TRUE, NULL),
                             (2, NULL, NULL, -0.0::DOUBLE, FALSE, NULL) AS t(`a.b`, text, list, x, flag, nothing)""")
    found = {r.column_name: tuple(r)[1:] for r in column_profile(df).collect()}
    assert found == {"a.b": (3, 0, 2, 1.0, 2.0), "text": (3, 1, 2, None, None), "list": (3, 1, 1, None, None),
                     "x": (3, 1, 1, 0.0, 0.0), "flag": (3, 0, 2, None, None), "nothing": (3, 3, 0, None, None)}
    assert {tuple(r)[1:4] for r in column_profile(df.limit(0)).collect()} == {(0, 0, 0)}


def _sums(df, measures):
    sums = {}
    for r in df.collect():
        own = sums.setdefault((r.country, r.year), dict.fromkeys(measures, 0.0))
        for m in measures:
            own[m] += r[m]
    return sums


def test_edition_changes_equal_a_comparison_key_by_key(spark, sf_small):
    panel = spark.read.parquet(f"{sf_small}/energy_panel.parquet")
    old = clean_energy(panel.where("year <> 2010"))
    changed = F.when(F.col("country").startswith("C"), F.col("gdp") * 1.5).otherwise(F.col("gdp"))
    new = clean_energy(panel.where("year <> 2011").withColumn("gdp", changed))
    measures = [f for f, kind in old.dtypes if kind == "double"]
    assert len(measures) == 9
    before, after = _sums(old, measures), _sums(new, measures)
    want = {}
    for key in before.keys() | after.keys():
        for m in measures:
            a, b = before.get(key, {}).get(m), after.get(key, {}).get(m)
            if a is None or b is None or not math.isclose(a, b, rel_tol=1e-9):
                want[*key, m] = ("added" if a is None else "removed" if b is None else "changed", a, b)
    found = {(r.country, r.year, r.measure): tuple(r)[3:] for r in edition_changes(old, new).collect()}
    assert found.keys() == want.keys()
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in want.items()}
    assert {v[0] for v in want.values()} == {"added", "removed", "changed"}
    assert all(x == pytest.approx(y) for k in want for x, y in zip(found[k][1:], want[k][1:]))
    assert edition_changes(old, clean_energy(panel.where("year <> 2010").union(panel.where("year <> 2010")).repartition(3))).count() == 0


def test_a_measure_that_only_one_edition_has_is_reported(spark):
    old = spark.createDataFrame([("A", 2001, 1.0)], "country string, year long, coal double")
    new = spark.createDataFrame([("A", 2001, 1.0, 2.0)], "country string, year long, coal double, wind double")
    assert list(map(tuple, edition_changes(old, new).collect())) == [("A", 2001, "wind", "changed", None, 2.0)]
