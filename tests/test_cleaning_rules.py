"""Edge cases of the cleaning rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.functions.parsing import clean_text, parse_feed_date, parse_feed_number
from petrolens.operators.dedup import keep_first
from petrolens.plans.cleaning import clean_countries, clean_energy, clean_prices

RAW_COLS = ["request_id", "record_pos", "fetched_at", *S.RAW_PRICE_FIELDS]


def raw_records(spark, rows):
    """rows: dicts of raw fields; missing ones are NULL; arrival order is list order."""
    out = []
    for i, r in enumerate(rows):
        rec = {"request_id": r.get("request_id", 1), "record_pos": r.get("record_pos", i),
               "fetched_at": r.get("fetched_at", dt.datetime(2023, 1, 10, 8, 0, 0))}
        for c in S.RAW_PRICE_FIELDS:
            rec[c] = r.get(c)
        out.append(tuple(rec[c] for c in RAW_COLS))
    return spark.createDataFrame(out, S.RAW_PRICE_RECORD_SCHEMA)


def test_dates_whole_text_year_month_day(spark):
    texts = ["2023-01-05", "2023-02-30", "2023-01", "2023-01-05 junk", "", "2023-7-4", "01/05/2024",
             "2022-13-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_feed_date("p")).collect()]
    assert got == [dt.date(2023, 1, 5), None, None, None, None, dt.date(2023, 7, 4), None, None, None]


def test_numbers_strict_decimal(spark):
    texts = ["1e3", "-2.5", "NaN", "1,5", "1d", "", " 3.5 ", "inf", "-Infinity", "0x1p3", "W", "--", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_feed_number("v")).collect()]
    assert got == [1000.0, -2.5, None, None, None, None, 3.5, float("inf"), float("-inf"),
                   None, None, None, None]


def test_clean_text_quotes_and_outer_space(spark):
    cells = [' "NA"', '" a "', 'a"b', "\tx", None, "x ", " in ner ", "\x1cy\x1f"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(clean_text("c")).collect()]
    assert got == ["NA", "a", "ab", "x", None, "x", "in ner", "y"]


def test_keep_first_takes_first_valid_in_arrival_order(spark):
    base = {"period": "2023-01-05", "product": "P1", "area_name": "A", "process": "R0"}
    rows = [dict(base, value="--"), dict(base, value="2"), dict(base, value="3")]
    out = clean_prices(raw_records(spark, rows), "2024-01-01").collect()
    assert len(out) == 1 and out[0]["price_usd_per_unit"] == 2.0


def test_keep_first_ignores_process_and_matches_null_area(spark):
    rows = [
        {"period": "2023-01-05", "product": "P1", "area_name": "A", "process": "R0", "value": "1"},
        {"period": "2023-01-05", "product": "P1", "area_name": "A", "process": "R9", "value": "9"},
        {"period": "2023-01-06", "product": "P1", "area_name": None, "value": "4"},
        {"period": "2023-01-06", "product": "P1", "area_name": None, "value": "5"},
    ]
    out = sorted((r["date"], r["price_usd_per_unit"]) for r in
                 clean_prices(raw_records(spark, rows), "2024-01-01").collect())
    assert out == [(dt.date(2023, 1, 5), 1.0), (dt.date(2023, 1, 6), 4.0)]


def test_keep_first_follows_fetch_time_not_position(spark):
    early, late = dt.datetime(2023, 1, 6), dt.datetime(2023, 3, 1)
    rows = [
        {"period": "2023-01-05", "product": "P1", "area_name": "A", "value": "7", "fetched_at": late,
         "request_id": 2},
        {"period": "2023-01-05", "product": "P1", "area_name": "A", "value": "6", "fetched_at": early,
         "request_id": 1},
    ]
    out = clean_prices(raw_records(spark, rows), "2024-01-01").collect()
    assert [r["price_usd_per_unit"] for r in out] == [6.0]


def test_keep_first_is_unchanged_by_partitioning(spark):
    rows = [(k % 7, k % 3, k) for k in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, o int")
    one = sorted(keep_first(df.coalesce(1), ["a"], ["o"]).collect())
    many = sorted(keep_first(df.repartition(13), ["a"], ["o"]).collect())
    assert one == many == sorted((a, b, o) for a, b, o in rows if o < 7)


def test_price_table_columns_and_calendar(spark):
    rows = [{"period": "2023-01-01", "product": "P", "area_name": "A", "value": "1"},
            {"period": "2024-12-30", "product": "P", "area_name": "A", "value": "2"}]
    df = clean_prices(raw_records(spark, rows), "2025-02-03")
    assert df.columns == S.PETROLEUM_PRICES_COLUMNS
    assert df.schema == S.PETROLEUM_PRICES_SCHEMA or [f.dataType for f in df.schema] == [
        f.dataType for f in S.PETROLEUM_PRICES_SCHEMA]
    got = sorted((r["year"], r["month"], r["week_of_year"], r["data_source"], r["batch_run_date"])
                 for r in df.collect())
    assert got == [(2023, 1, 52, "EIA_API", dt.date(2025, 2, 3)), (2024, 12, 1, "EIA_API", dt.date(2025, 2, 3))]


ENERGY_SCHEMA = ("country string, year bigint, iso_code string, primary_energy_consumption double, "
                 "coal_production double, gas_production double, oil_production double, "
                 "Extra_Count bigint")


def test_energy_distinct_before_fill(spark):
    rows = [("C", 2001, "CCC", None, 1.0, 1.0, 1.0, 5), ("C", 2001, "CCC", 0.0, 1.0, 1.0, 1.0, 5),
            ("C", 2001, "CCC", 0.0, 1.0, 1.0, 1.0, 5), ("C", 1999, "CCC", 1.0, 1.0, 1.0, 1.0, 5),
            ("C", None, "CCC", 1.0, 1.0, 1.0, 1.0, 5), (None, 2005, None, 1.0, 1.0, 1.0, 1.0, None),
            ("D", 2000, None, None, None, None, None, None)]
    out = clean_energy(spark.createDataFrame(rows, ENERGY_SCHEMA), "2024-01-01")
    assert out.columns[-3:] == ["extra_count", "data_source", "batch_run_date"]
    got = sorted(tuple(r)[:8] for r in out.collect())
    assert got == [("C", 2001, "CCC", 0.0, 1.0, 1.0, 1.0, 5), ("C", 2001, "CCC", 0.0, 1.0, 1.0, 1.0, 5),
                   ("D", 2000, None, 0.0, 0.0, 0.0, 0.0, 0)]


def test_energy_rejects_colliding_or_missing_columns(spark):
    df = spark.createDataFrame([], ENERGY_SCHEMA + ", extra_count bigint")
    with pytest.raises(ValueError, match="collide"):
        clean_energy(df)
    with pytest.raises(ValueError, match="required"):
        clean_energy(spark.createDataFrame([], "country string, year bigint"))


def test_countries_keep_rows_and_text(spark):
    rows = [("A, Rep", ' "NA"', ' "NAM"', ' "4"', '  "1.25"', ' "-2" '),
            ("A, Rep", ' "NA"', ' "NAM"', ' "4"', '  "1.25"', ' "-2" '),
            ("B", ' "BB"\t', None, None, '  "0"', ' "0" ')]
    out = clean_countries(spark.createDataFrame(rows, S.COUNTRY_RAW_SCHEMA))
    assert out.columns == ["country", "alpha_2_code", "alpha_3_code", "numeric_code", "latitude", "longitude"]
    assert sorted(tuple(r) for r in out.collect()) == [
        ("A, Rep", "NA", "NAM", "4", "1.25", "-2"), ("A, Rep", "NA", "NAM", "4", "1.25", "-2"),
        ("B", "BB", None, None, "0", "0")]


def test_cleaning_plans_stay_in_the_jvm(spark, sf_small):
    from petrolens.plans.cleaning import energy_metrics, geogist, petroleum_prices

    for df in (petroleum_prices(spark, sf_small), energy_metrics(spark, sf_small), geogist(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    from petrolens.plans.energy_reports import energy_country_history

    plan = energy_country_history(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Colombia)" in plan.replace("\n", " ") or \
        "EqualTo(country,Colombia)" in plan
    from petrolens.plans.price_reports import price_area_names
    scan = price_area_names(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "series_description" not in scan


def test_keep_first_aggregates_before_the_shuffle(spark, sf_small):
    from petrolens.plans.cleaning import petroleum_prices

    plan = petroleum_prices(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_rejected_rows_count_every_copy(spark):
    from petrolens.plans.quality_reports import rejected_rows

    base = {"period": "2023-01-05", "product": "P1", "area_name": "A", "value": "2"}
    copies = [dict(base, request_id=1, record_pos=0) for _ in range(5)]
    later = [dict(base, request_id=2, record_pos=0, value="3", fetched_at=dt.datetime(2023, 2, 1))]
    bad = [dict(base, request_id=3, record_pos=i % 2, period="n/a") for i in range(4)]
    worse = [dict(base, request_id=4, record_pos=0, period="2023-01-06", value="--")]
    other_key = [dict(base, request_id=5, record_pos=0, period="2023-01-07")] * 2
    out = rejected_rows(raw_records(spark, copies + later + bad + worse + other_key))
    got = sorted((r["request_id"], r["reason"]) for r in out.collect())
    assert got == [(1, "duplicate_key")] * 4 + [(2, "duplicate_key")] + [(3, "bad_date")] * 4 + [
        (4, "bad_value"), (5, "duplicate_key")]


def test_top_k_per_group_matches_sorting(spark):
    import random

    from pyspark.sql import functions as F

    from petrolens.operators.series import top_k_per_group

    rng = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 7}", f"c{i}", float(rng.randrange(50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, c string, v double")
    out = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("c")], 5, buckets=16)
    got = sorted((r["g"], r["position"], r["c"]) for r in out.collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_column_subset_keeps_the_same_rows(spark, sf_small):
    from petrolens.plans.cleaning import petroleum_prices

    cols = ["product_name", "date", "price_usd_per_unit", "week_of_year"]
    full = petroleum_prices(spark, sf_small, "2024-01-01").select(*cols)
    part = petroleum_prices(spark, sf_small, "2024-01-01", cols)
    assert part.columns == ["date", "product_name", "price_usd_per_unit", "week_of_year"]
    assert sorted(map(repr, full.select(*part.columns).collect())) == sorted(map(repr, part.collect()))
    with pytest.raises(ValueError, match="not columns"):
        petroleum_prices(spark, sf_small, columns=["nope"])


def test_ratio_helpers_and_month_start(spark):
    from petrolens.functions.arithmetic import relative_change, safe_ratio
    from petrolens.functions.calendar import month_start

    rows = [(6.0, 3.0, dt.date(2024, 2, 29)), (1.0, 0.0, dt.date(2023, 12, 31)), (None, 2.0, None),
            (2.0, None, dt.date(2024, 1, 1)), (-1.0, -2.0, dt.date(2024, 3, 15))]
    df = spark.createDataFrame(rows, "a double, b double, d date")
    out = df.select(safe_ratio("a", "b").alias("r"), relative_change("a", "b").alias("c"),
                    month_start("d").alias("m")).collect()
    assert [(r["r"], r["c"], r["m"]) for r in out] == [
        (2.0, 1.0, dt.date(2024, 2, 1)), (None, None, dt.date(2023, 12, 1)), (None, None, None),
        (None, None, dt.date(2024, 1, 1)), (0.5, -0.5, dt.date(2024, 3, 1))]


def test_keep_first_with_one_key_holding_a_third_of_rows(spark):
    rows = [("hot" if i % 3 == 0 else f"k{i}", (i * 7919) % 3001, f"p{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o int, p string").repartition(9)
    got = {r["k"]: (r["o"], r["p"]) for r in keep_first(df, ["k"], ["o"]).collect()}
    hot = min((o, p) for k, o, p in rows if k == "hot")
    assert got["hot"] == hot and len(got) == len({r[0] for r in rows})


def test_top_producers_limit_and_ties(spark):
    from petrolens.plans.energy_reports import top_producers

    rows = [(f"C{i:02d}", 2023, f"C{i:02d}X", 1.0, float(i % 6), 0.0, 0.0) for i in range(12)]
    rows.append(("Region", 2023, None, 1.0, 99.0, 0.0, 0.0))
    schema = ("country string, year bigint, iso_code string, primary_energy_consumption double, "
              "coal_production double, gas_production double, oil_production double")
    energy = spark.createDataFrame(rows, schema)
    everyone = [tuple(r) for r in top_producers(energy).collect()]
    assert len(everyone) == 12 and everyone[0] == ("C05", 5.0) and everyone[1] == ("C11", 5.0)
    assert [tuple(r) for r in top_producers(energy, limit=10).collect()] == everyone[:10]


def test_missing_consumption_counts_as_zero_in_growth_and_stats(spark):
    from petrolens.plans.energy_reports import consumption_growth, consumption_stats

    rows = [("C", 2000 + i, "CCC", v, 0.0, 0.0, 0.0, None) for i, v in enumerate([100.0, 150.0, None, 80.0])]
    energy = clean_energy(spark.createDataFrame(rows, ENERGY_SCHEMA), "2024-01-01")
    growth = [(r["year"], r["consumption_growth"], r["avg_consumption_growth"])
              for r in consumption_growth(energy).collect()]
    assert growth == [(2000, None, -0.25), (2001, 0.5, -0.25), (2002, -1.0, -0.25), (2003, None, -0.25)]
    stats = consumption_stats(energy).first()
    assert (stats["avg_consumption"], stats["min_consumption"], stats["max_consumption"]) == (82.5, 0.0, 150.0)
