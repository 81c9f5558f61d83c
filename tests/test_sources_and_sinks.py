"""Round trips of the scans and the table writers, and the refresh's failure rules."""

import datetime as dt
import io
import json
import os
import re
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.plans import cleaning
from petrolens.plans.cleaning import clean_prices, petroleum_prices
from petrolens.sinks.merge import append_prices, backfill, merge_first_wins, read_prices, upsert
from petrolens.sinks.tables import cluster_by_date, publish_table, write_version
from petrolens.sources import feed
from petrolens.sources.country_csv import scan_country_csv
from petrolens.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of

# ----------------------------------------------------------------------------
# Feed bodies
# ----------------------------------------------------------------------------


def test_body_numbers_keep_their_text():
    body = ('{"response": {"data": [{"period": "2023-01-03", "value": 3.10, "units": "$/GAL"},'
            ' {"value": "2.125", "extra": 1}, {"value": 1e3}, 7]}}')
    outcome, recs = feed.body_records(200, body)
    values = [r[S.RAW_PRICE_FIELDS.index("value")] for r in recs]
    assert outcome == "ok" and values == ["3.10", "2.125", "1e3", None]
    assert recs[0][0] == "2023-01-03" and recs[1][0] is None


@pytest.mark.parametrize("status,body,outcome", [
    (503, '{"error": "busy"}', "http_status"),
    (200, '{"response": {"data": [', "broken_json"),
    (200, '{"other": 1}', "no_data_array"),
    (200, '{"response": {"data": {"a": 1}}}', "no_data_array"),
    (200, '{"response": {"data": []}}', "empty_data"),
])
def test_unusable_bodies(status, body, outcome):
    assert feed.body_records(status, body) == (outcome, [])


def test_parse_responses_reads_repeated_rows_once(spark):
    at = dt.datetime(2023, 5, 1, 10)
    body = json.dumps({"response": {"data": [{"period": "2023-04-30", "value": 1.5}, {"value": None}]}})
    rows = [(1, at, "p=1", 200, body), (1, at, "p=1", 200, body), (2, at, "p=2", 500, "oops"),
            (3, at, "p=3", 200, "{bad")]
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, url_params string, "
                                     "http_status int, body string")
    parsed = feed.parse_responses(df)
    recs = sorted((r["request_id"], r["record_pos"], r["value"]) for r in feed.records_of(parsed).collect())
    assert recs == [(1, 0, "1.5"), (1, 1, None)]
    bad = sorted((r["request_id"], r["reason"]) for r in feed.quarantine_of(parsed).collect())
    assert bad == [(2, "http_status"), (3, "broken_json")]


def test_more_bodies_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(feed, "BYTES_PER_TASK", 100)
    body = json.dumps({"response": {"data": [{"period": "2023-04-30", "value": 1.5}]}})
    rows = [(k, dt.datetime(2023, 5, 1, 10, k % 60), 200, body) for k in range(100)]
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, http_status int, body string")
    parsed = feed.parse_responses(df)
    assert parsed.rdd.getNumPartitions() == max(spark.sparkContext.defaultParallelism, len(body))
    assert feed.records_of(parsed).count() == 100


def test_fetch_lands_each_request_once_without_the_key(spark, scratch):
    key = "made-up-key-for-this-test"

    def fake_fetch(url, timeout):
        if "fail" in url:
            raise OSError(f"cannot reach {url}")
        return 200, f'{{"url": "{url}"}}'

    reqs = spark.createDataFrame([(i, f"start=2023-01-0{i}" if i != 3 else "fail=1") for i in range(1, 6)]
                                 + [(1, "start=2023-01-01")], "request_id long, url_params string")
    out = feed.fetch_responses(reqs, "https://feed.invalid/v2/{request_id}", os.path.join(scratch, "land"),
                               api_key=key, fetch=fake_fetch, requests_per_task=2)
    rows = sorted(tuple(r) for r in out.collect())
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
    assert all(key not in (r[3] or "") and key not in r[1] for r in rows)
    assert rows[2][2] == -1 and "***" in rows[2][3]
    assert "v2/1?start=2023-01-01" in rows[0][3]


# ----------------------------------------------------------------------------
# CSV and workbook scans
# ----------------------------------------------------------------------------

def test_country_csv_quotes_after_space_are_data(spark, scratch):
    # Made-up country rows in the layout of the country list file.
    text = ('Country,Alpha-2 code,Alpha-3 code,Numeric code,Latitude (average),Longitude (average)\n'
            '"Namib, Rep. of", "NA", "NAM", "516",  "-22", "17"\n'
            '"Côte", "CI", "CIV",,  "8", "-5" \n'
            '"Plain", "PL", "PLN", "1",  "0.5", "2"')
    path = os.path.join(scratch, "countries.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    got = sorted(tuple(r) for r in scan_country_csv(spark, path).collect())
    assert got == [("Côte", ' "CI"', ' "CIV"', None, '  "8"', ' "-5" '),
                   ("Namib, Rep. of", ' "NA"', ' "NAM"', ' "516"', '  "-22"', ' "17"'),
                   ("Plain", ' "PL"', ' "PLN"', ' "1"', '  "0.5"', ' "2"')]


def _xlsx(sheet_xml: str, shared: list[str]) -> bytes:
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/data.xml"/>'
                   '</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{ns}"><sheetData>{sheet_xml}</sheetData></worksheet>')
    return buf.getvalue()


# ----------------------------------------------------------------------------
# Tables, layouts, refresh
# ----------------------------------------------------------------------------

def test_replace_changes_schema_and_keeps_old_files(spark, scratch):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id int, t string")
    b = spark.createDataFrame([(7, "p", 1.0), (8, "q", 2.0)], "id int, t string, extra double")
    publish_table(spark, "replace_probe", a, scratch)
    first_versions = os.listdir(os.path.join(scratch, "replace_probe"))
    out = publish_table(spark, "replace_probe", b, scratch)
    assert out.columns == ["id", "t", "extra"] and sorted(tuple(r) for r in out.collect()) == [
        (7, "p", 1.0), (8, "q", 2.0)]
    assert set(first_versions) <= set(os.listdir(os.path.join(scratch, "replace_probe")))


def test_date_layout_files_hold_disjoint_sorted_ranges(spark, sf_small, scratch):
    prices = petroleum_prices(spark, sf_small, "2024-01-01")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_version(prices, scratch, "prices", lambda df: cluster_by_date(df, rows_per_file=500))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            dates = pq.read_table(os.path.join(path, name), columns=["date"]).column("date").to_pylist()
            assert dates == sorted(dates)
            ranges.append((dates[0], dates[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(prev[1] < nxt[0] for prev, nxt in zip(ranges, ranges[1:]))
    assert_same_rows(rows_of(spark.read.parquet(path)), rows_of(prices))


def test_prices_are_cleaned_and_laid_out_by_date_in_one_shuffle(spark, sf_small, monkeypatch):
    monkeypatch.setattr(cleaning, "RECORDS_PER_TASK", 300)
    raw = spark.read.parquet(os.path.join(sf_small, "price_records.parquet"))
    laid_out = clean_prices(raw, "2024-01-01", by_date=True)
    plan = laid_out._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"[+:]- Exchange ", plan)) == 1
    assert_same_rows(rows_of(laid_out), rows_of(clean_prices(raw, "2024-01-01")))
    parts = laid_out.rdd.mapPartitions(lambda rows: [[r["date"] for r in rows]]).collect()
    assert len(parts) > 5 and max(map(len, parts)) <= 600
    assert all(dates == sorted(dates) for dates in parts)


def test_records_of_one_price_stay_together_when_their_date_is_spread(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "RECORDS_PER_TASK", 10)
    rows = [(k, f"P{k % 20}", None if k % 3 else "A") for k in range(200)]
    records = spark.createDataFrame(rows, "k int, product string, area_name string").selectExpr("DATE '2024-01-05' AS date", "*")
    first = {}
    for k, product, area in rows:
        first.setdefault((product, area), k)
    found = cleaning.first_records_by_date(records, ["k"])
    assert found.rdd.getNumPartitions() == 20
    assert sorted(r["k"] for r in found.collect()) == sorted(first.values())


# ----------------------------------------------------------------------------
# Incremental loads
# ----------------------------------------------------------------------------

def test_upsert_equals_full_load_and_repeats_are_no_ops(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "price_records")
    path = os.path.join(scratch, "merged")
    merged = upsert(spark, raw, path, "2023-06-01 00:00:00", "2024-01-01")
    full = rows_of(clean_prices(raw, "2024-01-01"))
    assert_same_rows(rows_of(merged), full)
    late = raw.where(F.col("fetched_at") >= F.lit("2023-06-01").cast("timestamp_ntz"))
    assert merge_first_wins(spark, path, clean_prices(late, "2024-01-01")) == 0
    assert_same_rows(rows_of(read_prices(spark, path)), full)


def test_prices_in_date_ranges_are_appended_without_another_shuffle(spark, scratch):
    rows = [(1, k, dt.datetime(2024, 2, 1), f"2024-01-0{k}", None, "A", "P", None, None, None, None, None, "1.0", "$/GAL") for k in (1, 2, 3)]
    prices = clean_prices(spark.createDataFrame(rows, S.RAW_PRICE_RECORD_SCHEMA), by_date=True, records_per_task=1)
    assert append_prices(prices, scratch, by_date=True) == 3
    assert len(read_prices(spark, scratch).inputFiles()) == 3


def test_backfill_resumes_after_a_stop(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "price_records")
    path, progress = os.path.join(scratch, "prices"), os.path.join(scratch, "progress")
    want = rows_of(clean_prices(raw, "2024-01-01"))
    backfill(spark, raw, path, progress, batch_months=6, run_date="2024-01-01", max_batches=3)
    assert spark.read.json(progress).count() == 3
    out = backfill(spark, raw, path, progress, batch_months=10, run_date="2024-01-01")
    assert_same_rows(rows_of(out), want)
    n_batches = spark.read.json(progress).count()
    assert_same_rows(rows_of(backfill(spark, raw, path, progress, batch_months=6, run_date="2024-01-01")), want)
    assert spark.read.json(progress).count() == n_batches


def test_backfill_takes_in_records_that_arrive_later(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "price_records")
    path, progress = os.path.join(scratch, "prices"), os.path.join(scratch, "progress")
    middle = "TIMESTAMP_NTZ '2022-06-15 00:00:00'"
    # First the records up to a date in the middle of a range, then all; then some within a finished range.
    for part in (raw.where(f"fetched_at < {middle} AND record_pos % 3 > 0"), raw.where("record_pos % 3 > 0"), raw):
        out = backfill(spark, part, path, progress, batch_months=12, run_date="2024-01-01")
        assert_same_rows(rows_of(out), rows_of(clean_prices(part, "2024-01-01")))


def test_backfill_reads_the_records_as_often_for_many_batches_as_for_one(spark, scratch):
    # Made-up prices of one day a month; the first price of the shared day must win.
    days = [(1, k, dt.datetime(2024, k, 9), f"2024-0{k}-05", str(k)) for k in range(1, 5)]
    days += [(2, k, dt.datetime(2024, k, 10), "2024-01-02", str(10 * k)) for k in range(1, 5)]
    rows = [(r, k, at, day, None, "A", "P", None, None, None, None, None, value, "$/GAL") for r, k, at, day, value in days]
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    raw = spark.createDataFrame(rows, S.RAW_PRICE_RECORD_SCHEMA).coalesce(1).mapInPandas(counted, S.RAW_PRICE_RECORD_SCHEMA)
    out = backfill(spark, raw, os.path.join(scratch, "prices"), os.path.join(scratch, "progress"), batch_months=1)
    assert reads.value == 2 * len(rows)
    found = {str(r.date): r.price_usd_per_unit for r in out.collect()}
    assert found == {"2024-01-02": 10.0} | {f"2024-0{k}-05": float(k) for k in range(1, 5)}


def test_a_large_date_is_spread_and_other_ranges_stay_apart(spark, scratch):
    days = [("2024-01-05", k) for k in range(400)] + [(f"2024-01-{1 + k % 28:02d}", k) for k in range(800)]
    rows = spark.createDataFrame(days, "day string, k int").selectExpr("cast(day as date) AS date", "k")
    path = write_version(rows, scratch, "days", lambda df: cluster_by_date(df, rows_per_file=100))
    files = [pq.read_table(os.path.join(path, n)).to_pylist() for n in os.listdir(path) if n.endswith(".parquet")]
    ranges = sorted((f[0]["date"], f[-1]["date"]) for f in files if f)
    assert len(ranges) >= 12 and max(map(len, files)) < 200
    large = [r for r in ranges if r[0] == r[1] and str(r[0]) == "2024-01-05"]
    assert len(large) > 2
    others = [r for r in ranges if r not in large]
    assert all(a[1] < b[0] for a, b in zip(others, others[1:]))
    assert sum(map(len, files)) == len(days)


def test_a_refused_table_changes_no_other(spark, scratch):
    from petrolens.sinks.tables import publish_tables

    name = os.path.basename(scratch).replace("-", "_")
    first = spark.range(3).toDF("n")
    publish_tables(spark, {f"{name}_a": first}, scratch)
    spark.range(1).write.saveAsTable(f"{name}_owned")
    with pytest.raises(RuntimeError, match="refusing"):
        publish_tables(spark, {f"{name}_a": spark.range(9).toDF("n"), f"{name}_owned": first}, scratch)
    assert spark.table(f"{name}_a").count() == 3
    spark.sql(f"DROP TABLE {name}_owned")


def test_tables_answer_sql_in_a_named_database(spark, scratch):
    from petrolens.sinks.tables import publish_tables

    stations = spark.createDataFrame([("north", 4), ("south", 9), ("north", 2)], "region string, pumps int")
    publish_tables(spark, {"stations": stations}, scratch, database="depots")
    found = spark.sql("SELECT region, max(pumps) FROM depots.stations GROUP BY region ORDER BY region").collect()
    assert [tuple(r) for r in found] == [("north", 4), ("south", 9)]


def test_country_layout_files_hold_disjoint_sorted_ranges(spark, sf_small, scratch):
    from petrolens.plans.cleaning import energy_metrics
    from petrolens.sinks.tables import cluster_by_country

    energy = energy_metrics(spark, sf_small, "2024-01-01")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_version(energy, scratch, "energy", lambda df: cluster_by_country(df, rows_per_file=500))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(path, name), columns=["country", "year"]).to_pylist()
            keys = [(r["country"], r["year"]) for r in t]
            assert keys == sorted(keys)
            ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert_same_rows(rows_of(spark.read.parquet(path)), rows_of(energy))


# ----------------------------------------------------------------------------
# Refresh from the feed: failures
# ----------------------------------------------------------------------------

def _responses(spark, *statuses):
    """Made-up responses, one record each."""
    body = json.dumps({"response": {"data": [{"period": "2023-04-30", "value": 1.5, "units": "$/GAL"}]}})
    rows = [(k, dt.datetime(2023, 5, 1), "", status, body) for k, status in enumerate(statuses)]
    return spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, url_params string, http_status int, body string")


def test_requests_without_an_answer_are_made_again(spark, scratch):
    def fetch(url, timeout):
        tried = os.path.join(scratch, url.rsplit("/", 1)[1])
        if not os.path.exists(tried):
            open(tried, "w").close()
            raise OSError("no route")
        return 200, "late"

    requests = spark.createDataFrame([(1, ""), (2, "")], "request_id long, url_params string")
    for tries, want in ((1, feed.NO_ANSWER), (2, 200)):
        landing = os.path.join(scratch, f"landed-{tries}")
        found = feed.fetch_responses(requests, f"https://feed.invalid/{tries}-{{request_id}}", landing, fetch=fetch, tries=tries, pause=0.0)
        assert {r.http_status for r in found.collect()} == {want}
