"""Streaming jobs: a stream that stops and resumes ends with the batch results."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from petrolens.plans.cleaning import clean_prices
from petrolens.plans.price_reports import daily_change, monthly_summary
from petrolens.schemas import RAW_PRICE_RECORD_SCHEMA
from petrolens.sinks.merge import read_prices
from petrolens.sources.tables import read_table
from petrolens.streaming.price_stream import (
    StreamPaths,
    daily_change_from_parts,
    maintain_prices,
    monthly_summary_from_parts,
    price_stream_arrivals_hourly,
    price_stream_daily_change,
    price_stream_ingest,
    price_stream_monthly_summary,
    price_stream_null_alerts,
    read_price_stream,
)
from petrolens.streaming.silent_series import logged_silences, price_stream_silent_series, watch_series
from tests.helpers import assert_same_rows, rows_of


def _split_by_fetch_time(sf_dir: str, folder: str, parts: int) -> list[str]:
    """Write the price records as ``parts`` files in fetch-time order."""
    table = pq.read_table(os.path.join(sf_dir, "price_records.parquet")).sort_by(
        [("fetched_at", "ascending"), ("request_id", "ascending"), ("record_pos", "ascending")])
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"price_records-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


def test_stream_stops_and_resumes_to_the_batch_result(spark, sf_small, scratch):
    staged = os.path.join(scratch, "all")
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(staged)
    os.makedirs(feed_dir)
    files = _split_by_fetch_time(sf_small, staged, 6)
    paths = StreamPaths(os.path.join(scratch, "stream"))

    for f in files[:2]:
        os.link(f, os.path.join(feed_dir, os.path.basename(f)))
    maintain_prices(spark, read_price_stream(spark, feed_dir, max_files_per_trigger=1), paths, "2024-01-01")
    first = read_prices(spark, paths.table).count()

    for f in files[2:]:
        os.link(f, os.path.join(feed_dir, os.path.basename(f)))
    maintain_prices(spark, read_price_stream(spark, feed_dir, max_files_per_trigger=1), paths, "2024-01-01")
    maintain_prices(spark, read_price_stream(spark, feed_dir, max_files_per_trigger=1), paths, "2024-01-01")

    raw = read_table(spark, sf_small, "price_records")
    full = clean_prices(raw, "2024-01-01")
    table = read_prices(spark, paths.table)
    assert 0 < first < table.count()
    assert_same_rows(rows_of(table), rows_of(full))
    assert_same_rows(rows_of(monthly_summary_from_parts(spark, paths)), rows_of(monthly_summary(full)))
    assert_same_rows(rows_of(daily_change_from_parts(spark, paths)), rows_of(daily_change(full)))


def test_replayed_micro_batch_changes_nothing(spark, sf_small, scratch):
    from petrolens.streaming.price_stream import _merge_batch

    paths = StreamPaths(os.path.join(scratch, "replay"))
    raw = read_table(spark, sf_small, "price_records")
    apply = _merge_batch(spark, paths, "2024-01-01")
    apply(raw, 0)
    apply(raw, 0)
    assert_same_rows(rows_of(read_prices(spark, paths.table)), rows_of(clean_prices(raw, "2024-01-01")))
    assert_same_rows(rows_of(monthly_summary_from_parts(spark, paths)),
                     rows_of(monthly_summary(clean_prices(raw, "2024-01-01"))))


def test_continuous_stream_picks_up_new_files(spark, sf_small, scratch):
    staged = os.path.join(scratch, "all")
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(staged)
    os.makedirs(feed_dir)
    files = _split_by_fetch_time(sf_small, staged, 3)
    paths = StreamPaths(os.path.join(scratch, "live"))
    os.link(files[0], os.path.join(feed_dir, os.path.basename(files[0])))
    query = maintain_prices(spark, read_price_stream(spark, feed_dir), paths, "2024-01-01",
                            until_caught_up=False, every="1 second")
    try:
        query.processAllAvailable()
        first = read_prices(spark, paths.table).count()
        for f in files[1:]:
            os.link(f, os.path.join(feed_dir, os.path.basename(f)))
        query.processAllAvailable()
    finally:
        query.stop()
    raw = read_table(spark, sf_small, "price_records")
    table = read_prices(spark, paths.table)
    assert 0 < first < table.count()
    assert_same_rows(rows_of(table), rows_of(clean_prices(raw, "2024-01-01")))


@pytest.mark.parametrize("files", ["none", "one without rows"])
@pytest.mark.parametrize("job", [price_stream_ingest, price_stream_monthly_summary, price_stream_daily_change,
                                 price_stream_arrivals_hourly, price_stream_null_alerts, price_stream_silent_series])
def test_a_feed_without_records_gives_an_empty_result(spark, sf_small, scratch, job, files):
    if files != "none":
        pq.write_table(pq.read_table(os.path.join(sf_small, "price_records.parquet")).slice(0, 0), os.path.join(scratch, "price_records.parquet"))
    found = job(spark, scratch)
    assert found.count() == 0
    assert found.schema.simpleString() == job(spark, sf_small).schema.simpleString()


def test_a_silent_series_raises_one_alert_also_across_restarts(spark, scratch):
    day = dt.timedelta(days=1)
    paths = StreamPaths(os.path.join(scratch, "silent"))
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)

    def deliver(*records):
        """Put a file with (series, day fetched) records into the feed, read it and return all alerts."""
        rows = [dict.fromkeys(RAW_PRICE_RECORD_SCHEMA.names) | {"series": s, "fetched_at": dt.datetime(2024, 1, 1) + d * day} for s, d in records]
        k = len(os.listdir(feed_dir))
        arrow = pa.schema([(f.name, {"fetched_at": pa.timestamp("us"), "request_id": pa.int64(), "record_pos": pa.int32()}.get(f.name, pa.string()))
                           for f in RAW_PRICE_RECORD_SCHEMA])
        name = os.path.join(feed_dir, f"price_records-{k:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, arrow), name)
        os.utime(name, (1_700_000_000 + k, 1_700_000_000 + k))
        watch_series(spark, read_price_stream(spark, feed_dir), paths, 10 * day)
        return sorted((r["series"], (r["last_fetched_at"] - dt.datetime(2024, 1, 1)) // day, r["n_records"]) for r in logged_silences(spark, paths).collect())

    assert deliver(("A", 0), ("A", 0), ("B", 0), ("B", 5), (None, 5)) == []
    assert deliver(("B", 10)) == []  # exactly as long as allowed
    assert deliver(("B", 10), (None, 11)) == [("A", 0, 2)]  # while it lasts, and time goes on without a series
    assert deliver(("B", 15)) == [("A", 0, 2)]  # reported once
    assert deliver(("A", 16), ("A", 30), ("B", 30)) == [("A", 0, 2), ("A", 16, 3), ("B", 15, 5)]
    assert deliver(("C", 50)) == [("A", 0, 2), ("A", 16, 3), ("A", 30, 4), ("B", 15, 5), ("B", 30, 6)]
