"""Fetching the days that the stored price table lacks.

A failed or skipped run leaves days without any row.  They are found from the
table itself, asked from the feed one day a request, and merged in; stored rows
are never changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.plans.cleaning import clean_prices
from petrolens.session import new_run_dir
from petrolens.sinks.merge import merge_first_wins, read_prices
from petrolens.sources import feed

DAY = dt.timedelta(days=1)


def missing_runs(prices: DataFrame, start: dt.date) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each unbroken run of days without a row, from ``start`` to the latest date.

    The table's distinct dates come to the Spark driver; the calendar bounds their number."""
    runs, expected = [], start
    for (date,) in prices.where(F.col("date") >= F.lit(start)).select("date").distinct().orderBy("date").collect():
        if date > expected:
            runs.append((expected, date - DAY))
        expected = date + DAY
    return runs


def refetch_missing_days(spark: SparkSession, table_path: str, endpoint: str, start: str = S.DEFAULT_PRICE_START,
                         run_date: dt.date | str | None = None, api_key: str | None = None,
                         fetch: feed.Fetch = feed.http_get) -> DataFrame:
    """Complete the month-partitioned price table at ``table_path`` from the feed.

    Each missing day is one request with the parameters ``start`` and ``end``.  Returns a row per run of
    missing days: ``start_date``, ``end_date``, the records that the feed returned (``n_records``) and the
    rows that the table gained (``n_rows_added``).  Nothing is added if a request fails; a run for
    which the feed has nothing stays missing and is listed with 0."""
    runs = spark.createDataFrame(missing_runs(read_prices(spark, table_path), dt.date.fromisoformat(start)),
                                 "start_date date, end_date date")
    days = runs.select("*", F.explode(F.sequence("start_date", "end_date")).alias("date")).withColumn("request_id", F.unix_date("date").cast("long"))
    requests = days.select("request_id", F.format_string("start=%1$s&end=%1$s", F.col("date").cast("string")).alias("url_params"))
    responses = feed.fetch_responses(requests, endpoint, new_run_dir(spark, "missing-days"), api_key, fetch=fetch)
    landing = new_run_dir(spark, "missing-days-parsed")
    feed.parse_responses(responses).write.parquet(landing)
    parsed = spark.read.parquet(landing)
    failed = parsed.where(~F.col("outcome").isin(feed.OK, feed.EMPTY_DATA)).count()
    if failed:
        raise RuntimeError(f"{failed} requests for missing days failed; nothing added")
    records = feed.records_of(parsed)
    asked = F.broadcast(days.select("date"))
    cleaned = clean_prices(records, run_date, S.RESPONSE_ARRIVAL_ORDER, by_date=True).join(asked, "date", "left_semi")
    merge_first_wins(spark, table_path, cleaned, by_date=True)
    returned = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_records"))
    added = read_prices(spark, table_path).join(asked, "date", "left_semi").groupBy("date").agg(F.count(F.lit(1)).alias("n_rows_added"))
    return days.join(returned, "request_id", "left").join(added, "date", "left").groupBy("start_date", "end_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_records", "n_rows_added")])
