"""Completing a price table from a feed; its records and access key are made up here."""

import datetime as dt
import json
import os

import pytest

from petrolens.plans.cleaning import clean_prices
from petrolens.plans.price_refetch import missing_runs, refetch_missing_days
from petrolens.schemas import RAW_PRICE_RECORD_SCHEMA
from petrolens.sinks.merge import append_prices, read_prices

STORED = ["2022-12-30", "2023-01-02", "2023-01-03", "2023-01-06"]


def _answer(url, timeout):
    if "broken" in url:
        return 500, url
    day = url.split("start=")[1][:10]
    record = {"period": day, "product": "P", "area-name": "A", "value": "2.5", "units": "$/GAL"}
    return 200, json.dumps({"response": {"data": [] if day == "2023-01-01" else [record, record]}})


def test_only_missing_days_are_added(spark, scratch):
    fetched = dt.datetime(2023, 1, 7)
    rows = [(1, k, fetched, day, None, "A", "P", None, None, None, None, None, "1.0", "$/GAL") for k, day in enumerate(STORED)]
    path = os.path.join(scratch, "prices")
    append_prices(clean_prices(spark.createDataFrame(rows, RAW_PRICE_RECORD_SCHEMA)), path)
    with pytest.raises(RuntimeError, match="3 requests"):
        refetch_missing_days(spark, path, "file:///broken", fetch=_answer, api_key="made-up-key")
    assert read_prices(spark, path).count() == len(STORED)
    found = refetch_missing_days(spark, path, "file:///feed", fetch=_answer, api_key="made-up-key")
    first, fourth, fifth = dt.date(2023, 1, 1), dt.date(2023, 1, 4), dt.date(2023, 1, 5)
    assert sorted(map(tuple, found.collect())) == [(first, first, 0, 0), (fourth, fifth, 4, 2)]
    prices = {str(r.date): r.price_usd_per_unit for r in read_prices(spark, path).collect()}
    assert prices == dict.fromkeys(STORED, 1.0) | {"2023-01-04": 2.5, "2023-01-05": 2.5}
    assert missing_runs(read_prices(spark, path), first) == [(first, first)]
