"""Feed ingest against a plain-Python reading of the same landed responses."""

import json

import duckdb
import pandas as pd
import pyarrow.parquet as pq

from petrolens.plans.cleaning import PETROLEUM_PRICES_SQL
from petrolens.plans.ingest import ingest_price_responses, responses_to_prices
from petrolens.schemas import FEED_RECORD_KEYS, RAW_PRICE_FIELDS
from tests.helpers import assert_same_rows, rows_of


def _expected_records(sf_dir):
    table = pq.read_table(f"{sf_dir}/price_responses.parquet").to_pandas()
    seen, out = set(), []
    for row in table.itertuples(index=False):
        key = (row.request_id, row.requested_at, row.url_params, row.http_status, row.body)
        if key in seen:
            continue
        seen.add(key)
        if row.http_status != 200:
            continue
        try:
            doc = json.loads(row.body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        data = doc.get("response", {}).get("data") if isinstance(doc, dict) and isinstance(
            doc.get("response"), dict) else None
        if not isinstance(data, list):
            continue
        for pos, rec in enumerate(data):
            rec = rec if isinstance(rec, dict) else {}
            vals = [rec.get(k) if rec.get(k) is None or isinstance(rec.get(k), str) else json.dumps(rec.get(k))
                    for k in FEED_RECORD_KEYS]
            out.append((int(row.request_id), pos, pd.Timestamp(row.requested_at).to_pydatetime().isoformat(), *vals))
    return out


def test_ingest_matches_plain_reading(spark, sf_mid):
    got = ingest_price_responses(spark, sf_mid).select(
        "request_id", "record_pos", "requested_at", *RAW_PRICE_FIELDS)
    assert_same_rows(rows_of(got), _expected_records(sf_mid))


def test_responses_to_prices_is_clean_prices_of_the_records(spark, sf_mid):
    rows = _expected_records(sf_mid)
    frame = pd.DataFrame(rows, columns=["request_id", "record_pos", "fetched_at", *RAW_PRICE_FIELDS])
    frame["fetched_at"] = pd.to_datetime(frame["fetched_at"])
    con = duckdb.connect()
    con.register("price_records", frame)
    want = [tuple(v.isoformat() if hasattr(v, "isoformat") else v for v in r)
            for r in con.sql(PETROLEUM_PRICES_SQL).fetchall()]
    assert_same_rows(rows_of(responses_to_prices(spark, sf_mid)), want)
