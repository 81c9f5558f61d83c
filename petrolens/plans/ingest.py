"""Landing the price feed: from response bodies to raw records and on to
the cleaned price table.

``ingest`` parses each distinct landed response once and writes the result to
a staging folder; the records (with their arrival order), the quarantined
bodies and the empty bodies are then read from that one landing, so no body
is parsed twice.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.operators.quality import null_audit, warn_if_flagged
from petrolens.plans.cleaning import clean_prices
from petrolens.session import new_run_dir
from petrolens.sinks.tables import cluster_by_date, publish_table, publish_tables
from petrolens.sources import feed
from petrolens.sources.tables import PRICE_RESPONSES, read_table

log = logging.getLogger(__name__)

RunDate = dt.date | str | None

LANDED_RECORDS_TABLE = "price_records_landed"
QUARANTINE_TABLE = "price_responses_quarantine"


def land_records(spark: SparkSession, responses: DataFrame, staging_dir: str | None = None) -> dict[str, DataFrame]:
    """Validate and unnest landed responses into two tables that are staged but not yet published.

    Unusable bodies (error status, broken JSON, no ``response.data`` array) go
    to the quarantine table with their reason; empty ``data`` arrays are
    reported in the log; a record without value or units raises a warning.
    """
    staging = staging_dir or new_run_dir(spark, "responses-parsed")
    feed.parse_responses(responses).write.mode("errorifexists").parquet(staging)
    parsed = spark.read.parquet(staging)
    outcomes = {r["outcome"]: r["n"] for r in
                parsed.where(F.col("outcome") != feed.OK).groupBy("outcome")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    if outcomes:
        log.warning("response bodies set aside: %s", outcomes)
    records = feed.records_of(parsed)
    warn_if_flagged(null_audit(records, ["value", "units"]).first(), PRICE_RESPONSES)
    return {LANDED_RECORDS_TABLE: records, QUARANTINE_TABLE: feed.quarantine_of(parsed)}


def ingest(spark: SparkSession, responses: DataFrame, staging_dir: str | None = None,
           table_root: str | None = None) -> DataFrame:
    """Land the records of responses and publish them and the quarantine; returns the raw records."""
    publish_tables(spark, land_records(spark, responses, staging_dir), table_root)
    return spark.table(LANDED_RECORDS_TABLE)


def ingest_price_responses(spark: SparkSession, source_dir: str,
                           table_root: str | None = None) -> DataFrame:
    """Raw price records unnested from the ``price_responses`` table."""
    return ingest(spark, read_table(spark, source_dir, PRICE_RESPONSES), table_root=table_root)


def responses_to_prices(spark: SparkSession, source_dir: str, run_date: RunDate = None,
                        table_root: str | None = None) -> DataFrame:
    """Landed responses all the way to the cleaned price table.

    Arrival order is (requested_at, request_id, record_pos).  The cleaned
    table replaces ``petroleum_prices``.
    """
    records = ingest_price_responses(spark, source_dir, table_root)
    cleaned = clean_prices(records, run_date, S.RESPONSE_ARRIVAL_ORDER)
    return publish_table(spark, S.PRICES_TABLE, cleaned, table_root, cluster_by_date)


def fetch_and_land(spark: SparkSession, requests: DataFrame, endpoint: str,
                   api_key: str | None = None, landing_root: str | None = None,
                   fetch: feed.Fetch = feed.http_get, timeout: float = 60.0) -> DataFrame:
    """Fetch the feed for each (request_id, url_params) and land the bodies
    once under ``landing_root`` (default: the work folder)."""
    root = landing_root or new_run_dir(spark, "responses-landed")
    path = os.path.join(root, f"fetch-{uuid.uuid4().hex[:8]}")
    return feed.fetch_responses(requests, endpoint, path, api_key, timeout, fetch=fetch)
