"""The price feed: fetching responses and unnesting their bodies into records.

``fetch_responses`` requests a list of query parameter sets in parallel on the
executors (the list is a DataFrame, partitioned so each task makes a few
requests), and lands every body once as Parquet before anything parses it; a
retried task's output replaces its failed attempt under Spark's commit
protocol, so no request appears twice.  The access key is added to the URL
inside the task only and scrubbed from any error text.

``parse_responses`` validates landed bodies and turns each element of
``response.data`` into one raw record.  Bodies are decoded by a small Python
JSON helper in Arrow batches because numbers must keep their literal text
(``3.10`` stays ``3.10``), which the JVM JSON reader does not preserve.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolens.schemas import FEED_RECORD_KEYS, RAW_PRICE_FIELDS

# Outcome of parsing one body.
OK = "ok"
BAD_STATUS = "http_status"
BROKEN_JSON = "broken_json"
NO_DATA_ARRAY = "no_data_array"
EMPTY_DATA = "empty_data"
QUARANTINE_REASONS = [BAD_STATUS, BROKEN_JSON, NO_DATA_ARRAY]

RECORDS_AT_ONCE = 5_000
# Text of bodies that one task should parse at most; a task's Python holds some times as much.
BYTES_PER_TASK = 32 << 20

PARSED_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, record_pos int, "
    + ", ".join(f"{c} string" for c in RAW_PRICE_FIELDS)
    + ", outcome string"
)


def _text(v) -> str | None:
    """A JSON value as text: strings as they are, numbers as written."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def decoded(body: str) -> object:
    """The JSON document of a body, with numbers as written."""
    return json.loads(body, parse_float=str, parse_int=str, parse_constant=str)


def body_records(status: int | None, body: str | None) -> tuple[str, list[list[str | None]]]:
    """Outcome of one response and the field texts of each of its records."""
    if status != 200:
        return BAD_STATUS, []
    try:
        doc = decoded(body)
    except (TypeError, ValueError):
        return BROKEN_JSON, []
    return document_records(doc)


def document_records(doc: object) -> tuple[str, list[list[str | None]]]:
    """As ``body_records``, for a body decoded with its numbers as texts."""
    resp = doc.get("response") if isinstance(doc, dict) else None
    data = resp.get("data") if isinstance(resp, dict) else None
    if not isinstance(data, list):
        return NO_DATA_ARRAY, []
    if not data:
        return EMPTY_DATA, []
    records = []
    for rec in data:
        rec = rec if isinstance(rec, dict) else {}
        records.append([_text(rec.get(k)) for k in FEED_RECORD_KEYS])
    return OK, records


def _frame(rows: list[list]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["request_id", "requested_at", "record_pos", *RAW_PRICE_FIELDS, "outcome"])
    return out.astype({"request_id": "int64", "record_pos": "Int32"})


def _unnest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each body, handed on as soon as some thousands are there."""
    empty = [None] * len(FEED_RECORD_KEYS)
    rows: list[list] = []
    for pdf in batches:
        for rid, at, status, body in zip(pdf["request_id"], pdf["requested_at"],
                                         pdf["http_status"], pdf["body"]):
            status = None if pd.isna(status) else int(status)
            outcome, records = body_records(status, body)
            if outcome != OK:
                rows.append([rid, at, None, *empty, outcome])
            for pos, fields in enumerate(records):
                rows.append([rid, at, pos, *fields, OK])
            if len(rows) >= RECORDS_AT_ONCE:
                yield _frame(rows)
                rows = []
    if rows:
        yield _frame(rows)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Landed responses -> one row per record (``outcome = 'ok'``) plus one
    row per unusable or empty body (its ``outcome``, no fields).

    Rows equal in every column are read once.  The number of tasks follows the
    length of all bodies, so more responses take more tasks, not larger ones.
    """
    bodies = responses.select("request_id", "requested_at", "http_status", "body")
    n_bytes = bodies.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    n_tasks = max(responses.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // BYTES_PER_TASK))
    return bodies.repartition(n_tasks, *bodies.columns).distinct().mapInPandas(_unnest, PARSED_SCHEMA)


def records_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome") == OK).drop("outcome")


def quarantine_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome").isin(QUARANTINE_REASONS)).select(
        "request_id", "requested_at", F.col("outcome").alias("reason"))


# ----------------------------------------------------------------------------
# Fetching
# ----------------------------------------------------------------------------

Fetch = Callable[[str, float], tuple[int, str]]

# Status of a request that got no answer at all.
NO_ANSWER = -1


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; (status, body text) -- error statuses included."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status or 200, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def request_url(endpoint: str, request_id: int, params: str, api_key: str | None) -> str:
    """The URL of one request: ``endpoint`` (which may name ``{request_id}``),
    its query parameters and the access key."""
    base = endpoint.replace("{request_id}", str(request_id))
    sep = "&" if "?" in base else "?"
    url = f"{base}{sep}{params}" if params else base
    if api_key:
        url += ("&" if "?" in url else "?") + f"api_key={api_key}"
    return url


def _answer(url: str, timeout: float, fetch: Fetch, tries: int, pause: float) -> tuple[int, str]:
    """Status and body of a request, asked again while no answer comes."""
    for left in reversed(range(tries)):
        try:
            return fetch(url, timeout)
        except Exception as e:
            problem = f"{type(e).__name__}: {e}"
        if left:
            time.sleep(pause)
    return NO_ANSWER, problem


def _fetcher(endpoint: str, api_key: str | None, timeout: float, fetch: Fetch, tries: int, pause: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies = [], []
            for rid, params in zip(pdf["request_id"], pdf["url_params"]):
                status, body = _answer(request_url(endpoint, int(rid), params, api_key), timeout, fetch, tries, pause)
                if api_key:
                    body = body.replace(api_key, "***")
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame({
                "request_id": pdf["request_id"].astype("int64"),
                "url_params": pdf["url_params"],
                "http_status": pd.Series(statuses, dtype="int32"),
                "body": bodies,
                "requested_at": pdf["requested_at"],
            })
    return run


def fetch_responses(requests: DataFrame, endpoint: str, landing_path: str, api_key: str | None = None,
                    timeout: float = 60.0, requests_per_task: int = 8,
                    fetch: Fetch = http_get, tries: int = 3, pause: float = 1.0) -> DataFrame:
    """Fetch every (request_id, url_params) request on the executors and land
    the responses at ``landing_path``; returns the landed rows, as
    ``parse_responses`` takes them.

    ``requested_at`` is taken from ``requests`` if it has that column, and is
    the present time otherwise.

    Requests are spread ``requests_per_task`` to a task.  One without an answer is
    made again, ``tries`` times in all with ``pause`` seconds between; then it
    yields the status ``NO_ANSWER``.  A failed request yields its status and the
    error text, with the key removed.
    """
    if "requested_at" not in requests.columns:
        requests = requests.withColumn("requested_at", F.localtimestamp())
    reqs = requests.select("request_id", "url_params", F.col("requested_at").cast("timestamp_ntz")).dropDuplicates(["request_id"])
    n = max(1, -(-reqs.count() // requests_per_task))
    fetched = reqs.repartition(n, "request_id").mapInPandas(
        _fetcher(endpoint, api_key, timeout, fetch, tries, pause),
        "request_id bigint, url_params string, http_status int, body string, requested_at timestamp_ntz",
    )
    fetched.write.mode("errorifexists").parquet(landing_path)
    spark = requests.sparkSession
    return spark.read.parquet(landing_path).dropDuplicates(["request_id"])
