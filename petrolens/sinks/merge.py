"""Incremental loads of the cleaned price table.

``merge_first_wins`` inserts only keys the table does not have yet, so a key
once written keeps its first record -- exactly what keep-first over the whole
history gives, because later fetches come later in arrival order.  Existing
files are never rewritten: new rows are appended as new files, and applying
the same batch again appends nothing.

``backfill`` loads a long history in fetch-time batches with a progress log
of committed batches, so a stopped load resumes after the last committed one.
The records are dealt into their batches first, so each batch reads only its own.

Incrementally maintained tables are partitioned by calendar year and month of
``date``.  A batch looks up existing keys only in the partitions of the months
it holds (a short, calendar-bounded list), so its cost follows the batch, not
the table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.operators.joins import BROADCAST_MAX_ROWS
from petrolens.plans.cleaning import RECORDS_PER_TASK, clean_prices
from petrolens.session import new_run_dir, path_exists, work_root
from petrolens.sinks.tables import cluster_by_date

log = logging.getLogger(__name__)


def _same_key(left: DataFrame, right: DataFrame) -> F.Column:
    cond = None
    for k in S.PRICE_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


TABLE_PARTITIONS = ["year", "month"]


def _append(rows: DataFrame, path: str) -> int:
    seen = Observation(f"appended-{uuid.uuid4().hex[:8]}")
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").partitionBy(*TABLE_PARTITIONS).parquet(path)
    return int(seen.get["rows"])


def append_prices(df: DataFrame, path: str, by_date: bool = False) -> int:
    """Append cleaned price rows to the month-partitioned table at ``path``;
    returns the number of rows appended.

    Rows are clustered by date first, so each task writes a contiguous date
    range -- a few month folders -- instead of a small file into every month it
    happens to hold.  The rows are persisted for the count per date and the
    write, so they are computed once, and counted by an observation on the
    write itself.  Rows that come in date ranges (``by_date``) are written as they are.
    """
    rows = df.select(*S.PETROLEUM_PRICES_COLUMNS)
    if by_date:
        return _append(rows, path)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _append(cluster_by_date(rows), path)
    finally:
        rows.unpersist()


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned price table at ``path``, in the table's column order."""
    return spark.read.schema(S.PETROLEUM_PRICES_SCHEMA).parquet(path).select(*S.PETROLEUM_PRICES_COLUMNS)


def _month() -> F.Column:
    return F.col("year") * 100 + F.col("month")


def _split_months(batch: DataFrame, max_rows: int) -> tuple[list[int], list[int]]:
    """The batch's months (as year * 100 + month): those with the fewest rows, ``max_rows`` together, and the others."""
    few, many, n_rows = [], [], 0
    for month, n in sorted(batch.groupBy(_month().alias("ym")).count().collect(), key=lambda r: (r[1], r[0])):
        n_rows += n
        (few if n_rows <= max_rows else many).append(month)
    return few, many


def _present_keys(batch: DataFrame, existing: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Keys of ``batch`` that ``existing`` has, and whether they are few enough to be broadcast.

    Only the existing partitions of the batch's months are read.  A batch has most of its rows in its
    latest months and late ones in many others.  The keys of the months with few rows are
    broadcast, so that the table's keys are shuffled only for the others."""
    few, many = _split_months(batch, max_rows)

    def found(months: list[int], small: bool) -> DataFrame:
        keys = batch.where(_month().isin(months)).select(*S.PRICE_KEY).alias("b")
        table = existing.where(_month().isin(months)).select(*S.PRICE_KEY).alias("t")
        return table.join(F.broadcast(keys) if small else keys, _same_key(table, keys), "left_semi")

    if not many:
        return found(few, True), True
    work_root(batch.sparkSession)
    present = found(few, True).union(found(many, False)).checkpoint()
    return present, present.count() <= max_rows


def _without(batch: DataFrame, present: DataFrame, small: bool) -> DataFrame:
    b, p = batch.alias("n"), present.alias("p")
    return b.join(F.broadcast(p) if small else p, _same_key(b, p), "left_anti")


def new_keys_only(batch: DataFrame, existing: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``batch`` (cleaned) whose key is not in ``existing``.

    Sides of at most ``max_rows`` rows are broadcast, larger ones shuffled on the key."""
    return _without(batch, *_present_keys(batch, existing, max_rows))


def merge_first_wins(spark: SparkSession, table_path: str, batch: DataFrame, by_date: bool = False) -> int:
    """Append the batch's new keys to the Parquet table at ``table_path``.

    ``batch`` must already be cleaned (one row per key); ``by_date`` says that it comes in
    date ranges, which then need no further shuffle.  Returns the number of
    rows appended; a repeated batch appends none.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present, small = _present_keys(batch, read_prices(spark, table_path), BROADCAST_MAX_ROWS)
        return append_prices(_without(batch, present, small), table_path, by_date and small)
    finally:
        batch.unpersist()


def split_fetch_time(raw: DataFrame, cutoff: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Raw records fetched before ``cutoff`` and from ``cutoff`` on."""
    c = F.lit(str(cutoff)).cast("timestamp_ntz")
    return raw.where(F.col("fetched_at") < c), raw.where(F.col("fetched_at") >= c)


def upsert(spark: SparkSession, raw: DataFrame, table_path: str, cutoff: str | dt.datetime,
           run_date: dt.date | str | None = None) -> DataFrame:
    """Build the table from records fetched before ``cutoff``, then merge the
    records fetched from ``cutoff`` on; returns the table read back."""
    before, after = split_fetch_time(raw, cutoff)
    append_prices(clean_prices(before, run_date, by_date=True), table_path, by_date=True)
    merge_first_wins(spark, table_path, clean_prices(after, run_date, by_date=True), by_date=True)
    return read_prices(spark, table_path)


def next_range_end(start: dt.datetime, months: int) -> dt.datetime:
    """The first day of the month ``months`` calendar months after ``start``'s month."""
    m = start.month - 1 + months
    return dt.datetime(start.year + m // 12, m % 12 + 1, 1)


# The end of a batch is written as text, since JSON timestamps keep milliseconds only.
PROGRESS_SCHEMA = "generation long, batch_end string, records long, checksum long, rows_added long"


def _progress(spark: SparkSession, progress_dir: str) -> tuple | None:
    """The last committed batch: its generation, end, and the count and checksum of all records before it."""
    if not path_exists(spark, progress_dir):
        return None
    return spark.read.schema(PROGRESS_SCHEMA).json(progress_dir).orderBy(F.desc("generation"), F.desc("batch_end")).first()


def _before(raw: DataFrame, end: dt.datetime) -> DataFrame:
    return raw.where(F.col("fetched_at") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))


def _record_checksum(columns: list[str]) -> F.Column:
    return F.xxhash64(*columns) % (1 << 31)


def _content(records: DataFrame) -> tuple[int, int]:
    count, checksum = records.agg(F.count(F.lit(1)), F.sum(_record_checksum(records.columns))).first()
    return count, checksum or 0


# Fewer records than this are not worth a task of their own.
LEAST_PER_TASK = 10_000


def _deal_into_batches(raw: DataFrame, start: dt.datetime, end: dt.datetime, months: int) -> tuple[DataFrame, dict]:
    """The records fetched from ``start`` until before ``end``, stored by their number of batch in
    ``load_batch``, and the count and checksum of each batch."""
    path = new_run_dir(raw.sparkSession, "price-batches")
    since = F.year("fetched_at") * 12 + F.month("fetched_at") - (start.year * 12 + start.month)
    part = _before(raw, end).where(F.col("fetched_at") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    numbered = part.select("*", F.floor(since / months).cast("int").alias("load_batch"), _record_checksum(raw.columns).alias("checksum"))
    numbered.write.partitionBy("load_batch").parquet(path)
    dealt = raw.sparkSession.read.parquet(path)
    contents = dealt.groupBy("load_batch").agg(F.count(F.lit(1)), F.sum("checksum")).collect()
    return dealt, {batch: (count, checksum) for batch, count, checksum in contents}


def backfill(spark: SparkSession, raw: DataFrame, table_path: str, progress_dir: str,
             batch_months: int = 3, run_date: dt.date | str | None = None,
             max_batches: int | None = None) -> DataFrame:
    """Load ``raw`` oldest fetch first, ``batch_months`` of fetch time per batch.

    Each batch is cleaned and merged first-wins, then recorded in
    ``progress_dir`` with the fetch time it reached and a checksum of all
    records up to there.  A restart goes on from that time, whatever its
    ``batch_months``; a batch interrupted after its append but before its record
    is merged again, which adds nothing.  If records up to there have changed
    since, an earlier fetch may now win a key, so the load starts again in a new
    folder below ``table_path``.  ``max_batches`` stops early (the load can be
    resumed).
    """
    first, last = raw.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if first is None:
        raise ValueError("no price records to load")
    done = _progress(spark, progress_dir)
    generation, start = (done["generation"], dt.datetime.fromisoformat(done["batch_end"])) if done else (0, first)
    if done and _content(_before(raw, start)) != (done["records"], done["checksum"]):
        log.warning("records before %s changed; loading from the start", start)
        generation, start, done = generation + 1, first, None
    path = f"{table_path}/load-{generation}"
    if not path_exists(spark, path):
        append_prices(spark.createDataFrame([], S.PETROLEUM_PRICES_SCHEMA), path)
    records, checksum = (done["records"], done["checksum"]) if done else (0, 0)
    ends = []
    while (ends or [start])[-1] <= last and (max_batches is None or len(ends) < max_batches):
        ends.append(min(next_range_end((ends or [start])[-1], batch_months), last + dt.timedelta(microseconds=1)))
    if ends:
        dealt, contents = _deal_into_batches(raw, start, ends[-1], batch_months)
    for k, end in enumerate(ends):
        own = contents.get(k, (0, 0))
        share = min(RECORDS_PER_TASK, max(LEAST_PER_TASK, own[0] // spark.sparkContext.defaultParallelism))
        cleaned = clean_prices(dealt.where(F.col("load_batch") == k), run_date, by_date=True, records_per_task=share)
        n = merge_first_wins(spark, path, cleaned, by_date=True)
        records, checksum = records + own[0], checksum + own[1]
        batch = (generation, end.isoformat(sep=" ", timespec="microseconds"), records, checksum, n)
        spark.createDataFrame([batch], PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(progress_dir)
        log.info("records fetched before %s committed: %d new rows", end, n)
    return read_prices(spark, path)
