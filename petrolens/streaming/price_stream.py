"""Structured Streaming jobs over the price feed.

The raw price records are read as a file stream (new Parquet files in a
folder, oldest first).  Every job keeps its progress in a checkpoint folder,
so a stopped job resumes at the first unprocessed file, and every sink is
append-only and keyed by the micro-batch id, so a micro-batch that runs again
after a failure changes nothing:

* ``maintain_prices`` merges each micro-batch into the cleaned price table
  first-wins (a key once written is never replaced, late records for old days
  are accepted), and logs per-batch partial aggregates of the rows it newly
  kept -- per-day statistics and per-day sums by product and process -- from which the monthly summary and the
  daily change report are read.  Only kept rows feed those aggregates, so a
  record that loses keep-first never counts.
* the hourly arrivals and the alerts log partial sums per request and
  micro-batch, which the reports add up, so these streams keep no state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from petrolens import schemas as S
from petrolens.functions.calendar import month_start
from petrolens.functions.parsing import parse_feed_date, parse_feed_number
from petrolens.operators.series import with_previous
from petrolens.plans.cleaning import DUCKDB_PARSED_PRICE_RECORDS_SQL, clean_prices
from petrolens.schemas import DEFAULT_PRICE_START
from petrolens.session import new_run_dir, path_exists
from petrolens.sinks.merge import append_prices, new_keys_only, read_prices

RunDate = dt.date | str | None

DAILY_KEY = ["product_name", "process_name", "date"]

# What the streams log for each micro-batch.
DAY_PARTS = "batch_id long, date date, n_rows long, total double, min_value double, max_value double"
DAILY_PARTS = "batch_id long, product_name string, process_name string, date date, total double"
HOURLY_PARTS = "hour_start timestamp_ntz, request_id long, n_records long, n_bad_date long, n_bad_value long"
REQUEST_PARTS = "request_id long, fetched_at timestamp_ntz, null_value long, null_units long, n_records long"


def read_price_stream(spark: SparkSession, folder: str, glob: str = "price_records*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw price records of ``folder`` as a stream, oldest files first."""
    reader = (
        spark.readStream.schema(S.RAW_PRICE_RECORD_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class StreamPaths:
    """Where one maintained stream keeps its checkpoint, table and logs."""

    def __init__(self, root: str):
        self.root = root
        self.checkpoint = os.path.join(root, "_checkpoint")
        self.table = os.path.join(root, "petroleum_prices")
        self.monthly = os.path.join(root, "day_stat_parts")
        self.daily = os.path.join(root, "daily_parts")
        self.log = os.path.join(root, "log")


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def _merge_batch(spark: SparkSession, paths: StreamPaths, run_date: RunDate):
    def apply(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_prices(batch, run_date).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if path_exists(spark, paths.table):
                fresh = new_keys_only(cleaned, read_prices(spark, paths.table))
            else:
                fresh = cleaned
            fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if fresh.isEmpty():
                    return
                bid = F.lit(batch_id).cast("bigint").alias("batch_id")
                _append(
                    fresh.groupBy("date").agg(
                        F.count(F.lit(1)).alias("n_rows"),
                        F.sum("price_usd_per_unit").alias("total"),
                        F.min("price_usd_per_unit").alias("min_value"),
                        F.max("price_usd_per_unit").alias("max_value"),
                    ).select(bid, "*"),
                    paths.monthly,
                )
                _append(
                    fresh.groupBy(*DAILY_KEY).agg(F.sum("price_usd_per_unit").alias("total"))
                    .select(bid, "*"),
                    paths.daily,
                )
                append_prices(fresh, paths.table)
            finally:
                fresh.unpersist()
        finally:
            cleaned.unpersist()
    return apply


def start_stream(writer, until_caught_up: bool, every: str | None):
    if until_caught_up:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def maintain_prices(spark: SparkSession, stream: DataFrame, paths: StreamPaths,
                    run_date: RunDate = None, until_caught_up: bool = True, every: str | None = None):
    """Start (or resume) the stream that maintains the cleaned price table.

    With ``until_caught_up`` the job processes every file present and stops;
    otherwise it keeps running (a micro-batch ``every`` interval, such as
    ``"5 minutes"``, or as soon as the last one ends) and the query handle is
    returned.
    """
    writer = (
        stream.writeStream.foreachBatch(_merge_batch(spark, paths, run_date))
        .option("checkpointLocation", paths.checkpoint)
    )
    return start_stream(writer, until_caught_up, every)


def logged(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A log or table that a stream writes; empty as long as no record has arrived."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _parts(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """Logged parts, each (batch, key) once even if a batch ran twice."""
    return logged(spark, path, schema).dropDuplicates(["batch_id", *key])


def _maintained(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return logged(spark, paths.table, S.PETROLEUM_PRICES_SCHEMA).select(*S.PETROLEUM_PRICES_COLUMNS)


def monthly_summary_from_parts(spark: SparkSession, paths: StreamPaths,
                               start: str = DEFAULT_PRICE_START) -> DataFrame:
    parts = _parts(spark, paths.monthly, ["date"], DAY_PARTS)
    return (
        parts.where(F.col("date") >= F.lit(start).cast("date"))
        .groupBy(month_start("date").alias("month"))
        .agg(
            (F.sum("total") / F.sum("n_rows")).alias("avg_value"),
            F.sum("total").alias("total_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .orderBy("month")
    )


def daily_change_from_parts(spark: SparkSession, paths: StreamPaths,
                            start: str = DEFAULT_PRICE_START) -> DataFrame:
    parts = _parts(spark, paths.daily, DAILY_KEY, DAILY_PARTS)
    daily = (
        parts.where(F.col("date") >= F.lit(start).cast("date"))
        .groupBy(*DAILY_KEY).agg(F.sum("total").alias("daily_value"))
    )
    out = with_previous(daily, ["product_name", "process_name"], "date", "daily_value",
                        "prev_value", "percent_change")
    return out.orderBy(F.asc_nulls_last("product_name"), F.asc_nulls_last("process_name"), "date")


def _stream_root(spark: SparkSession, name: str, root: str | None) -> StreamPaths:
    return StreamPaths(root or new_run_dir(spark, name))


def price_stream_ingest(spark: SparkSession, source_dir: str, run_date: RunDate = None,
                        root: str | None = None) -> DataFrame:
    """Maintain the cleaned price table from the streamed feed; the table."""
    paths = _stream_root(spark, "price-stream", root)
    maintain_prices(spark, read_price_stream(spark, source_dir), paths, run_date)
    return _maintained(spark, paths)


def price_stream_monthly_summary(spark: SparkSession, source_dir: str,
                                 start: str = DEFAULT_PRICE_START, root: str | None = None) -> DataFrame:
    """The monthly price summary kept current by the streamed feed."""
    paths = _stream_root(spark, "price-stream", root)
    maintain_prices(spark, read_price_stream(spark, source_dir), paths)
    return monthly_summary_from_parts(spark, paths, start)


def price_stream_daily_change(spark: SparkSession, source_dir: str,
                              start: str = DEFAULT_PRICE_START, root: str | None = None) -> DataFrame:
    """The daily change report kept current by the streamed feed."""
    paths = _stream_root(spark, "price-stream", root)
    maintain_prices(spark, read_price_stream(spark, source_dir), paths)
    return daily_change_from_parts(spark, paths, start)


# ----------------------------------------------------------------------------
# Monitoring aggregations
# ----------------------------------------------------------------------------

def _batch_folder(path: str, batch_id: int) -> str:
    """A micro-batch has a folder of its own, so a replayed one replaces its first try."""
    return f"{path}/batch_id={batch_id}"


def _run_logged(stream: DataFrame, apply, paths: StreamPaths, until_caught_up: bool, every: str | None = None):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    return start_stream(writer, until_caught_up, every)


def hourly_arrivals(records: DataFrame) -> DataFrame:
    """Records per whole hour of fetch time and request, and the unusable ones among them."""
    return records.groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour_start"), "request_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(parse_feed_date("period").isNull()).alias("n_bad_date"),
        F.count_if(parse_feed_number("value").isNull()).alias("n_bad_value"),
    )


def price_stream_arrivals_hourly(spark: SparkSession, source_dir: str, root: str | None = None,
                                 until_caught_up: bool = True) -> DataFrame:
    """Records, unusable records and requests per hour of fetch time.

    Each micro-batch logs one row per hour and request; reading adds them up, so
    the stream keeps no state."""
    paths = _stream_root(spark, "arrivals-stream", root)

    def log(batch: DataFrame, batch_id: int) -> None:
        hourly_arrivals(batch).write.mode("overwrite").parquet(_batch_folder(paths.log, batch_id))

    _run_logged(read_price_stream(spark, source_dir), log, paths, until_caught_up)
    sums = [F.sum(c).alias(c) for c in ("n_records", "n_bad_date", "n_bad_value")]
    per_request = logged(spark, paths.log, HOURLY_PARTS).groupBy("hour_start", "request_id").agg(*sums)
    return per_request.groupBy("hour_start").agg(*sums, F.count("request_id").alias("n_requests"))


def null_counts_by_request(records: DataFrame) -> DataFrame:
    """Per request: rows without value, rows without units, all rows."""
    return records.groupBy("request_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(F.col("units").isNull()).alias("null_units"),
        F.count(F.lit(1)).alias("n_records"),
    )


def alerts_path(root: str) -> str:
    """Where the alerting request ids are logged, each once."""
    return f"{root}/alerts"


def price_stream_null_alerts(spark: SparkSession, source_dir: str, root: str | None = None,
                             until_caught_up: bool = True) -> DataFrame:
    """One alert per request that carried records without value or units.

    A request's id is logged once, by the first micro-batch that finds such a
    record; its counts are added up from all micro-batches that held a part of it."""
    root = root or new_run_dir(spark, "null-alerts-stream")
    paths, alerts = _stream_root(spark, "null-alerts-stream", root), alerts_path(root)
    ids = StructType([StructField("request_id", LongType()), StructField("batch_id", LongType())])

    def log(batch: DataFrame, batch_id: int) -> None:
        counts = _batch_folder(paths.log, batch_id)
        null_counts_by_request(batch).write.mode("overwrite").parquet(counts)
        found = spark.read.parquet(counts).where("null_value > 0 OR null_units > 0").select("request_id")
        if path_exists(spark, alerts):
            earlier = spark.read.schema(ids).parquet(alerts).where(F.col("batch_id") < batch_id)
            found = found.join(earlier, "request_id", "left_anti")
        # Earlier batches' alerts are read while this batch's folder is written.
        found.checkpoint().write.mode("overwrite").parquet(_batch_folder(alerts, batch_id))

    _run_logged(read_price_stream(spark, source_dir), log, paths, until_caught_up)
    counts = logged(spark, paths.log, REQUEST_PARTS).groupBy("request_id").agg(
        F.min("fetched_at").alias("fetched_at"), *[F.sum(c).alias(c) for c in ("null_value", "null_units", "n_records")])
    return counts.join(logged(spark, alerts, ids).select("request_id"), "request_id", "left_semi")


# DuckDB: the final results of the two monitoring streams over the whole table.
PRICE_STREAM_ARRIVALS_HOURLY_SQL = f"""
WITH parsed AS ({DUCKDB_PARSED_PRICE_RECORDS_SQL})
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_records,
       count(*) FILTER (WHERE date IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE price_usd_per_unit IS NULL) AS n_bad_value,
       count(DISTINCT request_id) AS n_requests
FROM parsed GROUP BY 1
"""

PRICE_STREAM_NULL_ALERTS_SQL = """
SELECT request_id, min(fetched_at) AS fetched_at,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE units IS NULL) AS null_units, count(*) AS n_records
FROM price_records GROUP BY request_id
HAVING count(*) FILTER (WHERE value IS NULL) > 0 OR count(*) FILTER (WHERE units IS NULL) > 0
"""
