"""Alerts for price series that stop arriving while the feed goes on.

Each series keeps a small state: when its last record was fetched, how many
there were, and whether its silence has been reported.  A timer on fetch time
raises the alert as soon as the feed has moved on far enough, not only when the
series returns.  State, timers and the alerts written are part of the stream's
checkpoint, so a stream that stops and starts again repeats and loses none.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from petrolens.session import new_run_dir
from petrolens.streaming.price_stream import StreamPaths, logged, read_price_stream, start_stream

MAX_SILENCE = dt.timedelta(days=90)
SILENCES = "series string, last_fetched_at timestamp_ntz, n_records long"
_STATE = "last long, n_records long, reported boolean"
# Spark drops records fetched up to the watermark.  It trails the latest record by this much, so
# one that was fetched at the same time but arrives in the next micro-batch still counts.
_TRAIL_MS = 1


def _counted(records: DataFrame) -> DataFrame:
    """Records per series and fetch time (in microseconds), added up within each Arrow batch,
    so a series with very many records sends few rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(["series", "fetched_at"]).aggregate([([], "count_all")])
            times = found.column("fetched_at").cast(pa.timestamp("us")).cast(pa.int64())
            yield from pa.table({"series": found.column("series"), "fetched": times, "n": found.column("count_all")}).to_batches()

    return records.select("series", "fetched_at").where("fetched_at IS NOT NULL").mapInArrow(count, "series string, fetched long, n long")


def silences(records: DataFrame, max_silence: dt.timedelta = MAX_SILENCE) -> DataFrame:
    """A stream of one row per silence, from a stream of raw price records in order of fetch time.

    A series is silent once the latest record of the whole feed was fetched more than
    ``max_silence`` after its own last one.  ``n_records`` counts its records up to then.  A
    series that returns can fall silent again.  Records without a series only move time on.
    Timers count whole milliseconds."""
    longest = max_silence // dt.timedelta(microseconds=1)

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        series, = key
        if series is None:
            return
        last, n, reported = state.get if state.exists else (None, 0, False)
        found = []
        arrived: Counter = Counter()
        if not state.hasTimedOut:
            for part in parts:
                for fetched, count in zip(part["fetched"].tolist(), part["n"].tolist()):
                    arrived[fetched] += count
        for fetched in sorted(arrived):
            if last is None or fetched > last:
                if last is not None and fetched - last > longest and not reported:
                    found.append((last, n))
                last, reported = fetched, False
            n += arrived[fetched]
        due = (last + longest) // 1000 - _TRAIL_MS
        if not reported:
            if state.hasTimedOut or due < state.getCurrentWatermarkMs():
                found.append((last, n))
                reported = True
            else:
                state.setTimeoutTimestamp(due)
        state.update((last, n, reported))
        if found:
            times, counts = zip(*found)
            yield pd.DataFrame({"series": series, "last_fetched_at": pd.to_datetime(list(times), unit="us"), "n_records": counts})

    timed = _counted(records).withColumn("at", F.timestamp_micros("fetched")).withWatermark("at", f"{_TRAIL_MS} milliseconds")
    return timed.groupBy("series").applyInPandasWithState(follow, SILENCES, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def watch_series(spark: SparkSession, stream: DataFrame, paths: StreamPaths, max_silence: dt.timedelta = MAX_SILENCE,
                 until_caught_up: bool = True, every: str | None = None):
    """Start (or resume) the stream that logs silences below ``paths``; the query handle."""
    writer = silences(stream, max_silence).writeStream.format("parquet").outputMode("append").option("path", paths.log)
    return start_stream(writer.option("checkpointLocation", paths.checkpoint), until_caught_up, every)


def logged_silences(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All silences reported so far."""
    return logged(spark, paths.log, SILENCES)


def price_stream_silent_series(spark: SparkSession, source_dir: str, max_silence: dt.timedelta = MAX_SILENCE,
                               root: str | None = None) -> DataFrame:
    """One alert per silence of a price series in the streamed feed."""
    paths = StreamPaths(root or new_run_dir(spark, "silent-series"))
    watch_series(spark, read_price_stream(spark, source_dir), paths, max_silence)
    return logged_silences(spark, paths)


# DuckDB: the silences of the whole table, once all of it has been read.
PRICE_STREAM_SILENT_SERIES_SQL = """
WITH times AS (
  SELECT series, fetched_at, sum(count(*)) OVER w AS n_records, lead(fetched_at) OVER w AS next_fetched_at
  FROM price_records WHERE series IS NOT NULL AND fetched_at IS NOT NULL
  GROUP BY series, fetched_at
  WINDOW w AS (PARTITION BY series ORDER BY fetched_at)
)
SELECT series, fetched_at AS last_fetched_at, CAST(n_records AS BIGINT) AS n_records
FROM times
WHERE coalesce(next_fetched_at, (SELECT max(fetched_at) FROM price_records)) > fetched_at + INTERVAL 90 DAY
"""
