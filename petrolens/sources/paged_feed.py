"""A price feed that caps its answers, read page by page until every record is there.

A capped answer looks like a whole one: only its ``total`` tells that records are
missing.  The first page gives that number and the size of a page.  From them
every page is planned.  Pages are fetched side by side, and a lost task fetches its
own pages again, for the same positions.  A long feed gives a task several pages, one
after the other, so the number of tasks and files stays bounded.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from petrolens.schemas import RAW_PRICE_FIELDS
from petrolens.session import new_run_dir
from petrolens.sources.feed import OK, Fetch, decoded, document_records, http_get

FEED_SCHEMA = "feed_pos bigint, " + ", ".join(f"{c} string" for c in RAW_PRICE_FIELDS)
_ARROW_SCHEMA = pa.schema([("feed_pos", pa.int64()), *((c, pa.string()) for c in RAW_PRICE_FIELDS)])

# Tasks that read a feed, at most.
MAX_TASKS = 1000


class FeedError(RuntimeError):
    """A page that could not be read, or a feed whose records don't add up."""


@dataclass
class Page:
    """A page to fetch: where it starts and how many records it must hold."""

    offset: int
    n_records: int


@dataclass
class Pages(InputPartition):
    """The pages that one task fetches."""

    pages: list[Page]


@dataclass(frozen=True)
class PagedFeed:
    """Where a feed is and how to ask for its pages.

    ``endpoint`` is an address in which ``{offset}`` stands for the number of
    records before the page.  The access key is added to the address inside the
    task alone, and never shows in an error, a plan or a result."""

    endpoint: str
    api_key: str | None = None
    fetch: Fetch = http_get
    timeout: float = 60.0
    tries: int = 3
    pause: float = 1.0

    def page(self, offset: int) -> tuple[int, list[list[str | None]]]:
        """The feed's total and the page's records, as texts in field order."""
        url = self.endpoint.replace("{offset}", str(offset))
        if self.api_key:
            url += ("&" if "?" in url else "?") + f"api_key={self.api_key}"
        for left in reversed(range(self.tries)):
            try:
                status, body = self.fetch(url, self.timeout)
                problem = f"status {status}" if status != 200 else None
            except Exception as e:
                problem = f"{type(e).__name__}: {e}"
            if problem is None:
                return self._read(offset, body)
            if left:
                time.sleep(self.pause)
        # Raised outside the handler, so that no earlier error with the whole address hangs on to it.
        raise FeedError(self._hidden(f"page at {offset}: {problem}"))

    def _read(self, offset: int, body: str) -> tuple[int, list[list[str | None]]]:
        try:
            doc = decoded(body)
            total = _whole_number(doc["response"]["total"])
        except (KeyError, TypeError, ValueError):
            doc, total = None, -1
        outcome, records = document_records(doc)
        if total < 0 or (total > offset and outcome != OK):
            raise FeedError(f"page at {offset}: no records or no total in the answer")
        return total, records

    def _hidden(self, text: str) -> str:
        return text.replace(self.api_key, "***") if self.api_key else text

    def pages(self) -> list[Page]:
        """Every page of the feed, planned from its first one."""
        total, records = self.page(0)
        return planned(total, len(records))

    def read(self, page: Page, total: int) -> Iterator[tuple]:
        """The records of a page with their positions in the whole feed."""
        now, records = self.page(page.offset)
        if now != total:
            raise FeedError(f"the feed grew or shrank from {total} to {now} records while it was read")
        if len(records) != page.n_records:
            raise FeedError(f"page at {page.offset}: {len(records)} records instead of {page.n_records}")
        for k, fields in enumerate(records):
            yield (page.offset + k, *fields)


def _whole_number(text: str) -> int:
    try:
        return int(text)
    except ValueError:
        return int(float(text))


def planned(total: int, size: int) -> list[Page]:
    """The pages of ``size`` records that hold ``total`` records."""
    return [Page(offset, min(size, total - offset)) for offset in range(0, total, size)] if total else []


def _source_of(feed: PagedFeed) -> type[DataSource]:
    """A Spark data source over one feed.  The feed is part of the class, so no option shows the key."""
    class Reader(DataSourceReader):
        def __init__(self) -> None:
            # Every task gets a copy of the reader, so it holds two numbers and not the list of pages.
            self.total, records = feed.page(0)
            self.size = len(records)

        def partitions(self) -> list[InputPartition]:
            pages = planned(self.total, self.size)
            at_once = max(1, -(-len(pages) // MAX_TASKS))
            return [Pages(pages[k:k + at_once]) for k in range(0, len(pages), at_once)] or [Pages([])]

        def read(self, partition: Pages) -> Iterator[pa.RecordBatch]:
            for page in partition.pages:
                columns = zip(*feed.read(page, self.total))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_price_feed"

        def schema(self) -> str:
            return FEED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    return Source


def fetch_all_pages(spark: SparkSession, feed: PagedFeed, landing_path: str | None = None) -> DataFrame:
    """Every record of the feed once, as texts, with ``feed_pos``, its place in the feed from 0.

    The records are landed before they are returned, so later reads send no request.
    The job fails, and lands nothing, if a page cannot be read after some tries, holds
    too few or too many records, or if the feed's total changes meanwhile.  Repeated
    records stay; they have positions of their own."""
    path = landing_path or new_run_dir(spark, "feed-pages")
    spark.dataSource.register(_source_of(feed))
    spark.read.format("paged_price_feed").load().write.parquet(path)
    landed = spark.read.schema(FEED_SCHEMA).parquet(path)
    total, n = feed.page(0)[0], landed.count()
    if n != total:
        raise FeedError(f"{n} records landed, but the feed has {total}")
    return landed
