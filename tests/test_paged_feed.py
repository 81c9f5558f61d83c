"""Reading a made-up feed page by page: whole results, retried requests, and failures that must show."""

import json
import os

import pytest
from pyspark import cloudpickle

from petrolens.sources import paged_feed
from petrolens.sources.paged_feed import FeedError, PagedFeed, fetch_all_pages

KEY = "made-up-key-42"


def _feed(scratch, n_records=23, size=5, failures=(), **changes):
    """A feed of numbered records.  ``failures`` are pages that fail at their first request."""
    def fetch(url, timeout):
        assert url.endswith(f"api_key={KEY}")
        offset = int(url.split("offset=")[1].split("&")[0])
        tried = os.path.join(scratch, f"tried-{offset}")
        if offset in failures and not os.path.exists(tried):
            open(tried, "w").close()
            raise OSError(f"cannot reach {url}")
        data = [{"period": f"day {k}", "value": k / 2} for k in range(offset, min(n_records, offset + size))]
        status, total, data = changes.get(f"page{offset}", lambda data: (200, n_records, data))(data)
        return status, json.dumps({"response": {"total": total, "data": data}})

    return PagedFeed("https://feed.invalid/prices?offset={offset}", KEY, fetch, pause=0.0)


@pytest.mark.parametrize("n_records", [0, 1, 5, 23])
def test_every_position_comes_once(spark, scratch, n_records):
    found = fetch_all_pages(spark, _feed(scratch, n_records, failures=(0, 10)), os.path.join(scratch, "landed"))
    rows = sorted((r.feed_pos, r.period, r.value, r.units) for r in found.collect())
    assert rows == [(k, f"day {k}", str(k / 2), None) for k in range(n_records)]


def test_a_lost_task_repeats_its_page_only(scratch):
    feed = _feed(scratch)
    page = feed.pages()[2]
    assert list(feed.read(page, 23)) == list(feed.read(page, 23))
    assert [row[0] for row in feed.read(page, 23)] == [10, 11, 12, 13, 14]


@pytest.mark.parametrize("change,said", [
    (lambda data: (500, 23, data), "status 500"),
    (lambda data: (200, 23, data[:-1]), "4 records instead of 5"),
    (lambda data: (200, 23, []), "no records"),
    (lambda data: (200, 24, data), "grew or shrank"),
    (lambda data: (200, None, data), "no total"),
])
def test_a_page_that_is_not_whole_fails_the_job(spark, scratch, change, said):
    landing = os.path.join(scratch, "landed")
    with pytest.raises(Exception, match=said) as e:
        fetch_all_pages(spark, _feed(scratch, page10=change), landing)
    assert KEY not in str(e.value)
    assert not os.path.exists(os.path.join(landing, "_SUCCESS"))


def test_errors_hide_the_key():
    def fetch(url, timeout):
        raise OSError(f"cannot reach {url}")

    with pytest.raises(FeedError) as e:
        PagedFeed("https://feed.invalid/{offset}", KEY, fetch, tries=2, pause=0.0).page(0)
    assert KEY not in str(e.value) and "***" in str(e.value)
    assert e.value.__context__ is None and KEY not in repr(e.value)


def test_a_longer_feed_gives_no_larger_reader_and_a_bounded_number_of_tasks(scratch, monkeypatch):
    monkeypatch.setattr(paged_feed, "MAX_TASKS", 4)
    readers = [paged_feed._source_of(_feed(scratch, n))({}).reader(None) for n in (10, 9_998)]
    short, long = (len(cloudpickle.dumps(vars(reader))) for reader in readers)
    assert long <= short + 8
    tasks = readers[1].partitions()
    assert len(tasks) == 4
    assert [(p.offset, p.n_records) for task in tasks for p in task.pages] == [(k, min(5, 9_998 - k)) for k in range(0, 9_998, 5)]


def test_tasks_with_several_pages_return_every_record(spark, scratch, monkeypatch):
    monkeypatch.setattr(paged_feed, "MAX_TASKS", 2)
    found = fetch_all_pages(spark, _feed(scratch, 23), os.path.join(scratch, "landed"))
    assert sorted((r.feed_pos, r.period) for r in found.collect()) == [(k, f"day {k}") for k in range(23)]
