import base64
import gzip
import hashlib
import io
import os

from pyspark.sql import functions as F

from petrolens.llm.warc import archived_pages, page_records, read_records, read_warc, write_warc


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, scratch):
    rows = [(1, "http://a", "<p>é</p>"), (7, "http://b\r\nX: y", "<p>é</p>"), (3, None, ""), (4, "u", None), (5, "v", "z" * 300_000),
            (None, "w", "<p>é</p>"), (7, "http://b", "<p>é</p>")]
    folder = os.path.join(scratch, "archive")
    write_warc(page_records(spark.createDataFrame(rows, "page_id long, url string, html string")), folder)
    found = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload))
             for r in read_warc(spark, folder, payload=True).collect()}

    def row(i, html, latest):
        data = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        own = i == latest
        return (f"<urn:page:{i or ''}>", "response" if own else "revisit", None if own else f"<urn:page:{latest}>", len(data), digest,
                data if own else None)

    latest = {"<p>é</p>": 7, "": 4, None: 4}
    assert {x[:5] + (x[5] or None,) for x in found} == {
        x[:5] + (x[5] or None,) for x in (row(i, h, latest.get(h, i)) for i, _, h in rows)}


def test_a_damaged_payload_shows(spark, scratch, monkeypatch):
    pages = spark.createDataFrame([(1, "u", "whole"), (2, "v", "whole"), (3, "w", "")], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    # The payload is cut on purpose, after its size and digest were taken.
    monkeypatch.setattr("petrolens.llm.warc.page_records", lambda pages: page_records(pages).withColumn("payload", F.expr("substring(payload, 1, 3)")))
    found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in archived_pages(spark, scratch).collect()}
    assert found == {k: (n, base64.b32encode(hashlib.sha1(data).digest()).decode())
                     for k, n, data in ((1, 5, b"whole"), (2, 3, b"who"), (3, 0, b""))}


def test_header_conditions_reach_the_reader(spark, scratch):
    folder = os.path.join(scratch, "archive")
    pages = spark.createDataFrame([(1, "u", "a"), (2, "v", "a"), (3, "w", "b")], "page_id long, url string, html string")
    write_warc(page_records(pages), folder)
    revisits = read_warc(spark, folder).where("record_type = 'revisit'")
    assert [r.target_uri for r in revisits.collect()] == ["u"]
    assert "Filter" not in revisits._jdf.queryExecution().executedPlan().toString().split("BatchScan")[0]
    assert read_warc(spark, folder).where("record_type = 'response' and payload_bytes > 5").count() == 0


def test_archives_of_other_writers():
    def record(kind, body):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"

    records = [record("warcinfo", b"software: x\r\n"), record("metadata", os.urandom(100_000)), record("resource", b"last")]
    for data in (b"".join(records), b"".join(map(gzip.compress, records))):
        found = list(read_records(io.BytesIO(data), len(data), lambda h: h["warc-type"] != "metadata", True))
        assert [(r[0], r[-1]) for r in found] == [("warcinfo", b"software: x\r\n"), ("resource", b"last")]
