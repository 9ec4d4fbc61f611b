"""Pages survive being archived, whatever their payload looks like."""

from __future__ import annotations

import hashlib

import pytest

from tallyhouse.llm import common, warc
from tallyhouse.llm.warc import MAGIC, read_archives, write_archives

LONG = "<p>é</p>" * 40
# A made-up payload that holds a whole record, so its magic must not be taken for one.
NESTED = f"{LONG}\r\n\r\n{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{MAGIC}x{LONG}"
ROWS = [
    (1, "http://a/", LONG), (2, None, None), (3, "http://b/\r\nWARC-Type: x", ""), (4, "c", "short"), (5, "d", "short"), (6, "e", NESTED),
    (7, "e", NESTED + "!"), (8, "f", MAGIC), (9, "g", MAGIC * 30), (10, "h", "\r\n\r\n" * 50), (-3, "i", LONG), (12, "j", LONG), (12, "j", LONG),
    (13, "k", "x" * 200_000), (14, "l", NESTED), *((100 + i, "m", f"{i} {LONG * (i % 9)}") for i in range(300)),
]


def expected():
    first = {}
    for page, _, html in ROWS:
        if len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    out = []
    for page, _, html in ROWS:
        data = (html or "").encode()
        refers = first.get(html) if first.get(html, page) != page else None
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers is not None else "response", refers))
    return sorted(out, key=repr)


@pytest.mark.parametrize("split, broadcast", [("128m", 1000), ("3000", 0)])
def test_round_trip(spark, tmp_path, monkeypatch, split, broadcast):
    monkeypatch.setattr(warc, "small", lambda df: common.small(df, broadcast))
    pages = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, digest string")
    folder = str(tmp_path / "archives")
    write_archives(pages.coalesce(2), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(map(tuple, got), key=repr) == expected()


def test_no_pages_and_a_page_without_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", LONG), (4, "u", LONG)], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"))
    got = {r.page_id: (r.record_type, r.refers_to) for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert got == {4: ("response", None), None: ("revisit", 4)}
    write_archives(pages.limit(0), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up records as other programs write them.
    def record(version, kind, name, content_type, block, more=""):
        head = f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Type: {content_type}\r\n{more}"
        return f"{head}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    http = "application/http; msgtype=response"
    body = (
        record("1.0", "warcinfo", "a", "application/warc-fields", "software: none\r\n\r\nx")
        + record("1.0", "response", "b", http, "HTTP/1.1 200 OK\r\ncontent-length: 99\r\n\r\nWARC/1.0 page", "WARC-Target-URI: http://b/\r\n")
        + record("1.1", "metadata", "c", "text/plain", "")
    )
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "a.warc").write_bytes(body.encode())
    got = {r.record_id: (r.record_type, r.url, r.payload_bytes, r.page_id) for r in read_archives(spark, str(tmp_path / "good")).collect()}
    assert got == {
        "urn:uuid:a": ("warcinfo", None, 19, None), "urn:uuid:b": ("response", "http://b/", 13, None), "urn:uuid:c": ("metadata", None, 0, None),
    }
    (tmp_path / "good" / "b.warc").write_bytes(b"something else\r\n" + body.encode())
    with pytest.raises(Exception, match="no WARC record at its start"):
        read_archives(spark, str(tmp_path / "good")).collect()
