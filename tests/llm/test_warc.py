"""Web archives: exact round trips, and archives in the forms that other tools write. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.errors import PySparkException

from flowrank.llm import warc

PAGE = "page_id long, url string, html string, record_type string, salt int"


def written(spark, pages: list[tuple], path: str) -> dict:
    df = spark.createDataFrame([(*p, "x", 7) for p in pages], PAGE).repartition(3)
    warc.write_pages(df, path, salts=2)
    return warc.read_archives(spark, path).where("record_type <> 'warcinfo'").collect()


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, tmp_path):
    long, short = "é\r\n\r\nWARC/1.1\r\n" * 20, "short"
    pages = [(5, "http://a/", long), (3, "http://b/?q=ä", long), (9, None, long), (1, "http://c/", short),
             (2, "http://d/\r\nWARC-Type: x", short), (4, "http://e/", None), (6, "", ""), (7, "u", "z" * 300_000)]
    rows = {r.record_id: r for r in written(spark, pages, str(tmp_path / "a"))}
    assert len(rows) == len(pages)
    for page_id, url, html in pages:
        r = rows[f"<urn:page:{page_id}>"]
        data = (html or "").encode()
        assert r.target_uri == (None if url is None else " ".join(url.splitlines()))
        assert r.payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
        assert int(r.http_headers["content-length"]) == len(data)
        again = page_id in (5, 9)
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:3>") if again else ("response", None))
        assert bytes(r.payload) == (b"" if again else data)


def test_repeated_pages_and_pages_without_id(spark, tmp_path):
    text = "t" * 100
    got = written(spark, [(1, "u", text), (1, "u", text), (2, "u", text), (None, "u", text), (None, "v", "w" * 100)],
                  str(tmp_path / "a"))
    assert sorted((r.record_id, r.record_type) for r in got) == [
        ("<urn:page:1>", "response"), ("<urn:page:1>", "response"), ("<urn:page:2>", "revisit"),
        ("<urn:page:>", "response"), ("<urn:page:>", "revisit")]


def test_no_pages(spark, tmp_path):
    assert written(spark, [], str(tmp_path / "a")) == []


def test_archived_pages_restates_every_page(spark, tmp_path):
    text = "same " * 40
    pages = [(i, "u", text if i % 3 else f"{i}") for i in range(1, 30)] + [(-4, "u", None)]
    spark.createDataFrame([(*p, "x", 1) for p in pages], PAGE).write.parquet(str(tmp_path / "pages.parquet"))
    got = {tuple(r) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {
        (i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
         "revisit" if h == text and i != 1 else "response", 1 if h == text and i != 1 else None) for i, _, h in pages}


def record(kind: str, block: bytes, content: str = "text/plain", uri: str = "http://x/") -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-target-uri: {uri}\r\nContent-Type: {content}\r\n"
            f"X-Folded: one\r\n two\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_tools(spark, tmp_path, packed):
    body = b"some text " * 3000
    chunked = b"%x;note=1\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (9, body[:9], len(body) - 9, body[9:])
    parts = [
        record("warcinfo", b"software: x"), record("metadata", b""),
        record("response", http(body), "application/http; msgtype=response"),
        record("response", http(chunked, "Transfer-Encoding: chunked"), "application/http"),
        record("response", http(gzip.compress(body), "Content-Encoding: gzip"), "application/http"),
        record("response", http(zlib.compress(body), "Content-Encoding: deflate"), "application/http")]
    (tmp_path / ("a.warc.gz" if packed else "a.warc")).write_bytes(
        b"".join(gzip.compress(p) if packed else p for p in parts))
    (tmp_path / "notes.txt").write_text("no archive")
    got = warc.read_archives(spark, str(tmp_path)).collect()
    assert [r.record_type for r in got] == ["warcinfo", "metadata"] + ["response"] * 4
    assert [bytes(r.payload) for r in got] == [b"software: x", b""] + [body] * 4
    assert got[0].headers["x-folded"] == "one two" and got[0].record_id is None


def test_conditions_are_decided_from_headers(spark, tmp_path):
    # The payload of the second record can't be decoded, so reading it would fail.
    broken = record("response", http(b"no gzip", "Content-Encoding: gzip"), "application/http", "http://bad/")
    (tmp_path / "a.warc").write_bytes(record("resource", b"text") + broken + record("resource", b"more", uri="http://y/"))
    for only, n in [({"record_type": ["resource"]}, 2), ({"record_type": ["resource", "x"]}, 2),
                    ({"target_uri": ["http://y*"]}, 1), ({"X-Folded": ["one two"], "target_uri": ["http://x/"]}, 1),
                    ({"refers_to": ["*"]}, 0), ({"record_type": []}, 0)]:
        assert len(warc.read_archives(spark, str(tmp_path), only=only).collect()) == n, only
    df = warc.read_archives(spark, str(tmp_path), ["target_uri", "record_type"])
    assert [df.where("record_type = 'resource'").count(), df.count()] == [2, 3]
    with pytest.raises(PySparkException):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_members_with_a_stated_length_are_not_inflated():
    first = bytearray(warc._record({"WARC-Type": "a"}, random.Random(1).randbytes(100_000)))
    first[-400:-100] = bytes(300)
    data = bytes(first) + warc._record({"WARC-Type": "b"}, b"text")
    assert [p for *_, p in warc.records(io.BytesIO(data), lambda h: h["warc-type"] == "b")] == [b"text"]


def test_files_without_an_entry_in_the_list_are_not_read(spark, tmp_path):
    written(spark, [(1, "u", "text")], str(tmp_path / "a"))
    (tmp_path / "a" / "left-over.warc").write_bytes(record("resource", b"text"))
    assert warc.read_archives(spark, str(tmp_path / "a"), ["record_type"]).where("record_type = 'resource'").count() == 0


def test_files_are_planned_by_size(tmp_path):
    for i, size in enumerate([10, 10, 50, 10, 10]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    reader = warc.WarcReader(str(tmp_path), None, 30, {})
    assert [len(p.paths) for p in reader.partitions()] == [2, 1, 2]


@pytest.mark.parametrize("data", [b"no archive\r\n", record("a", b"x" * 500)[:-100],
                                  warc._record({"WARC-Type": "a"}, b"text")[:40]])
def test_damaged_archives_are_an_error(data):
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(data)))
