import base64
import gzip
import hashlib
import io

import pytest

from skyfold.llm.web_archive import archived_pages, parse_records, payload_of, read_archives, write_archives


def test_pages_come_back_whole(spark, tmp_path):
    long = "<p>é WARC/1.1\r\n\r\n0\r\n\r\n" * 9000
    pages = {1: None, 2: "", 3: "short", 4: "short", 5: long, 6: long + "x", 7: long, 8: "a" * 1000, 9: "a" * 1000, 10: "\r\n\r\n"}
    df = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}\r\nq", h, 1) for i, h in pages.items()], "page_id long, url string, html string, digest int")
    df.write.parquet(str(tmp_path / "pages.parquet"))
    last = {h: i for i, h in pages.items() if h and len(h.encode()) >= 1000}
    want = set()
    for i, html in pages.items():
        data = (html or "").encode()
        other = last.get(html, i)
        want.add((i, len(data), hashlib.sha1(data).hexdigest(), "response" if other == i else "revisit", None if other == i else other))
    assert {tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()} == want
    write_archives(df, str(tmp_path / "archives"))
    kept = {r.id: bytes(r.payload).decode() for r in read_archives(spark, str(tmp_path / "archives")).collect() if r.record_type == "response"}
    assert kept["<urn:page:7>"] == long and kept["<urn:page:10>"] == "\r\n\r\n"


def test_lost_segments_are_noticed(spark, tmp_path):
    # A broken archive made up for the test: the second of three segments is missing.
    record = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <a{}>\r\nWARC-Segment-Number: {}\r\n{}Content-Length: 4\r\n\r\nabcd\r\n\r\n"
    text = record.format("response", "", 1, "") + record.format("continuation", "3", 3, "WARC-Segment-Origin-ID: <a>\r\nWARC-Segment-Total-Length: 12\r\n")
    (tmp_path / "one.warc").write_bytes(text.encode())
    assert [(r.id, r.intact, r.payload_bytes) for r in read_archives(spark, str(tmp_path)).collect()] == [("<a>", False, 0)]
    assert len(list(parse_records(io.BytesIO(text.encode())))) == 2


def test_chunks_are_joined():
    assert payload_of(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=1\r\nabc\r\n1\r\nd\r\n0\r\n\r\n") == b"abcd"
    assert payload_of(b"HTTP/1.1 200 OK\r\n\r\n3\r\n") == b"3\r\n"
    with pytest.raises(ValueError):
        payload_of(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n-5\r\nabc\r\n0\r\n\r\n")


def record(kind: str, name: str, block: bytes, *fields: str, length: int | None = None) -> bytes:
    head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *fields, f"Content-Length: {len(block) if length is None else length}"])
    return head.encode("latin-1") + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # Archives made up for the test, as several crawlers would write them.
    sha1 = lambda data: "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    plain, chunked = b"HTTP/1.1 200 OK\r\n\r\n", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    http = "Content-Type: application/http; msgtype=response"
    records = [
        record("warcinfo", "info", b"software: x"),
        record("request", "asked", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        record("response", "base32", plain + b"abc", http, sha1(b"abc")),
        record("response", "wrong", plain + b"abc", http, sha1(b"abd")),
        record("response", "framed", chunked + b"3\r\nabc\r\n0\r\n\r\n", http, sha1(b"3\r\nabc\r\n0\r\n\r\n")),
        record("response", "unframed", chunked + b"abcd", http, sha1(b"abcd")),
        record("response", "name", b"1.2.3.4", "Content-Type: text/dns"),
        record("response", "latin", plain + b"\xe9", "WARC-Target-URI: http://x/\xe9", "X-Folded: a\r\n b"),
        record("revisit", "again", b"HTTP/1.1 200 OK\r\n\r\n", sha1(b"abc"), "WARC-Refers-To: <base32>"),
        record("request", "long", b"GET /", "WARC-Segment-Number: 1"),
        record("continuation", "long2", b"x", "WARC-Segment-Origin-ID: <long>", "WARC-Segment-Number: 2", "WARC-Segment-Total-Length: 6"),
        record("response", "first only", plain + b"abc", "WARC-Segment-Number: 1"),
    ]
    whole = b"".join(map(gzip.compress, records))
    (tmp_path / "whole.warc.gz").write_bytes(whole)
    (tmp_path / "short.warc").write_bytes(record("response", "short", plain + b"abc", length=1000))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record("response", "before", plain + b"z")) + whole[:40])
    (tmp_path / "lengthless.warc").write_bytes(record("response", "kept", plain + b"y") + b"WARC/1.0\r\nWARC-Type: response\r\n\r\nabc")
    (tmp_path / "page.html").write_bytes(b"<html>")
    (tmp_path / "empty.warc").write_bytes(b"")
    found = {r.id.rsplit("/")[-1].strip("<>"): r for r in read_archives(spark, str(tmp_path)).collect()}
    payloads = {"base32": b"abc", "framed": b"abc", "unframed": b"abcd", "name": b"1.2.3.4", "latin": b"\xe9", "before": b"z", "kept": b"y"}
    assert {name: bytes(r.payload) for name, r in found.items() if r.intact and r.record_type == "response"} == payloads
    assert {name for name, r in found.items() if not r.intact and r.record_type == "response"} == {"wrong", "short", "first only"}
    assert {name for name, r in found.items() if r.record_type == "unreadable"} == {"cut.warc.gz", "lengthless.warc", "page.html"}
    assert (found["again"].intact, found["again"].payload_digest, found["again"].refers_to) == (True, hashlib.sha1(b"abc").hexdigest(), "<base32>")


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
