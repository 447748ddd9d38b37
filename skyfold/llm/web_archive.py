"""Web pages in WARC 1.1 archives: writing them, and reading them back whole.

Long responses are stored in segments: a first record and continuation records
that name its identifier. Reading groups the segments by that identifier, orders
them by number, checks the total length and decodes the chunked transfer
framing. Pages with equal content are stored once; the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.common import read, written
from skyfold.session import job_dir

#: Content from this size on is stored once, in bytes.
SHARED_BYTES = 1000
#: Characters of a transfer chunk and of a segment.
CHUNK_CHARS, SEGMENT_CHARS = 4096, 32_768
#: Records of one archive file at most.
FILE_RECORDS = 20_000

_ID = "<urn:page:%s>"
_CHUNKED = "Transfer-Encoding: chunked"
#: The line before a transfer chunk: its size in hex, and extensions.
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(;[^\n]*)?\r\n")


def _cut(text: Column, size: int) -> Column:
    """A text's parts of ``size`` characters; an empty text has none."""
    n = F.ceil(F.char_length(text) / size)
    return F.when(n > 0, F.transform(F.sequence(F.lit(1).cast("long"), n), lambda i: F.substr(text, ((i - 1) * size + 1).cast("int"), F.lit(size)))
                  ).otherwise(F.array().cast("array<string>"))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` (SHA-1, hex) and ``refers_to``: the largest ``page_id``
    with the same content, if that is another page and the content long enough."""
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = F.octet_length("html") >= SHARED_BYTES
    last = (pages.where(shared).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1"))
    return (pages.join(last.select("digest", "last"), "digest", "left")
            .withColumn("refers_to", F.when(F.col("last") != F.col("page_id"), F.col("last"))).drop("last"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url``, ``html`` as gzipped WARC files under ``path``.

    Null content is empty; a null address leaves its field out.
    """
    pages = with_revisits(pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")))
    identity = F.format_string(_ID, "page_id")
    framed = F.concat(F.array_join(F.transform(_cut(F.col("html"), CHUNK_CHARS), lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c, F.lit("\r\n"))), ""),
                      F.lit("0\r\n\r\n"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                     F.when(F.col("refers_to").isNull(), F.concat(F.lit(_CHUNKED + "\r\n\r\n"), framed)).otherwise(F.lit("\r\n")))
    records = (pages.select("page_id", "url", "digest", "refers_to", block.alias("block"))
               .select("*", F.octet_length("block").alias("whole"), F.posexplode(_cut(F.col("block"), SEGMENT_CHARS)).alias("at", "segment"),
                       F.ceil(F.char_length("block") / SEGMENT_CHARS).alias("n")))
    first, split = F.col("at") == 0, F.col("n") > 1
    field = lambda name, value, when=F.lit(True): F.when(when, F.concat(F.lit(f"{name}: "), value.cast("string")))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        field("WARC-Record-ID", F.when(first, identity).otherwise(F.format_string(_ID[:-1] + ":%s>", "page_id", "at"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", ""), F.col("url").isNotNull()),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        field("WARC-Refers-To", F.format_string(_ID, "refers_to"), first & F.col("refers_to").isNotNull()),
        field("WARC-Segment-Number", F.col("at") + 1, split),
        field("WARC-Segment-Origin-ID", identity, ~first),
        field("WARC-Segment-Total-Length", F.col("whole"), split & (F.col("at") == F.col("n") - 1)),
        field("Content-Type", F.lit("application/http; msgtype=response"), first),
        field("Content-Length", F.octet_length("segment")))
    # A record ends with two line breaks, which the text writer puts after each row.
    (records.select(F.concat(head, F.lit("\r\n\r\n"), F.col("segment"))).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (lower-case names) and block of each record of an open archive.

    Raises ValueError where no record can be read on: at text that is no record,
    or at one without a length. A block that ends early comes back as it is.
    """
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no record starts here")
        fields, name = {}, ""
        while (line := file.readline().decode(errors="replace").rstrip("\r\n")):
            if line[0] in " \t" and name:  # a folded line goes on with the last field
                fields[name] += " " + line.strip()
                continue
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
        yield fields, file.read(_number(fields.get("content-length", "")))


def _number(text: str) -> int:
    if not re.fullmatch("[0-9]{1,18}", text):
        raise ValueError(f"not a length: {text[:40]!r}")
    return int(text)


_RECORD = "id string, type string, digest string, refers_to string, segment int, total long, http boolean, complete boolean, block binary"
_RESPONSE = "id string, record_type string, payload_digest string, refers_to string, payload_bytes long, intact boolean, payload binary"
_ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(x.split() for x in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(x, _ARROW[t]) for x, t in zip(columns, types)], names)


class _Unpacked(io.RawIOBase):
    """A gzip file up to where it can't be unpacked any further."""

    def __init__(self, raw: io.BytesIO):
        self.file, self.broken = gzip.GzipFile(fileobj=raw), False

    def readable(self) -> bool:
        return True

    def readinto(self, room: memoryview) -> int:
        try:
            data = self.file.read1(len(room))
        except (EOFError, OSError, zlib.error):
            data, self.broken = b"", True
        room[:len(data)] = data
        return len(data)


def _rows(path: str, content: pa.Buffer) -> Iterator[tuple]:
    """The records of one archive that may belong to a response or revisit, and
    one of type ``unreadable`` if the archive breaks off."""
    raw = io.BytesIO(content)
    file = _Unpacked(raw) if content[:2] == b"\x1f\x8b" else raw
    try:
        for fields, block in parse_records(io.BufferedReader(file)):
            kind, segment = fields.get("warc-type", "").lower(), fields.get("warc-segment-number")
            if kind in ("response", "revisit") or segment is not None:
                total = fields.get("warc-segment-total-length")
                yield (fields.get("warc-segment-origin-id") or fields.get("warc-record-id"), kind, fields.get("warc-payload-digest"),
                       fields.get("warc-refers-to"), None if segment is None else _number(segment), None if total is None else _number(total),
                       fields.get("content-type", "application/http").lower().startswith("application/http"),
                       len(block) == int(fields["content-length"]), block)
        broken = getattr(file, "broken", False)
    except ValueError:
        broken = True
    if broken:
        yield path, "unreadable", None, None, None, None, False, False, b""


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, held = [], 0
            for row in _rows(path, content.as_buffer()):
                rows.append(row)
                held += len(row[-1])
                if held > 4_000_000:
                    yield _batch(rows, _RECORD)
                    rows, held = [], 0
            yield _batch(rows, _RECORD)


def _body(block: bytes) -> tuple[bytes, bool]:
    """The body of an HTTP response as it was sent, and whether it is in chunks."""
    end = re.search(rb"\r?\n\r?\n", block)
    head = block[:end.start()] if end else block
    return block[end.end():] if end else b"", bool(re.search(rb"\nTransfer-Encoding:[^\n]*\bchunked\s*(\n|$)", head, re.I))


def unchunked(body: bytes) -> bytes:
    """A body without its chunked transfer framing; ValueError if that is broken."""
    at, parts = 0, []
    while line := _CHUNK.match(body, at):
        size = int(line[1], 16)
        if not size:
            return b"".join(parts)
        at = line.end() + size + 2
        if body[at - 2:at] != b"\r\n":
            break
        parts.append(body[line.end():at - 2])
    raise ValueError("broken chunk")


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP response, without its transfer framing."""
    body, chunked = _body(block)
    return unchunked(body) if chunked else body


def agrees(stated: str | None, data: bytes) -> bool:
    """Whether a stated digest (``sha1:`` and hex or Base32, or another algorithm)
    is that of ``data``; one that can't be checked counts as right."""
    algorithm, _, value = (stated or "").rpartition(":")
    algorithm = algorithm.lower().replace("-", "") or "sha1"
    if not value or algorithm not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    found = hashlib.new(algorithm, data)
    return value.rstrip("=").lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().rstrip("=").lower())


def _sha1_hex(stated: str | None) -> str | None:
    """A stated SHA-1 in lower-case hex, null if it is none."""
    algorithm, _, value = (stated or "").rpartition(":")
    if algorithm.lower().replace("-", "") in ("", "sha1"):
        if re.fullmatch("[0-9A-Fa-f]{40}", value):
            return value.lower()
        if re.fullmatch("[A-Za-z2-7]{32}", value):
            return base64.b32decode(value.upper()).hex()
    return None


def _response(parts: list[tuple]) -> tuple | None:
    """The row of one response or revisit from its records, ordered by segment;
    None if they are part of something else."""
    segments = list({p[4]: p for p in reversed(parts)}.values())[::-1]  # a segment stored twice counts once
    identity, kind, digest, refers_to, number, _, http, _, _ = segments[0]
    if kind not in ("response", "revisit", "continuation", "unreadable"):
        return None
    block = b"".join(p[8] for p in segments)
    intact = kind in ("response", "revisit") and all(p[7] for p in segments)
    if number is not None:
        intact = intact and [p[4] for p in segments] == list(range(1, len(segments) + 1)) and segments[-1][5] == len(block)
    if kind == "continuation":  # the first segment is lost
        kind = "response"
    if not intact or kind == "revisit":
        return identity, kind, _sha1_hex(digest), refers_to, 0, intact, b""
    payload, chunked = _body(block) if http else (block, False)
    if chunked:
        # Some archives state the digest of the framed body, others store the
        # body without its framing but keep the field that announces it.
        sent = payload
        try:
            payload = unchunked(sent)
            intact = agrees(digest, payload) or agrees(digest, sent)
        except ValueError:
            intact = digest is not None and agrees(digest, sent)
    else:
        intact = agrees(digest, payload)
    if not intact:
        return identity, kind, _sha1_hex(digest), refers_to, 0, False, b""
    return identity, kind, hashlib.sha1(payload).hexdigest(), refers_to, len(payload), True, payload


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch([_response([row]) for row in zip(*(c.to_pylist() for c in batch.columns))], _RESPONSE)


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records sorted by origin and segment in, one row per response out."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, parts in groupby(rows, itemgetter(0)):
        if row := _response(list(parts)):
            yield _batch([row], _RESPONSE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit of the WARC files under ``path``.

    Returns ``id``, ``record_type``, ``payload_digest`` (SHA-1 in hex),
    ``refers_to``, ``payload_bytes``, ``intact`` and ``payload``. Records of
    other types are passed over. A response that lacks a segment, ends early, has
    another length or digest than stated, or broken framing is not ``intact`` and
    has no payload. An archive that can't be read to its end gives the records
    before that place and a row of the type ``unreadable`` with its path as ``id``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    records = files.mapInArrow(_records, _RECORD)
    # Most responses are one record; only segments need to meet.
    segments = records.where("segment is not null").repartition("id").sortWithinPartitions("id", "segment")
    return records.where("segment is null").mapInArrow(_single, _RESPONSE).unionAll(segments.mapInArrow(_assemble, _RESPONSE))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and tell what each page's
    record holds; a revisit has the size of the response that it refers to."""
    path = job_dir(spark, "llm/archives", fresh=True)
    write_archives(read(spark, tables_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)", 1).cast("long")
    found = written(read_archives(spark, path).where("intact")
                    .select(number("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                            F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to")), "archived")
    whole = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("shared"))
    revisits = found.where("record_type = 'revisit'").join(whole, "refers_to")
    return (found.where("record_type = 'response'")
            .unionByName(revisits.select("page_id", F.col("shared").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")))
