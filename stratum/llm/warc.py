"""Web archives: one gzip member per WARC record, written and read in parallel.

Pages with equal payloads are stored once; the others become ``revisit`` records
that refer to it.  An archive has no index, so readers split it by byte ranges:
a task looks for the gzip magic number in its range, takes a place for a record
if it decompresses to a WARC header, and reads every record that starts in the
range, to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.blocks import shared_file, stage
from stratum.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
READ_BYTES, FEED_BYTES = 1 << 20, 1 << 14
PAGE = re.compile(rb"<urn:page:(-?\d+)>")
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to``, a revisit that leaves the payload out."""
    name = f"page:{page_id}" if page_id is not None else f"uuid:{uuid.uuid4()}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + http + payload + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> tuple:
    """A record's fields, in the order of ``RECORDS``; a response is held against its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = block[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    if kind == "response" and (size != len(payload) or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload of {fields[b'WARC-Record-ID'].decode()}")
    number = lambda name: int(m[1]) if (m := PAGE.fullmatch(fields.get(name, b""))) else None
    url = fields.get(b"WARC-Target-URI")
    url = url and re.sub(rb"%([01][0-9A-F]|2[05]|7F)", lambda m: bytes([int(m[1], 16)]), url).decode()
    return number(b"WARC-Record-ID"), url, kind, number(b"WARC-Refers-To"), digest, size, payload if kind == "response" else None


def records_from(file, start: int, end: int) -> Iterator[bytes]:
    """The records of an archive that start in ``[start, end)``."""
    at = base = start
    data = memoryview(file.read_at(READ_BYTES, base))
    while at < end:
        if at - base + len(MAGIC) > len(data):
            base, data = at, memoryview(file.read_at(READ_BYTES, at))
            if len(data) < len(MAGIC):
                return
        found = data.obj.find(MAGIC, at - base)
        if found < 0:
            at = base + len(data) - len(MAGIC) + 1
            continue
        at = base + found
        if at >= end:
            return
        unpacker, parts, fed, valid = zlib.decompressobj(31), [], at, False
        try:
            while not unpacker.eof:
                if fed >= base + len(data):
                    base, data = fed, memoryview(file.read_at(READ_BYTES, fed))
                    if not len(data):
                        break
                piece = data[fed - base : fed - base + FEED_BYTES]
                parts.append(unpacker.decompress(piece))
                fed += len(piece)
                if not valid and (head := b"".join(parts)[:5]) != b"WARC/"[: len(head)]:
                    break  # another gzip member, or bytes that only look like one
                valid = valid or len(head) == 5
        except zlib.error:
            valid = False
        if valid and not unpacker.eof:
            raise ValueError(f"the record at byte {at} is cut off")
        if valid:
            yield b"".join(parts)
            at = fed - len(unpacker.unused_data)
        else:
            at += 1
        if at < base:
            base, data = at, memoryview(file.read_at(READ_BYTES, at))


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page; one row per archive with its path, size and number of records.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id is stored and the others refer to it.  A null html is an
    empty payload; a null url leaves the header out.  Pages without an id refer
    to others but are never referred to.  Rows that repeat the stored page's id
    are stored as well.  No rows give no archives.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("html"), F.sha1(payload).alias("digest"))
    # Only payloads that stand more than once; counts are made before the shuffle.
    repeated = pages.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1 and stored is not null").select("digest", "stored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for page_id, url, html, digest, stored in zip(*batch.columns):
                out = out or shared_file(path, write=True)
                page_id, stored = page_id.as_py(), stored.as_py()
                record = warc_record(page_id, url.as_py(), html.as_py().encode(), base64.b32encode(bytes.fromhex(digest.as_py())).decode(), None if stored == page_id else stored, date)
                out.write(record)
                size, count = size + len(record), count + 1
        if out:
            out.close()
            yield pa.record_batch([[path], [size], [count]], names=["path", "size", "records"])

    joined = pages.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", "stored")
    return stage(joined.mapInArrow(run, "path string, size bigint, records bigint"), "archives")


def read_archives(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """The records of archives listed by ``path`` and ``size``, read in ranges of ``split_bytes``.

    A revisit has no payload; its digest and size are those of the full payload.
    """
    begin = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)))
    tasks = archives.select("path", begin.alias("start")).repartition(archives.sparkSession.sparkContext.defaultParallelism * 4)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p, s) for batch in batches for p, s in zip(*map(pa.Array.to_pylist, batch.columns))):
            rows, size = [], 0
            for record in records_from(shared_file(path), start, start + split_bytes):
                rows.append(parse_record(record))
                size += len(record)
                if size > 8 << 20:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return tasks.mapInArrow(run, RECORDS)
