"""Write pages as WARC records and read archives back, salvaging damaged ones.

An archive is a row with its name and its bytes, as Spark's ``binaryFile`` source gives
them, so the reader takes archives from any storage that Spark reads.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 2 << 20  # an archive is closed once it holds this much; one longer record may exceed it
MIN_REVISIT_BYTES = 100
RECORD_SCHEMA = (
    "archive string, start long, end long, inner_start long, inner_end long, intact boolean, problem string, page_id long, url string, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_FEED = 1 << 16
_CUT = "truncated member"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member.  A revisit keeps the response's HTTP headers, its length among them, but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        "WARC-Type: " + ("response" if refers_to is None else "revisit"),
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _archive(part: int, count: int, records: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [f"pages-{part:05d}-{count:05d}.warc.gz"], "content": [b"".join(records)]})


def _write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, count, held, size = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        for page_id, url, html, digest, refers_to in zip(*batch.columns, strict=True):
            payload = html.as_buffer().to_pybytes() if html.is_valid else b""
            held.append(_record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py()))
            size += len(held[-1])
            if size >= ARCHIVE_BYTES:
                yield _archive(part, count, held)
                count, held, size = count + 1, [], 0
    if held:
        yield _archive(part, count, held)


def write_warc(pages: DataFrame) -> DataFrame:
    """Pack pages (page_id, url, html) into gzipped WARC archives: path, content.

    Of equal payloads of at least 100 bytes the page with the smallest id becomes a
    response and the others revisit it.  A null html is an empty payload; a null url
    leaves the target out.  Page ids must be unique, as record ids are.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("length"))
    first = known.filter(F.col("length") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    later = known.join(first.filter("n > 1"), "digest").filter("page_id > first").select("page_id", F.col("first").alias("refers_to"))
    rows = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest")).join(later, "page_id", "left")
    return rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(_write_archives, "path string, content binary")


def _unpack(archive: memoryview, start: int) -> tuple[bytes, int, str]:
    """Unpack the gzip member at ``start``: its data, where it ends, and what is wrong with it.

    Of a damaged member the data are all that comes before the damage, and the end is where
    the damage shows.
    """
    unpacker, at, data = zlib.decompressobj(31), start, []
    while not unpacker.eof:
        piece = archive[at : at + _FEED]
        if not piece:
            return b"".join(data), at, _CUT
        before = unpacker.copy()
        try:
            data.append(unpacker.decompress(piece))
        except zlib.error as error:
            try:
                for i in range(len(piece)):
                    data.append(before.decompress(piece[i : i + 1]))
                    at += 1
            except zlib.error:
                pass
            return b"".join(data), at, str(error)
        at += len(piece)
    return b"".join(data), at - len(unpacker.unused_data), ""


def _parse(data: bytes, start: int, proven: bool = False) -> tuple[dict, int]:
    """Read the record at ``start`` and check its length, end mark and digest.  ``proven``: it must have a digest."""
    head_end = data.find(b"\r\n\r\n", start)
    if not data.startswith(b"WARC/1.", start) or head_end < 0:
        raise ValueError("no record header")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, mark, v in (line.partition(":") for line in lines) if mark}
    block_start = head_end + 4
    block_end = block_start + int(fields["content-length"])
    if block_end < block_start or data[block_end : block_end + 4] != b"\r\n\r\n":
        raise ValueError("wrong record length")
    block = data[block_start:block_end]
    kind, _, digest = fields.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and digest != hashlib.sha256(block).hexdigest():
        raise ValueError("wrong block digest")
    if kind == "sha1" and digest != base64.b32encode(hashlib.sha1(block).digest()).decode():
        raise ValueError("wrong block digest")
    if proven and kind not in ("sha256", "sha1"):
        raise ValueError("no block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    page = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    revisit = fields.get("warc-type") == "revisit"
    return {
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": page("warc-refers-to"),
        "payload_bytes": int(length[1]) if revisit and length else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }, block_end + 4


def _unpacked_records(data: bytes, proven: bool) -> Iterator[dict]:
    """The records of a member's data one after another, and the gaps between them."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            record, end = _parse(data, at, proven)
        except (ValueError, KeyError) as error:
            gap, problem = (at, str(error)) if gap is None else (gap, problem)
            found = data.find(b"WARC/1.", at + 1)
            at = found if found >= 0 else len(data)
            continue
        if gap is not None:
            yield {"inner_start": gap, "inner_end": at, "problem": problem}
            gap = None
        yield {"inner_start": at, "inner_end": end, **record}
        at = end
    if gap is not None:
        yield {"inner_start": gap, "inner_end": len(data), "problem": problem}


def salvage(archive: bytes) -> Iterator[dict]:
    """Yield an archive's sound records and the byte ranges given up.

    After a failed check the search goes on at the next gzip member or version line, so
    one damaged record costs no other.  A gap is a row with a problem and no page.

    A gzip member may hold any number of records.  A record or gap inside a sound member
    has the member's ``start`` and ``end``, and its place in the unpacked data as
    ``inner_start`` and ``inner_end``.  A damaged member is a gap, but where the damage can
    be located, its other readable records are recovered if their own digests prove them.
    They are not ``intact``, since no checksum covers their headers.
    """
    view, at, gap, problem, unpacked = memoryview(archive), 0, None, "", 0
    while at < len(archive):
        rows: Iterable[dict] = ()
        try:
            if archive.startswith(b"\x1f\x8b", at):
                data, end, fault = _unpack(view, at)
                if fault:
                    # If all records pass, the damage is in one of their headers, and none can be trusted.
                    if fault == _CUT or any("problem" in row for row in _unpacked_records(data, proven=True)):
                        for row in _unpacked_records(data, proven=True):
                            if "problem" not in row:
                                yield {"start": at, "end": end, "intact": False, **row}
                    unpacked = max(unpacked, end)
                    raise ValueError(fault)
                rows = _unpacked_records(data, proven=False)
            else:
                record, end = _parse(archive, at)
                rows = [record]
        except (ValueError, KeyError) as error:
            gap, problem = (at, str(error)) if gap is None else (gap, problem)
            # Version lines in bytes that were unpacked have been looked at.
            starts = (m.start() for m in _NEXT.finditer(archive, at + 1) if m[0].startswith(b"\x1f") or m.start() >= unpacked)
            at = next(starts, len(archive))
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        for row in rows:
            yield {"start": at, "end": end, **({} if "problem" in row else {"intact": True}), **row}
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(archive), "problem": problem}


_ARROW_SCHEMA = pa.schema(
    [
        (name, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[kind])
        for name, kind in (column.split() for column in RECORD_SCHEMA.split(", "))
    ]
)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            rows, size = [], 0
            for row in salvage(content.as_buffer().to_pybytes()):
                rows.append({"archive": path.as_py(), **row})
                size += len(row.get("payload") or b"")
                if size >= 4 * ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def read_warc(archives: DataFrame) -> DataFrame:
    """Read archives (path, content): a row per record, and one per quarantined gap with its ``problem``."""
    return archives.select("path", "content").mapInArrow(_read_archives, RECORD_SCHEMA)
