"""Web archives written with an index, and read through it.

Writing yields one index row per record: file, offset, length, URL and payload
digest. Readers select index rows first; nearby byte ranges of a file are then
fetched together and only the selected records are decompressed.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import open_location, store
from spendlens.session import new_workspace, ship_package

MIN_SHARED_BYTES = 100
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
TASK_BYTES = 32 << 20  # compressed records read by one task
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "path string, offset long, length long, url string, payload_digest string, page_id long"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    value = record_id.rstrip(">").rsplit(":", 1)[1]
    return None if value == "none" else int(value)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                  date: str) -> bytes:
    """One gzip member holding a response record, or a revisit record when ``refers_to`` is set."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    # Control characters and blanks in a URL would end the header line.
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    return gzip.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:] if x)


def decode_record(member: bytes) -> dict:
    """The fields of one record; a response's digest and length are taken from its payload."""
    import hashlib

    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = warc["WARC-Type"] == "revisit"
    stated = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    digest = stated if revisit else hashlib.sha256(payload).hexdigest()
    if digest != stated:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    return {"page_id": _page_id(warc["WARC-Record-ID"]), "url": warc["WARC-Target-URI"],
            "payload_bytes": int(_headers(http)["Content-Length"]) if revisit else len(payload),
            "payload_digest": digest, "record_type": warc["WARC-Type"],
            "refers_to": _page_id(warc["WARC-Refers-To"]) if revisit else None,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the stored index.

    Of equal payloads of at least 100 bytes, the one with the smallest page id
    is a response and the others revisit it; every smaller payload is a
    response. A NULL html is an empty payload. Rows with a NULL id, and
    repeats of the first page's own id, are responses.
    """
    ship_package(pages.sparkSession)
    folder = f"{new_workspace(pages.sparkSession, 'warc')}/archives"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.sha2(payload, 256)
    # Stored first, so that the join below may split a digest shared by very many pages.
    firsts = store(
        pages.where((F.octet_length("html") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
        .groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first"), "warc-firsts")
    records = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), digest.alias("digest"))
               .join(firsts, "digest", "left")
               .select("page_id", "url", "payload", "digest",
                       F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                            ("payload_digest", pa.string()), ("page_id", pa.int64())])
        fs, root = open_location(folder)
        name, sink, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if sink is None and batch.num_rows:
                fs.create_dir(root, recursive=True)
                sink = fs.open_output_stream(f"{root}/{name}", compression=None)
            index = []
            for r in batch.to_pylist():
                member = encode_record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date)
                sink.write(member)
                index.append({"path": f"{folder}/{name}", "offset": offset, "length": len(member), "url": r["url"],
                              "payload_digest": r["digest"], "page_id": r["page_id"]})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(index, schema=schema)
        if sink is not None:
            sink.close()

    return store(records.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def coalesce_ranges(ranges: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join (path, offset, length) in order into (path, start, end, members) reads of nearby records."""
    path, start, end, members = None, 0, 0, []
    for p, offset, length in ranges:
        if members and (p != path or offset - end > MAX_GAP or offset + length - start > MAX_READ):
            yield path, start, end, members
            members = []
        if not members:
            path, start = p, offset
        members.append((offset, length))
        end = offset + length
    if members:
        yield path, start, end, members


def read_records(selected: DataFrame) -> DataFrame:
    """The records of the selected index rows.

    Index rows are small beside the records they point to, so the number of
    reading tasks follows from the files and bytes selected; a large file is
    read by several tasks.
    """
    ship_package(selected.sparkSession)
    files, size = selected.agg(F.count_distinct("path"), F.sum("length")).first()
    tasks = max(1, files, (size or 0) // TASK_BYTES)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        ranges = ((r["path"], r["offset"], r["length"]) for b in batches for r in b.to_pylist())
        held, source = None, None
        for path, start, end, members in coalesce_ranges(ranges):
            if path != held:
                if source is not None:
                    source.close()
                fs, at = open_location(path)
                held, source = path, fs.open_input_file(at)
            data = source.read_at(end - start, start)
            yield pa.RecordBatch.from_pylist([decode_record(data[o - start:o - start + n]) for o, n in members],
                                             schema=schema)
        if source is not None:
            source.close()

    return (selected.select("path", "offset", "length").repartitionByRange(tasks, "path", "offset")
            .sortWithinPartitions("path", "offset")
            .mapInArrow(read, RECORD_SCHEMA))
