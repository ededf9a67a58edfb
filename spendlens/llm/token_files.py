"""Token-id files that are read document by document.

A file is a row of independent Zstandard frames, each with the ids of some
whole documents, then a skippable frame with the document index and, last,
the seek table of the public Zstandard seekable format: sizes and a checksum
per frame. A reader takes the tail, then decompresses only the frames that
hold the documents it wants; any Zstandard tool can decompress the whole.

Documents lie in ascending order of their id, NULL ids first, within and
across files. A NULL text is an empty document: it holds only the end id.
Repeated ids are kept as separate documents in unspecified mutual order.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import open_location, store
from spendlens.llm.tokens import encoder
from spendlens.session import new_workspace, ship_package

SEEK_MAGIC, SEEK_END_MAGIC, INDEX_MAGIC = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
CHECKSUMS = 0x80
FRAME_BYTES = 1 << 20
TAIL_BYTES = 1 << 16

FILE_SCHEMA = "path string, first_id long, n_documents long, n_tokens long"
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class TokenFileWriter:
    """Writes one token file to an open binary stream."""

    def __init__(self, sink, id_bytes: int, frame_bytes: int = FRAME_BYTES):
        import zstandard

        self.sink, self.id_bytes, self.frame_bytes = sink, id_bytes, frame_bytes
        self.zstd = zstandard.ZstdCompressor(level=1)
        self.frames: list[tuple[int, int, int]] = []
        self.pending: list[bytes] = []
        self.pending_bytes = 0
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.frame_of: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document's ids, given as little-endian unsigned 32-bit integers."""
        data = ids if self.id_bytes == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.frame_of.append(len(self.frames))
        self.pending.append(data)
        self.pending_bytes += len(data)
        if self.pending_bytes >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        import xxhash

        if self.pending:
            data = b"".join(self.pending)
            packed = self.zstd.compress(data)
            self.sink.write(packed)
            self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
            self.pending, self.pending_bytes = [], 0

    def close(self) -> None:
        self._end_frame()
        index = self.zstd.compress(b"".join([
            struct.pack("<BQ", self.id_bytes, len(self.doc_ids)),
            np.array([d is None for d in self.doc_ids], "u1").tobytes(),
            np.array([d or 0 for d in self.doc_ids], "<i8").tobytes(),
            np.array(self.lengths, "<i8").tobytes(),
            np.array(self.frame_of, "<i8").tobytes()]))
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        entries = [*self.frames, (len(index) + 8, 0, 0)]
        table = b"".join(struct.pack("<III", *e) for e in entries)
        table += struct.pack("<IBI", len(entries), CHECKSUMS, SEEK_END_MAGIC)
        self.sink.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads documents of one token file from a random-access file."""

    def __init__(self, source):
        import zstandard

        self.source, self.zstd = source, zstandard.ZstdDecompressor()
        size = source.size()
        tail = source.read_at(min(size, TAIL_BYTES), max(0, size - TAIL_BYTES))
        count, _, magic = struct.unpack("<IBI", tail[-9:])
        if magic != SEEK_END_MAGIC:
            raise ValueError("no seek table at the end of the file")
        length = count * 12 + 9
        if length > len(tail):
            tail = source.read_at(length, size - length)
        entries = np.frombuffer(tail[-length:-9], "<u4").reshape(-1, 3).astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(entries[:, 0])])
        self.entries = entries
        index = self.zstd.decompress(source.read_at(int(entries[-1, 0]) - 8, int(self.offsets[-2]) + 8))
        self.id_bytes, n = struct.unpack("<BQ", index[:9])
        nulls, body = np.frombuffer(index, "u1", n, 9).astype(bool), np.frombuffer(index, "<i8", 3 * n, 9 + n)
        self.doc_ids = [None if null else int(d) for null, d in zip(nulls, body[:n], strict=True)]
        self.lengths, self.frame_of = body[n:2 * n], body[2 * n:]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _frame(self, k: int) -> bytes:
        import xxhash

        data = self.zstd.decompress(self.source.read_at(int(self.entries[k, 0]), int(self.offsets[k])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries[k, 2]:
            raise ValueError(f"frame {k} does not match its checksum")
        return data

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc id, ids before it in the file, ids) of all or the wanted documents, one frame in memory at a time."""
        held, data, first = -1, b"", 0
        for i, doc_id in enumerate(self.doc_ids):
            if wanted is not None and doc_id not in wanted:
                continue
            if self.frame_of[i] != held:
                held = int(self.frame_of[i])
                data = self._frame(held)
                first = int(self.starts[np.searchsorted(self.frame_of, held)])
            at = (int(self.starts[i]) - first) * self.id_bytes
            ids = data[at:at + int(self.lengths[i]) * self.id_bytes]
            yield doc_id, int(self.starts[i]), (
                ids if self.id_bytes == 4 else np.frombuffer(ids, "<u2").astype("<u4").tobytes())


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every document and write token files below the shared folder; returns one row per file.

    Every attempt of a task writes a file of its own and only the files of
    successful attempts are listed, so a lost executor leaves no gap or repeat.
    """
    ship_package(docs.sparkSession)
    folder = f"{new_workspace(docs.sparkSession, 'tokens')}/files"
    vocabulary = json.loads(tokenizer_json)
    largest = max([*vocabulary["model"]["vocab"].values(), end_id, *(t["id"] for t in vocabulary["added_tokens"])])
    id_bytes, end = (2 if largest < 1 << 16 else 4), np.array([end_id], "<u4").tobytes()

    def write(batches):
        fs, root = open_location(folder)
        fs.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        enc, writer, sink = encoder(tokenizer_json), None, None
        for batch in batches:
            if batch.num_rows and writer is None:
                sink = fs.open_output_stream(f"{root}/{name}", compression=None)
                writer = TokenFileWriter(sink, id_bytes)
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), enc.encode(texts), strict=True):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist(
                [{"path": f"{folder}/{name}", "first_id": writer.doc_ids[0], "n_documents": len(writer.doc_ids),
                  "n_tokens": sum(writer.lengths)}],
                schema=pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("n_documents", pa.int64()),
                                  ("n_tokens", pa.int64())]))

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return store(ordered.mapInArrow(write, FILE_SCHEMA), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: id, ids before it over all files, length and ids."""
    ship_package(files.sparkSession)
    # One row per file, so a single ordered window is small.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                            ("ids", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = open_location(row["path"])
                with fs.open_input_file(path) as source:
                    rows, held = [], 0
                    for doc_id, start, ids in TokenFileReader(source).documents():
                        rows.append((doc_id, row["start"] + start, len(ids) // 4, ids))
                        held += len(ids)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), schema.types)),
                                                             schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), schema.types)),
                                                         schema=schema)

    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, TOKEN_SCHEMA)
