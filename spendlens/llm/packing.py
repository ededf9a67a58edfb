"""Packing documents into fixed-length training sequences with sum-of-squares placement.

Each task packs the documents of its own partition as they stream by. Full
windows are cut off a long document; its rest goes to the open window whose
fill level leaves the smallest sum of squared level counts. Windows still open
at the end are poured together, and the last tokens form sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tokens import encoder
from spendlens.session import ship_package

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "sequence_length long, ids binary")
# Open windows held by one task; beyond it they are poured together, which closes all but one.
MAX_OPEN = 4096


class SumOfSquaresPacker:
    """Places pieces into windows of ``size`` tokens; a piece is (doc_id, start, doc_tokens, ids as bytes)."""

    def __init__(self, size: int, numbers: Iterator[int] | None = None, max_open: int = MAX_OPEN):
        self.size, self.numbers, self.max_open = size, numbers or count(), max_open
        self.levels = np.zeros(size + 1, np.int64)  # open windows per fill level
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.done: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        full = total - total % self.size
        for start in range(0, full, self.size):
            self._close([(doc_id, start, total, ids[4 * start:4 * (start + self.size)])])
        if total > full:
            self._place((doc_id, full, total, ids[4 * full:]))
        if self.levels.sum() > self.max_open:
            self._pour(last=False)

    def _place(self, piece: tuple) -> None:
        length = len(piece[3]) // 4
        # Change of the sum of squared counts when a window moves from level h to h + length; level 0: a new window.
        gained = 2 * self.levels[length:] + 1
        gained[-1] = 0  # a full window leaves the count
        cost = gained - np.where(self.levels > 0, 2 * self.levels - 1, 0)[:self.size + 1 - length]
        cost[1:][self.levels[1:self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))  # the fullest of equals
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            self._close(window)
        else:
            self.open[level + length].append(window)
            self.levels[level + length] += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset, length, number = 0, sum(len(p[3]) for p in pieces) // 4, next(self.numbers)
        for doc_id, start, total, ids in pieces:
            self.done.append((doc_id, start, len(ids) // 4, total, number, offset, length, ids))
            offset += len(ids) // 4

    def _pour(self, last: bool) -> None:
        """Fill windows up with the pieces of others, cutting where needed."""
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        self.open = [[] for _ in range(self.size)]
        self.levels[:] = 0
        left, window, room = sum(len(p[3]) for p in pieces) // 4, [], 0
        for doc_id, start, total, ids in pieces:
            while ids:
                if not room:
                    room = self.size if left >= self.size or not last else 1 << (left.bit_length() - 1)
                part, ids = ids[:4 * room], ids[4 * room:]
                window.append((doc_id, start, total, part))
                taken = len(part) // 4
                start, room, left = start + taken, room - taken, left - taken
                if not room:
                    self._close(window)
                    window = []
        if window:
            level = self.size - room
            self.open[level].append(window)
            self.levels[level] += 1

    def finish(self) -> None:
        self._pour(last=True)

    def take(self) -> list[tuple]:
        """Pieces of the windows closed since the last call."""
        done, self.done = self.done, []
        return done


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", by: str | None = None) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its ids.

    Every id of every document, the end id included, lies in exactly one
    piece; a NULL or empty text has only the end id. Repeated rows are packed
    as separate documents. There is no shuffle: sequence ids are unique over
    all tasks but not consecutive. With ``by``, a text column of few values such
    as the language, a sequence holds documents of one value only, and the
    pieces name it in a column of that name.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        from pyspark import TaskContext

        schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id",
                                                      "offset", "sequence_length")] + [("ids", pa.binary())])

        def rows():
            for kind, packer in packers.items():
                if packer.done:
                    done = pa.RecordBatch.from_arrays(list(map(pa.array, zip(*packer.take(), strict=True), schema.types)), schema=schema)
                    yield done.append_column(by, pa.repeat(pa.scalar(kind, pa.string()), done.num_rows)) if by else done

        numbers = count(TaskContext.get().partitionId() << 36)
        packers = defaultdict(lambda: SumOfSquaresPacker(size, numbers))
        enc = encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                kinds = part.column(2).to_pylist() if by else [None] * len(texts)
                for doc_id, kind, ids in zip(part.column(0).to_pylist(), kinds, enc.encode(texts), strict=True):
                    packers[kind].add(doc_id, ids + end)
                yield from rows()
        for packer in packers.values():
            packer.finish()
        yield from rows()

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *([F.col(by).cast("string")] if by else []))
            .mapInArrow(pack, f"{PIECE_SCHEMA}, {by} string" if by else PIECE_SCHEMA))
