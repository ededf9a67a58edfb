"""Removal of long byte strings that occur more than once, by hashed stretches and a joint sort of the rest.

A passage is repeated if a string of ``length`` bytes starts at two places.
Every such window is filed under the smallest hash of the ``anchor``-byte
strings inside it, so equal windows always meet under one anchor. Neighbouring
windows with one anchor form a stretch of text; equal stretches are counted,
and only different stretches under one anchor are compared.

Those stretches are sorted together in rounds: each round puts the suffixes that lie two bytes earlier in order by
those two bytes, keeping the order found so far among equals. The borders between
unequal neighbours are carried along, so after ``length`` bytes the runs
without a border are exactly the repeated windows, and no suffix is ever compared
with another.

An anchor whose different stretches are too many for one task, such as a passage
that many documents share in different surroundings, is split: its windows are
counted by two independent hashes of their content.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.shingles import _BASE, _power, _tables, mix
from spendlens.llm.storage import store
from spendlens.session import ship_package

LENGTH, ANCHOR = 400, 200
STRETCH_SCHEMA = "doc_key long, start long, windows int, anchor long, digest long"
CHUNK = 1 << 18  # window starts handled at once
MERGED_BYTES = 1 << 20  # an anchor with more bytes of different stretches is split
STRETCHES_AT_ONCE = 1000
_SECOND_BASE = 0xD1342543DE82EF95


def stretches(data: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> list[np.ndarray]:
    """(start, windows, anchor hash, digest) of each maximal row of windows with one anchor."""
    parts = []
    for at in range(0, len(data) - length + 1, CHUNK):
        codes = np.frombuffer(data, np.uint8)[at:at + CHUNK + length - 1]
        n, width = len(codes), length - anchor + 1
        sums, down = np.zeros(n + 1, np.uint64), _power("down", pow(_BASE, -1, 1 << 64), n + 1)
        np.cumsum(_tables()[0][codes] * _power("up", _BASE, n), out=sums[1:])
        hashes = mix((sums[anchor:] - sums[:-anchor]) * down[:n - anchor + 1])
        # Hash above, place below: the leftmost of equal hashes wins, wherever the window lies.
        ranked = hashes >> np.uint64(21) << np.uint64(21) | np.arange(len(hashes), dtype=np.uint64)
        # Smallest value of each sliding range, from running minima of fixed blocks in both directions.
        blocks = np.concatenate([ranked, np.full(-len(ranked) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        count = n - length + 1
        place = (np.minimum(ahead[:count], behind[width - 1:width - 1 + count]) & np.uint64((1 << 21) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        windows = np.diff(starts, append=count)
        digest = mix((sums[starts + windows + length - 1] - sums[starts]) * down[starts] + windows.astype(np.uint64))
        parts.append([starts + at, windows, hashes[place[starts]].view(np.int64), digest.view(np.int64)])
    return [np.concatenate(x) for x in zip(*parts, strict=True)]


def repeated_windows(texts: list[bytes], copies: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """(text number, window start) of all windows that occur twice or more over ``texts``, counting ``copies`` of each."""
    data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    # Round 0: the ends of all windows, all alike.
    order = np.concatenate([np.arange(e - n + length, e + 1) for e, n in zip(ends, lengths, strict=True)]).astype(np.int32)
    block = np.zeros(len(order), np.int32)
    border = np.zeros(len(order), bool)
    for _ in range(length // 2):
        order -= 2
        symbols = pairs[order]
        moved = np.argsort(symbols, kind="stable")
        order, block, symbols = order[moved], block[moved], symbols[moved]
        border[1:] = (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(border, dtype=np.int32)
    text = np.searchsorted(ends, order, side="right")
    repeated = np.bincount(block, weights=copies[text])[block] >= 2
    return text[repeated], (order - (ends - lengths)[text])[repeated]


def _compare(stretch_texts: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, first, last): ranges of repeated windows in stretches that share an anchor."""
    def merge(rows: list[dict]) -> pa.RecordBatch:
        text, start = repeated_windows([r["bytes"] for r in rows], np.array([r["copies"] for r in rows]), length)
        place = np.sort(text.astype(np.int64) << 32 | start)
        first = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        last = np.append(first[1:], len(place)) - 1 if len(place) else first
        low, high = place[first], place[last]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[t]["anchor"] for t in low >> 32], pa.int64()), pa.array([rows[t]["digest"] for t in low >> 32], pa.int64()),
             pa.array(low & 0xFFFFFFFF), pa.array(high & 0xFFFFFFFF)], names=["anchor", "digest", "first", "last"])

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > MERGED_BYTES and row["anchor"] != held[-1]["anchor"]:
                    yield merge(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield merge(held)

    return (stretch_texts.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "anchor long, digest long, first long, last long"))


def window_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, window start, hash, second hash) of every window of ``texts``, none of which is shorter."""
    codes = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    at = start + (np.cumsum(sizes) - sizes)[text]
    hashes = []
    for name, base, values in (("", _BASE, _tables()[0]), ("second ", _SECOND_BASE, mix(_tables()[0]))):
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(values[codes] * _power(name + "up", base, len(codes)), out=sums[1:])
        down = _power(name + "down", pow(base, -1, 1 << 64), len(codes) + 1)
        hashes.append(mix((sums[at + length] - sums[at]) * down[at]).view(np.int64))
    return text, start, *hashes


def _count_windows(stretch_texts: DataFrame, length: int) -> DataFrame:
    """The ranges of ``_compare``, from counts of window hashes instead of one task an anchor."""
    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, STRETCHES_AT_ONCE):
                part = batch.slice(at, STRETCHES_AT_ONCE)
                text, start, one, two = window_hashes(part.column("bytes").to_pylist(), length)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(text)) for c in ("anchor", "digest", "copies")),
                     pa.array(start, pa.int64()), pa.array(one), pa.array(two)],
                    names=["anchor", "digest", "copies", "at", "one", "two"])

    windows = store(stretch_texts.select("anchor", "digest", "copies", "bytes").mapInArrow(
        cut, "anchor long, digest long, copies long, at long, one long, two long"), "repeat-windows")
    repeated = store(windows.groupBy("one", "two").agg(F.sum("copies").alias("n")).where("n > 1").select("one", "two"),
                     "repeat-hashes")
    # Stretches that occur twice are repeated as a whole and need no ranges. Neighbours share one difference.
    place = F.row_number().over(Window.partitionBy("anchor", "digest").orderBy("at"))
    return (windows.where("copies = 1").join(repeated, ["one", "two"]).withColumn("run", F.col("at") - place)
            .groupBy("anchor", "digest", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .select("anchor", "digest", "first", "last"))


def _content(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_key, spans): the maximal repeated byte ranges (start, end) of documents that have any."""
    def cut(batches):
        schema = pa.schema([("doc_key", pa.int64()), ("start", pa.int64()), ("windows", pa.int32()),
                            ("anchor", pa.int64()), ("digest", pa.int64())])
        for batch in batches:
            found = []
            for key, data in zip(batch.column(0).to_pylist(), (value.as_py() for value in batch.column(1)), strict=True):
                if len(data) >= length:
                    start, windows, hashes, digest = stretches(data, length, anchor)
                    found.append((np.full(len(start), key), start, windows.astype(np.int32), hashes, digest))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], schema=schema)

    cuts = store(docs.select("doc_key", "data").mapInArrow(cut, STRETCH_SCHEMA), "repeat-stretches")
    anchors = store(cuts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeat-anchors")
    cuts = store(cuts.join(anchors, "anchor"), "repeat-stretches")
    kinds = store(cuts.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_key", "start", "windows")).alias("at")), "repeat-kinds")
    size = F.sum(F.col("at.windows") + F.lit(length - 1).cast("long"))
    mixed = store(kinds.groupBy("anchor").agg(F.count("*").alias("n"), size.alias("size")).where("n > 1")
                  .select("anchor", (F.col("size") > MERGED_BYTES).alias("split")), "repeat-anchors")
    wanted = kinds.join(mixed, "anchor").select("anchor", "split", "digest", "copies", "at.*")
    texts = store(docs.join(wanted, "doc_key").select(
        "anchor", "split", "digest", "copies",
        F.substring("data", F.col("start").cast("int") + 1, F.col("windows") + (length - 1)).alias("bytes")), "repeat-texts")
    ranges = _compare(texts.where("not split"), length)
    if not mixed.where("split").isEmpty():
        ranges = ranges.union(_count_windows(texts.where("split"), length))
    # Stretches that occur twice are repeated as a whole; of the others, what the comparison found.
    whole = kinds.where("copies > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"),
                                             (F.col("at.windows") - 1).cast("long").alias("last"))
    single = ranges.join(kinds.where("copies > 1"), ["anchor", "digest"], "left_anti")
    known = store(whole.union(single), "repeat-ranges")
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    return cuts.join(known, ["anchor", "digest"]).groupBy("doc_key").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, as_text: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) with its text as bytes in ``kept`` less the repeated passages, and their ``spans``.

    Each byte covered by a ``length``-byte string that also starts anywhere
    else, in this or another document, is removed; ``spans`` (start, end) are
    the maximal removed ranges of the input. A NULL text is empty. Repeated
    rows repeat each other's text. Other columns are passed through.
    ``length`` is even; ``anchor`` is shorter, about half of it or less. With
    ``as_text``, ``kept`` is text without the parts of characters that a cut has left over.
    """
    if length % 2 or not 0 < anchor < length:
        raise ValueError("length must be even and anchor shorter than it")
    ship_package(docs.sparkSession)
    keyed = docs.withColumns({"doc_key": F.xxhash64("doc_id", "text"), "data": _content(F.col("text"))})
    spans = store(repeated_spans(keyed.select("doc_key", "data"), length, anchor), "repeat-spans")

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, removed array<struct<start:long,end:long>>")
    def cut_out(data, found):
        kept, removed = [], []
        for text, ranges in zip(data, found, strict=True):
            merged: list[list[int]] = []
            for r in ranges if ranges is not None else ():
                if merged and r["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r["end"])
                else:
                    merged.append([r["start"], r["end"]])
            edges = [0, *(x for r in merged for x in r), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
            removed.append([{"start": a, "end": b} for a, b in merged])
        return pd.DataFrame({"kept": kept, "removed": removed})

    # Marked so that a later filter on the result does not cut every text a second time.
    cut_out = cut_out.asNondeterministic()
    return (keyed.join(spans, "doc_key", "left").withColumn("cut", cut_out("data", "spans"))
            .select(*docs.columns, F.octet_length("data").cast("long").alias("n_bytes"), F.col("cut.kept").alias("kept"),
                    F.col("cut.removed").alias("spans")))
