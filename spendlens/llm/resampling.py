"""Drawing documents that resemble a target collection, by hashed word features.

Each document's features are runs of consecutive words, hashed into a fixed
number of buckets. A bucket gains what it is more frequent in the target than
in the documents; a document weighs its mean gain, and a fixed random share per
document (Gumbel noise) turns the highest scores into a weighted draw without
replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.ranks import numbered
from spendlens.llm.storage import store
from spendlens.session import ship_package

WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # of texts whose A-Z are lower-cased
GAP = re.compile("[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
FEATURE_SCHEMA = "doc_id long, n_words long, n_features long, buckets binary"


@cache
def word_splitter() -> Callable[[str], list[tuple[str, tuple[int, int]]]]:
    """Splits a lower-cased text into words with their (start, end)."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(WORD), "removed", invert=True).pre_tokenize_str


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def feature_buckets(text: str, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """(words, bucket of every run of 1 to ``longest`` consecutive words, joined by one space)."""
    lowered = ascii_lower(text)
    pieces = word_splitter()(lowered)
    hashes = [crc32(word.encode()) for word, _ in pieces]
    spans = [span for _, span in pieces] if longest > 1 else []
    for k in range(1, longest):
        hashes += [crc32(GAP.sub(" ", lowered[start:end]).encode())
                   for (start, _), (_, end) in zip(spans, spans[k:], strict=False)]
    return len(pieces), (np.array(hashes, np.uint32) % buckets).astype("<u4")


def hashed_features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): words, features and the bucket of each feature."""
    def split(batches):
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [feature_buckets(t or "", longest, buckets) for t in part.column(1).to_pylist()]
                columns = [part.column(0), [n for n, _ in rows], [len(b) for _, b in rows], [b.tobytes() for _, b in rows]]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "n_words", "n_features", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, FEATURE_SCHEMA)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket: each task adds up its own, and one number a bucket reaches the driver."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    sums = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the source."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches):
        for batch in batches:
            sums = [int(gains[np.frombuffer(b.as_buffer(), "<u4")].sum()) for b in batch.column(3)]
            sizes = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([s // n if n else 0 for s, n in zip(sums, sizes, strict=True)], pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_features, weight, score and rank.

    ``target`` needs a ``text``. Of the documents with at least ``least_words``
    words, ``percent`` in a hundred (rounded down) with the highest scores are
    drawn and ranked from 1, ties going to the smaller id; the others' rank is
    NULL. NULL and empty texts have no feature and weigh 0. A NULL id counts as
    empty text in the random share and comes first among ties. Repeated rows
    are separate documents with equal scores. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    features = store(hashed_features(docs, longest, buckets), "resampling-features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = store(_weights(features, gains).withColumn("score", (F.col("weight") + noise).cast("long")), "resampling-scores")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    placed = numbered(scored, [able.desc(), F.col("score").desc(), F.col("doc_id").asc()], "place")
    return placed.withColumn("rank", F.when(able & (F.col("place") < drawn), F.col("place") + 1)).drop("place")
