"""Near-duplicate documents by MinHash with tensored banding and exact verification.

A table key pairs one value of a left collection with one of a right
collection, each value combining a few minhashes. ``m`` values a side give
``m * m`` tables for the hashing cost of ``2 * m``. Documents that share a key
are compared on their full shingle sets.

Exact copies of a shingle set are one class from the start. Inside a bucket,
documents are first compared with the member that shares most buckets. Where a
bucket then still holds several components, its documents are compared with all
others that share one of their rarest shingles. Sets as alike as asked for must
share one, so every pair that shares a bucket is linked, connected through
others, or known to be unlike.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.shingles import mix, shingle_hashes
from spendlens.llm.storage import store
from spendlens.session import ship_package

HASHES_PER_VALUE = 4
MISSED_AT_THRESHOLD = 0.001  # chance that a pair at the threshold shares no key
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, left array<long>, right array<long>"
TEXTS_AT_ONCE = 200
CROWDS = 1 << 20  # shingle frequencies are counted in so many classes


def collection_size(threshold: float) -> int:
    """Values per collection so that pairs at the threshold share a key but for ``MISSED_AT_THRESHOLD``."""
    return math.ceil(math.log(MISSED_AT_THRESHOLD / 2) / math.log(1 - threshold ** HASHES_PER_VALUE))


def collections(sets: list[np.ndarray], m: int) -> np.ndarray:
    """The ``2 * m`` collection values of each non-empty shingle set."""
    factors = mix(np.arange(1, 2 * m * HASHES_PER_VALUE + 1, dtype=np.uint64)) | np.uint64(1)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    hashes = np.concatenate(sets)
    values = np.zeros((2 * m, len(sets)), np.uint64)
    for k, factor in enumerate(factors):
        row = k // HASHES_PER_VALUE
        values[row] = mix(values[row] + np.minimum.reduceat(hashes * factor, starts))
    return values.T.astype(np.int64)


def _sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    return [np.unique(s) for s in shingle_hashes([(t or "").encode() for t in texts], width)]


def signatures(docs: DataFrame, width: int, m: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and its two collections."""
    import hashlib

    def sign(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                            ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64()))])
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = _sets(part.column(1).to_pylist(), width)
                full = [i for i, s in enumerate(sets) if len(s)]
                values = dict(zip(full, collections([sets[i] for i in full], m) if full else [], strict=True))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([values[i][:m] if i in values else None for i in range(len(sets))], pa.list_(pa.int64())),
                    pa.array([values[i][m:] if i in values else None for i in range(len(sets))], pa.list_(pa.int64()))],
                    schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def _shared(keys: DataFrame, name: str) -> DataFrame:
    """Rows of ``keys`` whose key occurs more than once, with its count ``n``."""
    counts = store(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), name)
    return keys.join(counts, "key")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(key, doc_id, n) for the table keys that several documents share."""
    def values(column: str, side: int):
        return F.transform(column, lambda v, i: F.struct(F.lit(side).alias("side"), F.xxhash64(v, i, F.lit(side)).alias("key")))

    # A document without a partner in one of the collections shares no table key: most leave here.
    halves = classes.select("doc_id", F.inline(F.concat(values("left", 0), values("right", 1))))
    paired = (_shared(halves, "near-halves").groupBy("doc_id").agg(F.countDistinct("side").alias("sides"))
              .where("sides = 2").select("doc_id"))
    left = F.transform("left", lambda v, i: F.struct(v.alias("v"), i.alias("i")))
    keys = (classes.join(paired, "doc_id").select("doc_id", F.explode(left).alias("l"), "right")
            .select("doc_id", F.explode(F.transform("right", lambda v, j: F.xxhash64("l", v, j))).alias("key")))
    return store(_shared(keys, "near-keys").select("key", "doc_id", "n"), "near-buckets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose shingle sets reach the similarity, checked on the full sets."""
    def check(batches):
        for batch in batches:
            a, b, left, right = (c.to_pylist() for c in batch.columns)
            linked = []
            for x, y in zip(left, right, strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("right")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("left")), "a")
            .select("a", "b", "left", "right").mapInArrow(check, "a long, b long"))


def _components(found: DataFrame, before: DataFrame | None = None) -> DataFrame | None:
    """(node, component) of the links ``found`` and the components known ``before``; None without any."""
    found = store(found, "near-links")
    if found.isEmpty():
        return before
    return store(connected_components(found if before is None else found.union(before.where("node != component"))), "near-components")


def _with_component(rows: DataFrame, placed: DataFrame | None) -> DataFrame:
    """Add the component of each ``doc_id``, itself where it has no link yet."""
    if placed is None:
        return rows.withColumn("component", F.col("doc_id"))
    return (rows.join(placed, rows.doc_id == placed.node, "left")
            .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))


def _crowds(sets: DataFrame) -> np.ndarray:
    """How many shingles fall into each of ``CROWDS`` classes by hash: a bounded stand-in for their frequencies."""
    def count(batches):
        total = np.zeros(CROWDS, np.int64)
        for batch in batches:
            for hashes in batch.column(0):
                np.add.at(total, (np.frombuffer(hashes.as_buffer(), np.uint64) % np.uint64(CROWDS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["crowd", "n"])

    sums = sets.select("hashes").mapInArrow(count, "crowd long, n long").groupBy("crowd").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CROWDS, np.int64)
    total[sums.column("crowd").to_numpy()] = sums.column("n").to_numpy()
    return total


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n, rare, at): so many of the rarest shingles of each set that two sets as alike as ``percent`` share one.

    Such sets have at least ``percent`` of the larger one in common, so their
    overlap cannot lie wholly outside these. ``at`` is the shingle's place from the rarest on.
    """
    crowds = sets.sparkSession.sparkContext.broadcast(_crowds(sets))

    def cut(batches):
        for batch in batches:
            ids, sizes, rare, places = [], [], [], []
            for doc_id, hashes in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes = np.frombuffer(hashes.as_buffer(), np.uint64)
                n = len(hashes)
                order = np.lexsort((hashes, crowds.value[hashes % np.uint64(CROWDS)]))[:n + 1 - -(-percent * n // 100)]
                ids.append(np.full(len(order), doc_id))
                sizes.append(np.full(len(order), n))
                rare.append(hashes[order].view(np.int64))
                places.append(np.arange(len(order)))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (ids, sizes, rare, places)],
                                                 names=["doc_id", "n", "rare", "at"])

    return sets.select("doc_id", "hashes").mapInArrow(cut, "doc_id long, n long, rare long, at long")


def _rare_pairs(sets: DataFrame, placed: DataFrame | None, percent: int) -> DataFrame:
    """Pairs (a, b) of unlinked sets that may still be alike: they share a rare shingle and enough may follow it.

    From the rarest shingle that two sets share, all that they share lies at
    its place or later in both; what is left there bounds the overlap.
    """
    rare = store(_with_component(rare_shingles(sets, percent), placed), "near-rare")
    # The largest component of a shingle is compared with the others only, never within itself.
    groups = rare.groupBy("rare", "component").agg(F.count("*").alias("members"))
    main = (groups.groupBy("rare").agg(F.count("*").alias("several"), F.max(F.struct("members", "component")).alias("main"))
            .where("several > 1").select("rare", F.col("main.component").alias("main")))
    shared = store(rare.join(main, "rare"), "near-rare")
    others = shared.where("component != main").select("rare", F.col("doc_id").alias("other"), F.col("component").alias("c"),
                                                   F.col("n").alias("m"), F.col("at").alias("other_at"))
    return (shared.join(others, "rare").where("component != c")
            .where((100 + percent) * F.least(F.col("n") - F.col("at"), F.col("m") - F.col("other_at")) >= percent * (F.col("n") + F.col("m")))
            .select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct())


def _links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Components of the verified links inside the buckets, as (node, component); None without any link."""
    scores = buckets.groupBy("doc_id").agg(F.sum("n").alias("score"))
    scored = store(buckets.join(scores, "doc_id").select("key", "doc_id", "score"), "near-buckets")
    chosen = scored.groupBy("key").agg(F.max(F.struct("score", "doc_id")).alias("top")).select("key", F.col("top.doc_id").alias("top"))
    pairs = (scored.join(chosen, "key").where("doc_id != top")
             .select(F.greatest("doc_id", "top").alias("a"), F.least("doc_id", "top").alias("b")).distinct())
    placed = _components(_verified(store(pairs, "near-pairs"), sets, percent))
    # Buckets that still hold several components: their documents are compared by their rare shingles.
    members = _with_component(scored.select("key", "doc_id"), placed)
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ids = store(members.join(mixed, "key").select("doc_id").distinct(), "near-open")
    if open_ids.isEmpty():
        return placed
    rest = _rare_pairs(sets.join(open_ids, "doc_id", "left_semi"), placed, percent)
    return _components(_verified(store(rest, "near-pairs"), sets, percent), placed)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Documents are linked when their sets of ``width``-word shingles have
    ``100 * intersection >= percent * union``; the component is the smallest id
    reachable over links and its document is kept. NULL, empty and blank texts
    have no shingle and no link. Rows with a NULL id are kept and belong to no
    component. Repeated ids are one document and share its result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = store(signatures(docs, width, collection_size(percent / 100)), "near-signatures")
    classes = store(signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                    .agg(F.min(F.struct("doc_id", "left", "right")).alias("first"))
                    .select("digest", "first.*"), "near-classes")
    buckets = shared_buckets(classes)

    def hashes(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in _sets(part.column(1).to_pylist(), width)], pa.binary())],
                    names=["doc_id", "hashes"])

    sets = store(docs.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
                 .select(F.col("doc_id").cast("long"), "text").mapInArrow(hashes, "doc_id long, hashes binary")
                 .dropDuplicates(["doc_id"]), "near-sets")
    placed = _links(buckets, sets, percent)
    first = classes.select("digest", F.col("doc_id").alias("first"))
    if placed is not None:
        first = (first.join(placed, F.col("first") == F.col("node"), "left")
                 .select("digest", F.coalesce("component", "first").alias("first")))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first"))
    return (signed.join(store(first, "near-classes"), "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
