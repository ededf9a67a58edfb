"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Records hash into a few thousand slots that never change. A small table maps
slots to shards so that shards hold nearly equal bytes; rebalancing edits the
map and moves whole slots, never rehashing a record.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.sources.storage import read_latest, write_version

SLOTS = 8192
MAP_SCHEMA = "virtual_slot int, shard int, slot_rows long, slot_bytes long"


def virtual_slot(*keys: str, slots: int = SLOTS):
    """Slot of a record from its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> list[tuple[int, int, int]]:
    """(slot, rows, bytes) of each slot in use: at most one row per slot reaches the driver."""
    sums = records.groupBy("virtual_slot").agg(F.count("*").alias("n"), F.sum("size").alias("b"))
    return [(r.virtual_slot, r.n, r.b) for r in sums.collect()]


def balanced_map(sizes: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """Slot -> shard: the largest slot first, each to the shard with the fewest bytes so far."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for slot, _, size in sorted(sizes, key=lambda x: (-x[2], x[0])):
        filled, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (filled + size, shard))
    return placed


def grown_map(current: dict[int, int], sizes: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """The map for one more shard: slots leave the fullest shards for the new one until it holds its share.

    No slot moves between old shards.
    """
    size = {slot: b for slot, _, b in sizes}
    filled, members = [0] * shards, [[] for _ in range(shards)]
    for slot, shard in current.items():
        filled[shard] += size.get(slot, 0)
        members[shard].append(slot)
    for slots in members:
        slots.sort(key=lambda s: (size.get(s, 0), s))
    share, taken, grown = sum(filled) / (shards + 1), 0, dict(current)
    heap = [(-b, s) for s, b in enumerate(filled)]
    heapq.heapify(heap)
    while heap and taken < share:
        b, shard = heapq.heappop(heap)
        if not members[shard]:
            continue
        slot = members[shard].pop()
        if taken + size.get(slot, 0) / 2 > share:
            continue
        grown[slot] = shards
        taken += size.get(slot, 0)
        heapq.heappush(heap, (b + size.get(slot, 0), shard))
    return grown


def store_map(spark: SparkSession, root: str, placed: dict[int, int], sizes: list[tuple[int, int, int]]) -> None:
    """Write the map as the newest version of the table at ``root``; older versions stay readable."""
    rows = [(slot, placed[slot], n, b) for slot, n, b in sizes]
    write_version(spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1), root)


def assign_shards(records: DataFrame, root: str) -> DataFrame:
    """Add ``shard`` and ``slot``, the gapless position in the shard, by the newest map at ``root``.

    ``records`` has ``virtual_slot``; rows of one slot are numbered among
    themselves and shifted by the rows of the shard's earlier slots, so no task
    sorts a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (read_latest(records.sparkSession, root)
             .select("virtual_slot", "shard", F.coalesce(F.sum("slot_rows").over(earlier), F.lit(0)).alias("_before")))
    order = [c for c in ("doc_id", "size", "text_crc32") if c in records.columns]
    numbered = records.withColumn("_at", F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1)
    # One row per virtual slot: a few thousand rows at any size of the input.
    return (numbered.join(F.broadcast(slots), "virtual_slot")
            .withColumn("slot", (F.col("_before") + F.col("_at")).cast("long")).drop("_before", "_at"))


def shard_documents(docs: DataFrame, root: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """Shard every document by bytes; stores the slot map at ``root``.

    Size is the text's UTF-8 bytes (NULL: none) plus 16. Documents with a NULL
    id are spread by their text. Repeated rows are separate records.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("virtual_slot", F.when(F.col("doc_id").isNull(), virtual_slot("text_crc32", "size", slots=slots))
                 .otherwise(virtual_slot("doc_id", slots=slots)))
    sizes = slot_sizes(records)
    store_map(docs.sparkSession, root, balanced_map(sizes, shards), sizes)
    return assign_shards(records, root)
