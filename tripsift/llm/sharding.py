"""Sharding through fixed virtual slots.

A record's slot is a hash that never changes. Only the small, versioned map from slots to shards
is edited when shards fill up or are added, so a rebalance moves whole slots and leaves every
other record where it is. Every version of the map is stored; the next one starts from the last.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Version ``version`` of the map: ``shard_of[slot]`` is the slot's shard."""

    version: int
    shard_of: tuple[int, ...]

    def store(self, spark: SparkSession, folder: str) -> None:
        """Write this version as one small file beside the earlier ones. Fails if it is there."""
        rows = spark.createDataFrame(list(enumerate(self.shard_of)), "virtual_slot int, shard int")
        rows.coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def last(cls, spark: SparkSession, folder: str) -> SlotMap | None:
        """The newest version in ``folder``, or None if it holds none."""
        try:
            stored = spark.read.parquet(folder)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        version = stored.agg(F.max("version")).first()[0]
        rows = stored.where(F.col("version") == version).orderBy("virtual_slot").collect()
        return cls(version, tuple(r["shard"] for r in rows))


def even_map(shards: int, slots: int = SLOTS) -> SlotMap:
    """The first version: slots dealt to the shards in turn."""
    return SlotMap(1, tuple(slot % shards for slot in range(slots)))


def slot_of(*columns: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_bytes(df: DataFrame, size: str = "size", slot: str = "virtual_slot", slots: int = SLOTS) -> list[int]:
    """Bytes in each slot; at most ``slots`` rows reach the driver."""
    totals = [0] * slots
    for row in df.groupBy(slot).agg(F.sum(size).alias("bytes")).collect():
        totals[row[slot]] = row["bytes"] or 0
    return totals


def rebalance(current: SlotMap, sizes: list[int], shards: int) -> SlotMap:
    """The next version of a map, with nearly equal bytes per shard.

    Shards above their fair share give up slots, smallest first, until they fit; those slots, and
    those of removed shards, go largest first to the emptiest shard. Two last passes trade single
    slots between the fullest and the emptiest shard while that narrows their gap.
    """
    held: list[list[int]] = [[] for _ in range(shards)]
    loose = []
    for slot, shard in enumerate(current.shard_of):
        (held[shard] if shard < shards else loose).append(slot)
    fair = sum(sizes) / shards
    for slots in held:
        slots.sort(key=lambda s: (-sizes[s], s))
        total = sum(sizes[s] for s in slots)
        while len(slots) > 1 and total > fair:
            loose.append(slots.pop())
            total -= sizes[loose[-1]]
    heap = [(sum(sizes[s] for s in slots), shard) for shard, slots in enumerate(held)]
    heapq.heapify(heap)
    for slot in sorted(loose, key=lambda s: (-sizes[s], s)):
        total, shard = heapq.heappop(heap)
        held[shard].append(slot)
        heapq.heappush(heap, (total + sizes[slot], shard))
    totals = {shard: total for total, shard in heap}
    for _ in range(4 * shards):
        low, high = min(totals, key=totals.get), max(totals, key=totals.get)
        gap = totals[high] - totals[low]
        moves = [(sizes[a] - sizes[b], a, b) for a in held[high] for b in held[low]]
        moves += [(sizes[a], a, None) for a in held[high]]
        gain, a, b = min(moves, key=lambda m: (abs(gap - 2 * m[0]), m[1]), default=(0, None, None))
        if not 0 < gain < gap:
            break
        held[high].remove(a)
        held[low].append(a)
        if b is not None:
            held[low].remove(b)
            held[high].append(b)
        totals[high] -= gain
        totals[low] += gain
    shard_of = [0] * len(current.shard_of)
    for shard, slots in enumerate(held):
        for slot in slots:
            shard_of[slot] = shard
    return SlotMap(current.version + 1, tuple(shard_of))


def next_map(df: DataFrame, folder: str, shards: int) -> SlotMap:
    """Edit the last map stored in ``folder`` for the records and shards of today, and store the
    result as the next version. The first map deals the slots out evenly before that.

    ``df`` has the columns ``virtual_slot`` and ``size``.
    """
    spark = df.sparkSession
    current = SlotMap.last(spark, folder) or SlotMap(0, even_map(shards).shard_of)
    rebalance(current, slot_bytes(df), shards).store(spark, folder)
    return SlotMap.last(spark, folder)


def place(df: DataFrame, slot_map: SlotMap, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless position in its shard.

    Positions are counted within a virtual slot and shifted by the records of the shard's earlier
    slots, so no task handles a whole shard. Input columns with these names are replaced, as are any
    named ``in_slot`` or ``slots_before``.
    """
    spark = df.sparkSession
    counts = {r["virtual_slot"]: r["count"] for r in df.groupBy("virtual_slot").count().collect()}
    filled: dict[int, int] = {}
    rows = []
    for slot, shard in enumerate(slot_map.shard_of):
        rows.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + counts.get(slot, 0)
    places = spark.createDataFrame(rows, "virtual_slot int, shard int, slots_before long")
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (
        df.drop("shard", "slot", "in_slot", "slots_before")
        .withColumn("in_slot", F.row_number().over(within) - 1)
        .join(F.broadcast(places), "virtual_slot")
        .withColumn("slot", F.col("slots_before") + F.col("in_slot"))
        .drop("slots_before", "in_slot")
    )
