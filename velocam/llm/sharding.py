"""Shards of near equal size through fixed virtual slots.

Records hash into a fixed number of slots; a small map says which shard holds
each slot. Only the map is planned and edited, so adding a shard or evening out
growth moves whole slots and leaves every other record where it is. Maps are
kept as numbered versions, and a reader can open any of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Slots stay this many for the life of a data set: far more than shards, and
# few enough that the map is a small table.
SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot; `version` counts the edits."""

    version: int
    shards: tuple[int, ...]


def with_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Each row's id, stored size (UTF-8 bytes plus one), text checksum and
    virtual slot. The slot comes from the id, or from the text when the id is
    null; rows that repeat an id share its slot."""
    row_id, text = F.col(id_col), F.col(text_col).cast("string")
    content = F.coalesce(text, F.lit(""))
    home = F.when(row_id.isNull(), F.xxhash64(content)).otherwise(F.xxhash64(row_id))
    return docs.select(
        row_id.alias("doc_id"),
        (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.pmod(home, F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(placed: DataFrame) -> dict[int, int]:
    """Bytes in each slot that has rows: at most one row per slot."""
    return {r[0]: r[1] for r in placed.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def plan_slots(sizes: dict[int, int], n_shards: int, slots: int = SLOTS) -> SlotMap:
    """A first map: the largest slots first, each to the lightest shard."""
    loads = [(0, 0, shard) for shard in range(n_shards)]
    held = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, count, shard = heapq.heappop(loads)
        held[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), count + 1, shard))
    return SlotMap(1, tuple(held))


def rebalance(current: SlotMap, sizes: dict[int, int], n_shards: int, tolerance: float = 0.02) -> SlotMap:
    """The next version: move slots from the heaviest to the lightest shard
    until they differ by at most `tolerance` of the mean, or no move helps.
    Slots of shards beyond `n_shards` are placed anew."""
    held = list(current.shards)
    loads = [0] * n_shards
    stranded = []
    for slot, shard in enumerate(held):
        if shard < n_shards:
            loads[shard] += sizes.get(slot, 0)
        else:
            stranded.append(slot)
    for slot in sorted(stranded, key=lambda s: -sizes.get(s, 0)):
        held[slot] = loads.index(min(loads))
        loads[held[slot]] += sizes.get(slot, 0)
    allowed = tolerance * sum(loads) / n_shards
    while max(loads) - min(loads) > allowed:
        full, free = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[free]
        movable = [s for s, shard in enumerate(held) if shard == full and 0 < sizes.get(s, 0) < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[slot] = free
        loads[full] -= sizes[slot]
        loads[free] += sizes[slot]
    return SlotMap(current.version + 1, tuple(held))


def save_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Add a version to the map's history; an existing version is an error."""
    rows = list(enumerate(slot_map.shards))
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={slot_map.version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """One version of the map, the newest unless told otherwise."""
    history = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    version = version or history.agg(F.max("version")).first()[0]
    rows = history.where(F.col("version") == version).select("virtual_slot", "shard").collect()
    return SlotMap(version, tuple(shard for _, shard in sorted(rows)))


def assign_shards(placed: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's `shard` and its place `slot` there.

    Places count from 0 without a gap in every shard: slot by slot, by id and
    checksum inside a slot. Only the slots' row counts are summed up in order;
    rows are numbered within their own slot.
    """
    spark = placed.sparkSession
    counts = {r[0]: r[1] for r in placed.groupBy("virtual_slot").count().collect()}
    starts: dict[int, int] = {}
    rows = []
    for slot, shard in enumerate(slot_map.shards):
        rows.append((slot, shard, starts.get(shard, 0)))
        starts[shard] = starts.get(shard, 0) + counts.get(slot, 0)
    table = spark.createDataFrame(rows, "virtual_slot int, shard int, first long").coalesce(1)
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(table), "virtual_slot").withColumn("slot", F.col("first") + F.col("place")).drop("first", "place")
