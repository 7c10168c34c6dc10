"""Shards of near equal size, through a fixed number of virtual slots.

Records are hashed into thousands of slots that never change.  A small versioned map places
slots in shards by their bytes.  Rebalancing edits the map, so only the records of moved
slots change place.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import Scratch

SLOTS = 8192


def virtual_slot(key: str = "doc_id") -> Column:
    """The slot of a record, from its key alone; a NULL key has a slot of its own choice."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def place_slots(slot_bytes: dict[int, int], shards: int,
                old: dict[int, int] | None = None) -> dict[int, int]:
    """Map every slot to a shard so that the shards' bytes are near equal.

    Without an ``old`` map the largest slots are placed first, each in the shard that has the
    least.  With one, slots stay where they are except those of shards above the mean (or of
    shards that no longer exist), which leave, smallest first, until their shard fits.
    """
    load = [0] * shards
    placed = {}
    mean = sum(slot_bytes.values()) / shards
    by_size = sorted(range(SLOTS), key=lambda s: (-slot_bytes.get(s, 0), s))
    for slot in by_size if old else []:
        shard, size = old.get(slot, shards), slot_bytes.get(slot, 0)
        if shard < shards and load[shard] + size <= mean:
            placed[slot] = shard
            load[shard] += size
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapify(heap)
    for slot in by_size:
        if slot not in placed:
            size, shard = heap[0]
            placed[slot] = shard
            heapreplace(heap, (size + slot_bytes.get(slot, 0), shard))
    return placed


def map_table(spark: SparkSession, placed: dict[int, int], version: int) -> DataFrame:
    """The map as a table ``version, virtual_slot, shard`` with one row per slot."""
    shards = F.split(F.lit(",".join(str(placed[s]) for s in range(SLOTS))), ",")
    return (spark.range(1).select(F.posexplode(shards).alias("virtual_slot", "shard"))
            .select(F.lit(version).alias("version"), "virtual_slot",
                    F.col("shard").cast("int").alias("shard")))


def assign_shards(records: DataFrame, shards: int, version: int = 1,
                  old: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Place ``records`` (``doc_id``, ``size`` and any others) in ``shards`` shards.

    Returns the records with ``virtual_slot``, ``shard`` and ``slot``, the place of the record
    within its shard (gapless from 0), and the written slot map.  An ``old`` map is edited
    rather than made anew.  Rows with a NULL or repeated ``doc_id`` share a virtual slot and
    are numbered like any other; a NULL size counts as 0.
    """
    spark = records.sparkSession
    scratch = Scratch(spark, "sharding")
    records = scratch.keep(records.withColumn("virtual_slot", virtual_slot()))
    totals = records.groupBy("virtual_slot").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count("*").alias("rows"))
    slot_bytes = {r.virtual_slot: r.bytes for r in totals.collect()}  # SLOTS rows at most
    before = {r.virtual_slot: r.shard for r in old.collect()} if old is not None else None
    placed = scratch.keep(map_table(spark, place_slots(slot_bytes, shards, before), version))

    # Numbers within a slot, shifted by the rows of the shard's slots before it.
    shard_order = Window.partitionBy("shard").orderBy("virtual_slot")
    offsets = (totals.join(placed, "virtual_slot")
               .select("virtual_slot", "shard",
                       (F.sum("rows").over(shard_order) - F.col("rows")).alias("offset")))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    numbered = (records.withColumn("place", F.row_number().over(within))
                .join(F.broadcast(offsets), "virtual_slot")  # SLOTS rows at most
                .withColumn("slot", F.col("offset") + F.col("place") - 1)
                .drop("offset", "place"))
    return numbered, placed
