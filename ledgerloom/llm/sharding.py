"""Shards of near-equal size, through a fixed set of virtual slots.

A document's key is hashed into one of thousands of slots, once and for all. A small
versioned table says which shard holds each slot. When data grows or the number of
shards changes, only that table is edited: a few slots move, all others stay.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.warehouse import latest_version, write_version
from ledgerloom.session import state_path

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; rows without a key are spread by a running number."""
    spread = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), spread)), F.lit(slots)).cast("int")


def rebalance(slot_map: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit ``slot -> shard`` so that ``shards`` shards hold near-equal bytes.

    New slots, slots of shards that no longer exist and the excess of overfull shards
    are dealt out, largest first, to the emptiest shard. All other slots stay.
    """
    held = defaultdict(list)
    loose = []
    for slot, size in slot_bytes.items():
        if slot_map.get(slot, shards) < shards:
            held[slot_map[slot]].append((size, slot))
        else:
            loose.append((size, slot))
    fair = sum(slot_bytes.values()) / shards
    load = []
    for shard in range(shards):
        total = sum(size for size, _ in held[shard])
        for size, slot in sorted(held[shard]):
            if total <= fair:
                break
            total -= size
            loose.append((size, slot))
        load.append((total, shard))
    heapq.heapify(load)
    edited = {slot: shard for slot, shard in slot_map.items() if shard < shards}
    for size, slot in sorted(loose, key=lambda x: (-x[0], x[1])):
        total, shard = heapq.heappop(load)
        edited[slot] = shard
        heapq.heappush(load, (total + size, shard))
    return edited


def save_slot_map(spark: SparkSession, slot_map: dict[int, int], folder: str) -> str:
    """Write the map as a new version under ``folder``; earlier ones stay readable."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "slot int, shard int")
    return write_version(rows.coalesce(1), folder)


def load_slot_map(spark: SparkSession, folder: str) -> dict[int, int]:
    """The newest version under ``folder``; empty if there is none."""
    path = latest_version(spark, folder)
    return {row.slot: row.shard for row in spark.read.parquet(path).collect()} if path else {}


def assign_shards(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, shard, position`` for every document.

    ``size`` is the UTF-8 bytes of the text (null: none) plus one. ``position`` numbers
    the rows of a shard from 0 without gaps. With ``map_folder`` the newest map there is
    edited and a new version written; without it the map is made for this call. Repeated
    ids share a slot. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(F.col("doc_id"), slots).alias("virtual_slot"),
    )
    # Texts are read once: later steps use this table of a few bytes a document.
    sizes = spark.read.parquet(write_version(sizes, state_path(spark, "document_sizes")))
    # One row for each virtual slot, whatever the number of documents.
    totals = sizes.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    folder = map_folder or state_path(spark, "slot_map", os.urandom(8).hex())
    slot_map = rebalance(load_slot_map(spark, folder) if map_folder else {}, {r.virtual_slot: r.bytes for r in totals}, shards)
    save_slot_map(spark, slot_map, folder)

    filled = [0] * shards
    placed = []
    for row in sorted(totals, key=lambda r: r.virtual_slot):
        shard = slot_map[row.virtual_slot]
        placed.append((row.virtual_slot, shard, filled[shard]))
        filled[shard] += row.rows
    places = spark.createDataFrame(placed, "virtual_slot int, shard int, before long")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        sizes.withColumn("nth", F.row_number().over(within))
        .join(F.broadcast(places), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("nth") - 1).alias("position"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, each row with its place in the shard."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
