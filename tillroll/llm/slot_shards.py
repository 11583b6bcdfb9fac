"""Shards of near-equal size through fixed virtual slots.

Every record hashes into one of some thousands of slots, for good. A small, versioned table says
which shard holds each slot; rebalancing or adding a shard edits that table, and only the records
of moved slots move. Bytes are summed per slot first, so the table balances sizes however uneven
the records are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.shared import new_folder

SLOTS = 4096
MAP_SCHEMA = "slot int, shard int, rows long, bytes long, first long"


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, decided by its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot: Column, size: Column) -> list[tuple[int, int, int]]:
    """(slot, rows, bytes) of every slot in use: at most as many rows as there are slots."""
    sums = records.groupBy(slot.alias("slot")).agg(F.count("*").alias("rows"), F.sum(size).alias("bytes"))
    return sorted(tuple(r) for r in sums.collect())


def balance(loads: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """A first slot-to-shard map: the largest slots in turn go to the lightest shard."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for slot, _, size in sorted(loads, key=lambda x: (-x[2], x[0])):
        weight, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (weight + size, shard))
    return out


def rebalance(owner: dict[int, int], loads: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """An edited map for ``shards`` shards that moves few slots.

    Slots of dropped shards move first; then each move takes from the heaviest shard the largest
    slot that narrows its gap to the lightest one, until none does.
    """
    size = {slot: load for slot, _, load in loads}
    out = {slot: owner.get(slot, -1) for slot in size}
    weight = dict.fromkeys(range(shards), 0)
    held: dict[int, list[tuple[int, int]]] = {s: [] for s in range(shards)}
    loose = []
    for slot, shard in out.items():
        if shard in weight:
            weight[shard] += size[slot]
            held[shard].append((size[slot], slot))
        else:
            loose.append((size[slot], slot))
    for load, slot in sorted(loose, reverse=True):
        shard = min(weight, key=lambda s: (weight[s], s))
        out[slot], weight[shard] = shard, weight[shard] + load
        held[shard].append((load, slot))
    while True:
        high, low = max(weight, key=lambda s: (weight[s], -s)), min(weight, key=lambda s: (weight[s], s))
        gap = weight[high] - weight[low]
        fitting = [x for x in held[high] if 0 < x[0] < gap and x[0] <= max(gap // 2, 1)]
        if not fitting:
            return out
        load, slot = move = max(fitting)
        held[high].remove(move)
        held[low].append(move)
        out[slot] = low
        weight[high] -= load
        weight[low] += load


def write_map(spark: SparkSession, owner: dict[int, int], loads: list[tuple[int, int, int]], folder: str, version: int) -> None:
    """Store a version of the map under ``folder``. Older versions stay as they are.

    ``first`` is the number of rows in the same shard's earlier slots.
    """
    before: dict[int, int] = {}
    rows = []
    for slot, count, size in loads:
        shard = owner[slot]
        rows.append(f"{slot} {shard} {count} {size} {before.get(shard, 0)}")
        before[shard] = before.get(shard, 0) + count
    fields = F.split("row", " ")
    names = [x.split() for x in MAP_SCHEMA.split(", ")]
    table = spark.range(1).select(F.explode(F.split(F.lit(",".join(rows)), ",")).alias("row")).where("row != ''")
    table.select(*(fields[i].cast(kind).alias(name) for i, (name, kind) in enumerate(names))).coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def shard_records(records: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Place every record in one of ``shards`` shards of near-equal bytes.

    Returns one row per input row: id_col, size (UTF-8 bytes of the text and one; a null text has
    none), text_crc32 (0 for null), shard, slot (the record's place in its shard, without gaps from
    0) and virtual_slot. The map is stored as version 1 under ``folder``, by default a new shared
    folder. Repeated ids share a virtual slot; null ids share one as well. Shards are as even as
    the largest records allow. Other columns are ignored.
    """
    spark = records.sparkSession
    rows = records.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text_col), F.lit(0)).cast("long").alias("text_crc32"),
        slot_of(F.col(id_col)).alias("virtual_slot"),
    )
    loads = slot_loads(rows, F.col("virtual_slot"), F.col("size"))
    folder = folder or new_folder(spark, "slot-map")
    write_map(spark, balance(loads, shards), loads, folder, 1)
    owner = F.broadcast(read_map(spark, folder, 1).select(F.col("slot").alias("virtual_slot"), "shard", "first"))
    place = F.row_number().over(W.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")) - 1
    return rows.withColumn("place", place).join(owner, "virtual_slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "virtual_slot"
    )
