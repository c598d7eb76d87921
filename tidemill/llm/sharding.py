"""Put records into shards of nearly equal bytes through virtual slots.

Each record hashes into one of a few thousand fixed slots. The bytes of every
slot are summed, and a small map says which shard holds which slot. The map is
stored by version: rebalancing writes a new version that moves as few slots as
it needs, and records of all other slots stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.sources.tables import read_source
from tidemill.workspace import fresh_folder, store

SLOTS = 4096
SHARDS = 24
ROW_OVERHEAD = 8

MAP_SCHEMA = "version int, virtual_slot int, shard int"


@dataclass(frozen=True)
class SlotLoad:
    """What one virtual slot holds."""

    size: int
    rows: int


def slotted_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One narrow row per document: ``doc_id, size, text_crc32, virtual_slot``.

    ``size`` is the text's UTF-8 bytes plus a fixed overhead; a null text counts
    as no bytes and as an empty text in the checksum. The slot comes from the id,
    the size and the checksum, so repeated ids with different texts spread out,
    rows without an id do too, and rows equal in all three share a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    slot = F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(slots)).cast("int")
    return sized.withColumn("virtual_slot", slot)


def slot_loads(records: DataFrame) -> dict[int, SlotLoad]:
    """Bytes and rows per occupied slot: at most one entry per slot, whatever the input."""
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    return {r.virtual_slot: SlotLoad(r["size"], r["n"]) for r in loads.collect()}


def first_map(slots: int = SLOTS, shards: int = SHARDS) -> dict[int, int]:
    """The map before anything is known of the data: slots dealt out in turn."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance(slot_map: dict[int, int], loads: dict[int, SlotLoad], shards: int = SHARDS) -> dict[int, int]:
    """The edited map: slots move from the fullest to the emptiest shard while that narrows the gap.

    It ends when no slot of the fullest shard is smaller than the gap between
    the two, so the gap left is below that shard's smallest slot.
    """
    edited = dict(slot_map)
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, load in loads.items():
        held[edited[slot]][slot] = load.size
    total = [sum(h.values()) for h in held]
    while True:
        full, empty = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[empty]
        movable = [slot for slot, size in held[full].items() if size < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(2 * held[full][s] - gap), s))
        size = held[full].pop(slot)
        held[empty][slot] = size
        total[full] -= size
        total[empty] += size
        edited[slot] = empty


def save_map(spark: SparkSession, path: str, version: int, slot_map: dict[int, int]) -> None:
    """Add one version of the map to the map table at ``path``; earlier versions stay."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """One version of the map, the latest unless named."""
    table = spark.read.schema(MAP_SCHEMA).parquet(path)
    wanted = F.lit(version) if version is not None else F.lit(table.agg(F.max("version")).first()[0])
    return {r.virtual_slot: r.shard for r in table.where(F.col("version") == wanted).collect()}


def place_records(records: DataFrame, slot_map: dict[int, int], loads: dict[int, SlotLoad]) -> DataFrame:
    """Give each record its ``shard`` and its position ``slot`` there, from 0 without gaps.

    Positions are counted within each virtual slot and shifted by the rows of
    the shard's earlier slots, so no shard is ever sorted as a whole.
    """
    filled: dict[int, int] = {}
    rows = []
    for virtual_slot in sorted(loads):
        shard = slot_map[virtual_slot]
        rows.append((virtual_slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + loads[virtual_slot].rows
    spark = records.sparkSession
    placed = spark.createDataFrame(rows, "virtual_slot int, shard int, first_slot long")
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(in_slot) - 1)
        # one row per virtual slot at most
        .join(F.broadcast(placed), "virtual_slot")
        .withColumn("slot", F.col("first_slot") + F.col("place"))
        .drop("first_slot", "place")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """All documents with their shard, by a map balanced for these documents.

    The map's first version deals slots out in turn; the second is edited for
    the bytes found. Both are kept in the table at ``map_path`` (a fresh folder
    unless given). Returns ``virtual_slot, doc_id, size, text_crc32, shard,
    slot``, one row per input row; an empty table gives no rows.
    """
    spark = docs.sparkSession
    records = store(slotted_records(docs, slots), "slotted-records")
    loads = slot_loads(records)
    path = map_path or fresh_folder(spark, "slot-map")
    save_map(spark, path, 1, first_map(slots, shards))
    save_map(spark, path, 2, rebalance(load_map(spark, path), loads, shards))
    return place_records(records, load_map(spark, path), loads)


def shard_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 24 of nearly equal bytes, with its position in the shard."""
    return shard_documents(read_source(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
