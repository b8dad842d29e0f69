"""Dealing records into shards of near equal bytes through a fixed number of slots.

A record's hash gives its slot, for good. A small table says which shard each slot belongs to.
Rebalancing edits that table and stores it as a new version: only slots of overfull shards move,
and the records of all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horaire.llm.staging import new_folder, stage
from horaire.sources.storage import read_table

#: Slots; also the bound of every table of slots that is broadcast or gathered.
SLOTS = 8192
#: A shard may exceed the mean by this share before it gives slots away.
TOLERANCE = 0.01
MAP_COLUMNS = "virtual_slot int, shard int, bytes long"


def with_slot(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``size`` (bytes of UTF-8 and 1), ``text_crc32`` and ``virtual_slot``; narrow but for one small broadcast.

    Id and text decide the slot. Only where equal rows hold more than a slot's share of all bytes,
    these copies are dealt over all slots by their place in the scan. At most ``slots`` rows can be that heavy.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.withColumns({
        "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary")),
        "_hash": F.xxhash64("doc_id", "text"),
    })
    weights = sized.groupBy("_hash").agg(F.sum("size").alias("_bytes"))
    total = sized.agg(F.sum("size")).scalar()
    heavy = weights.filter(F.col("_bytes") * slots > total).select("_hash", F.lit(True).alias("_heavy"))
    salt = F.when(F.col("_heavy"), F.monotonically_increasing_id()).otherwise(0)
    return sized.join(F.broadcast(heavy), "_hash", "left").withColumn(
        "virtual_slot", F.pmod(F.pmod("_hash", F.lit(slots)) + salt, F.lit(slots)).cast("int")).drop("_hash", "_heavy")


def _place(released: Column, loads: Column) -> Column:
    """Each released slot, largest first, goes to the shard with the fewest bytes so far."""
    def put(state: Column, slot: Column) -> Column:
        shard = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == shard, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard"),
                                                       slot["bytes"].alias("bytes")))).alias("placed"))

    none = F.array().cast("array<struct<virtual_slot:int,shard:int,bytes:bigint>>")
    return F.aggregate(released, F.struct(loads.alias("loads"), none.alias("placed")), put)["placed"]


def rebalance(sizes: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """The next slot map ``virtual_slot, shard, bytes`` for ``sizes(virtual_slot, bytes)``.

    Slots stay in the shard that ``current`` names while it is at most ``TOLERANCE`` above the mean;
    the smallest ones over that are given to the emptiest shards. Shards may be added or taken away. Every slot has
    a row, empty ones too. All tables here have ``slots`` rows at most.
    """
    every = sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    known = every.join(sizes.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes")), "virtual_slot", "left").fillna(0, ["bytes"])
    if current is None:
        known = known.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = known.join(current.select("virtual_slot", "shard"), "virtual_slot", "left").withColumn(
            "shard", F.when(F.col("shard") < shards, F.col("shard")))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    limit = known.agg(F.sum("bytes") * (1 + TOLERANCE) / shards).scalar()
    judged = known.withColumn("_stays", F.col("shard").isNotNull() & (F.sum("bytes").over(largest_first) <= limit))
    kept = judged.filter("_stays").select("virtual_slot", "shard", "bytes")
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate(F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("long"), lambda sum_, k: sum_ + k["bytes"]))
    gathered = judged.agg(
        F.array_sort(F.collect_list(F.when(~F.col("_stays"), F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes")))).alias("released"),
        F.collect_list(F.when(F.col("_stays"), F.struct("shard", "bytes"))).alias("kept"))
    moved = gathered.select(F.explode(_place(F.col("released"), loads)).alias("p")).select("p.*")
    return kept.unionByName(moved)


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write a version of the slot map beside the earlier ones and read it back."""
    path = f"{folder.rstrip('/')}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.schema(MAP_COLUMNS).parquet(path)


def slot_sizes(slotted: DataFrame) -> DataFrame:
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))


def number_rows(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``slotted`` with its ``shard`` and ``slot``, its place there, without gaps from 0.

    Rows are numbered within their virtual slot, after the rows of all earlier slots of the shard.
    """
    counts = slotted.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard").join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return slotted.withColumn("_row", F.row_number().over(own) - 1).join(F.broadcast(starts), "virtual_slot").withColumn(
        "slot", F.col("_start") + F.col("_row")).drop("_row", "_start", "_n")


def write_shards(docs: DataFrame, slot_map: DataFrame, folder: str, slots: int = SLOTS) -> None:
    """Write whole records as Parquet, a folder ``shard=<n>`` for each shard of the map."""
    placed = with_slot(docs, slots).join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")
    placed.select(*docs.columns, "shard").write.partitionBy("shard").parquet(folder)


def assign_shards(docs: DataFrame, folder: str, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """Shard and place of each row of ``docs(doc_id, text)``; the slot map is stored in ``folder`` as version 1.

    Columns: ``doc_id, size, text_crc32, virtual_slot, shard, slot``. Null counts as the empty text,
    of size 1. Every row gives a row, repeated ones and null ids too; other columns are ignored. An
    empty table gives none, and a map of empty slots.
    """
    slotted = stage(with_slot(docs.select("doc_id", "text"), slots).drop("text"), "slotted")
    slot_map = store_map(rebalance(slot_sizes(slotted), shards, slots=slots), folder, 1)
    return number_rows(slotted, slot_map).select("doc_id", "size", "text_crc32", "virtual_slot", "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), new_folder(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
