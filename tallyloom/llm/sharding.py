"""Split records into shards of near-equal size using a fixed number of virtual slots.

A record's slot is a hash of its id and text, so it is stable and independent of other records, and
duplicates of a very common text are spread across all slots. Only the small slot-to-shard map
depends on the data. Rebalancing or changing the shard count updates the map and saves it as a new
version, and only records in the reassigned slots have to move.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length, pmod, xxhash64

from tallyloom.llm.corpus import materialize, text_or_empty
from tallyloom.operators.ordered import OrderedGroups, running_sum
from tallyloom.sources import filesystem

SHARDS = 16
VIRTUAL_SLOTS = 4096

# Rebalancing stops once no two shards differ by more than this fraction of the mean shard size.
TOLERANCE = 0.01


class SlotMap(NamedTuple):
    version: int
    n_shards: int
    shard_of_slot: tuple[int, ...]

    def virtual_slot(self) -> Column:
        """Return a row's virtual slot, hashed from its ``doc_id`` and ``text``."""
        record_hash = xxhash64(col("doc_id").cast("long"), text_or_empty())
        return pmod(record_hash, lit(len(self.shard_of_slot))).cast("int")

    def shard(self, virtual_slot: Column) -> Column:
        return _int_array_literal(self.shard_of_slot)[virtual_slot]


class SlotMapStore:
    """Versioned slot map storage. Each version is a Parquet directory, visible once committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)

    def versions(self) -> list[int]:
        def is_committed(version: int) -> bool:
            return filesystem.exists(self._spark, f"{self._folder(version)}/_SUCCESS")

        return list(filter(is_committed, self._begun()))

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version, or the latest by default. Return None if the store is empty."""
        version = version or max(self.versions(), default=None)
        if version is None:
            return None
        row = self._spark.read.parquet(
            filesystem.literally(self._folder(version))
        ).first()
        return SlotMap(version, row.n_shards, tuple(row.shard_of_slot))

    def save(self, slot_map: SlotMap) -> SlotMap:
        """Save the map as the next version and return it with the new version number."""
        version = max(self._begun(), default=0) + 1
        self._spark.range(1, numPartitions=1).select(
            lit(slot_map.n_shards).alias("n_shards"),
            _int_array_literal(slot_map.shard_of_slot).alias("shard_of_slot"),
        ).write.parquet(self._folder(version))
        return slot_map._replace(version=version)

    def _begun(self) -> list[int]:
        names = filesystem.list_child_names(self._spark, self._path)
        return sorted(
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/v{version:06d}"


def assign_shards(
    docs: DataFrame,
    store: SlotMapStore,
    n_shards: int = SHARDS,
    n_slots: int = VIRTUAL_SLOTS,
) -> DataFrame:
    """Assign documents to shards balanced by byte size, starting from the store's latest map.

    A changed map is saved as a new version; ``n_slots`` applies only to the first version.
    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``virtual_slot``, ``shard``, the zero-based ``position`` within the shard, and ``map_version``.

    Null text is treated as empty. Positions are ordered by virtual slot, id (nulls first) and
    checksum, and duplicate rows get distinct positions. Ties between equally loaded shards go to
    the lowest shard number. Documents are never split, so one larger than the mean shard size
    produces an oversized shard. Empty input returns no rows and assigns slots round-robin.
    """
    previous_map, text = store.load(), text_or_empty()
    slot_map = previous_map or SlotMap(0, 0, (-1,) * n_slots)
    records_df = materialize(
        docs.select(
            col("doc_id").cast("long"),
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text.cast("binary")).alias("text_crc32"),
            slot_map.virtual_slot().alias("virtual_slot"),
        )
    )
    slot_map = _rebalance_slot_map(records_df, slot_map, n_shards)
    if slot_map != previous_map:
        slot_map = store.save(slot_map)

    sharded_df = records_df.withColumn("shard", slot_map.shard(col("virtual_slot")))
    shards = OrderedGroups(
        sharded_df, ["shard"], ["virtual_slot", "doc_id", "text_crc32", "size"]
    )
    numbered_df = shards.before(shards.rows, position=running_sum(lit(1)))
    columns = ["doc_id", "size", "text_crc32", "virtual_slot", "shard", "position"]
    return numbered_df.select(*columns, lit(slot_map.version).alias("map_version"))


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> str:
    """Write the documents with all their columns, partitioned into ``shard=N`` directories.

    Returns the partition column name, with underscores appended if it collides with an existing
    column. Multiple tasks write to each shard, so a shard may be far larger than one task can handle.
    """
    partition_col = "shard"
    while partition_col in map(str.lower, docs.columns):
        partition_col += "_"
    sharded_df = docs.withColumn(partition_col, slot_map.shard(slot_map.virtual_slot()))
    sharded_df.hint("rebalance", partition_col).write.partitionBy(
        partition_col
    ).parquet(str(path))
    return partition_col


def rebalance(
    shard_of_slot: Sequence[int], slot_bytes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Balance shard sizes while reassigning few slots.

    Slots without a valid shard go to the least loaded shard, largest slot first. Then the most
    loaded shard that can narrow its gap to the least loaded one moves the slot that narrows it
    most. This repeats until no move helps.
    """
    shards = np.array(shard_of_slot)
    is_assigned = (shards >= 0) & (shards < n_shards)
    loads = np.bincount(shards[is_assigned], slot_bytes[is_assigned], n_shards)
    load_heap = sorted(zip(loads.tolist(), range(n_shards), strict=True))
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        load, least_loaded = load_heap[0]
        shards[slot] = least_loaded if slot_bytes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], least_loaded))

    while True:
        loads = np.bincount(shards, slot_bytes, n_shards)
        gaps = (loads - loads.min())[shards]
        gains = np.where(
            gaps > TOLERANCE * loads.mean(), slot_bytes * (gaps - slot_bytes), 0
        )
        if gains.max() <= 0:
            return shards
        in_source_shard = gaps == gaps[gains > 0].max()
        shards[np.argmax(gains * in_source_shard)] = loads.argmin()


def _rebalance_slot_map(
    records_df: DataFrame, slot_map: SlotMap, n_shards: int
) -> SlotMap:
    if not 1 <= n_shards <= len(slot_map.shard_of_slot):
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    slot_bytes = np.zeros(len(slot_map.shard_of_slot))
    for slot, size in records_df.groupBy("virtual_slot").sum("size").collect():
        slot_bytes[slot] = size
    shards = rebalance(slot_map.shard_of_slot, slot_bytes, n_shards)
    return slot_map._replace(n_shards=n_shards, shard_of_slot=tuple(shards.tolist()))


def _int_array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})").cast("array<int>")
