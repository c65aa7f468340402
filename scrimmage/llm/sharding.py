"""Hash-based sharding with a fixed number of virtual slots.

Each document id hashes to a stable slot, one of several thousand. A small, versioned slot map assigns slots to
shards. Rebalancing or changing the shard count updates the map and copies only the reassigned slots.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from scrimmage.llm.documents import select_unique_texts
from scrimmage.sources.files import glob_paths, read_json, write_json
from scrimmage.workspace import new_workspace_path

DEFAULT_SLOTS = 8192
DEFAULT_TOLERANCE = 0.02
ID_BYTES = 8

_SHARD_SCHEMA = (
    "doc_id long, text string, size long, virtual_slot int, row_in_slot int, shard int"
)


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    Records each slot's shard, row count, size in bytes and home version (the version whose data files contain it).
    """

    version: int
    shard_count: int
    shards: list[int]
    slot_rows: list[int]
    slot_bytes: list[int]
    homes: list[int]
    moved_slots: list[int]

    def rows_ahead(self) -> list[int]:
        """Return each slot's starting row offset within its shard, with slots in ascending order."""
        shard_rows, offsets = [0] * self.shard_count, []
        for shard, row_count in zip(self.shards, self.slot_rows, strict=True):
            offsets.append(shard_rows[shard])
            shard_rows[shard] += row_count
        return offsets


class ShardedCorpus:
    """A directory containing every version of the slot map and the data files written for each version.

    Files are immutable, so old versions remain readable. A reassigned slot therefore leaves a stale copy
    in its previous shard's files, which ``read`` filters out.

    Null texts are stored as empty strings, and a document's size is its UTF-8 byte length plus the size of its id.
    Long texts are never split across shards. Rows with a null id are dropped, and rows with the same id are
    treated as one document. Slots are assigned by id, so duplicate texts do not cause shard skew.
    Other columns are not stored, and empty input produces a slot map with empty shards.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, slots: int = DEFAULT_SLOTS
    ):
        self.spark = spark
        self.folder = folder or new_workspace_path(spark, "shards")
        self.slots = slots

    def write(
        self, docs: DataFrame, shard_count: int, tolerance: float = DEFAULT_TOLERANCE
    ) -> SlotMap:
        """Balance the slot map for ``docs``, write the shards, and publish both as the next version.

        An existing map is adjusted only until shard sizes differ by at most ``tolerance`` times the mean shard size.
        """
        previous = self._map_to_edit(shard_count)
        records = select_unique_texts(docs).select(
            "*",
            (octet_length("text").cast("long") + ID_BYTES).alias("size"),
            pmod(xxhash64("doc_id"), self.slots).cast("int").alias("virtual_slot"),
        )
        slot_rows, slot_bytes = np.zeros((2, self.slots), np.int64)
        for slot, row_count, size in (
            records.groupBy("virtual_slot").agg(count("*"), F.sum("size")).collect()
        ):
            slot_rows[slot], slot_bytes[slot] = row_count, size

        slot_map = self._edited(previous, slot_rows, slot_bytes, shard_count, tolerance)
        # Number rows per slot so that no task has to process an entire shard.
        slot_window = Window.partitionBy("shard", "virtual_slot").orderBy("doc_id")
        sharded_df = self._with_shard(records, slot_map).repartitionByRange(
            "shard", "virtual_slot"
        )
        return self._publish(
            slot_map,
            sharded_df.withColumn("row_in_slot", row_number().over(slot_window) - 1),
        )

    def rebalance(
        self, shard_count: int, tolerance: float = DEFAULT_TOLERANCE
    ) -> SlotMap:
        """Publish a new version with ``shard_count`` shards, copying only the reassigned slots.

        Slot sizes come from the existing map, so no aggregation is needed and no text is shuffled.
        """
        previous = self._map_to_edit(shard_count)
        if previous is None:
            raise FileNotFoundError(f"{self.folder} has no shards to rebalance")
        slot_stats = np.array([previous.slot_rows, previous.slot_bytes])
        new_map = self._edited(previous, *slot_stats, shard_count, tolerance)
        home_versions = np.where(
            np.equal(new_map.shards, previous.shards), previous.homes, new_map.homes
        )
        moved_df = self._with_shard(
            self._stored(previous, new_map.moved_slots).drop("shard", "ahead"), new_map
        )
        sorted_df = moved_df.sortWithinPartitions(
            "shard", "virtual_slot", "row_in_slot"
        )
        return self._publish(replace(new_map, homes=home_versions.tolist()), sorted_df)

    def slot_map(self, version: int | None = None) -> SlotMap | None:
        """Load the slot map for ``version`` (default: latest), or return None. Incomplete writes are ignored."""
        for candidate in (
            [version] if version else sorted(self._versions(), reverse=True)
        ):
            if payload := read_json(self.spark, self._path(candidate, "slot_map.json")):
                return SlotMap(**payload)
        return None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the documents with their ``size``, ``virtual_slot``, ``shard`` and contiguous per-shard ``position``."""
        slot_map = self.slot_map(version)
        if slot_map is None:
            raise FileNotFoundError(f"{self.folder} has no such version of the shards")
        position = (col("ahead") + col("row_in_slot")).alias("position")
        df = self._stored(slot_map, range(len(slot_map.shards)))
        return df.select("doc_id", "text", "size", "virtual_slot", position, "shard")

    def _map_to_edit(self, shard_count: int) -> SlotMap | None:
        if not 1 <= shard_count <= self.slots:
            raise ValueError(
                f"shard_count must be between 1 and the {self.slots} slots"
            )
        previous = self.slot_map()
        if previous and len(previous.shards) != self.slots:
            raise ValueError(
                f"{self.folder} was sharded with {len(previous.shards)} slots, not {self.slots}"
            )
        return previous

    def _edited(
        self,
        previous: SlotMap | None,
        slot_rows: np.ndarray,
        slot_bytes: np.ndarray,
        shard_count: int,
        tolerance: float,
    ) -> SlotMap:
        """Build the next slot map, balanced by ``slot_bytes``, with the new version as every slot's home version."""
        previous_shards = (
            np.array(previous.shards) if previous else np.full(self.slots, -1)
        )
        shards = balance_slots(slot_bytes, previous_shards, shard_count, tolerance)
        moved_slots = np.flatnonzero(
            (shards != previous_shards) & (previous_shards >= 0)
        )
        version = max(self._versions(), default=0) + 1
        home_versions = [version] * self.slots
        return SlotMap(
            version,
            shard_count,
            shards.tolist(),
            slot_rows.tolist(),
            slot_bytes.tolist(),
            home_versions,
            moved_slots.tolist(),
        )

    def _publish(self, slot_map: SlotMap, df: DataFrame) -> SlotMap:
        df.write.parquet(self._path(slot_map.version, "data"), partitionBy="shard")
        write_json(
            self.spark, self._path(slot_map.version, "slot_map.json"), asdict(slot_map)
        )
        return slot_map

    def _stored(self, slot_map: SlotMap, slots: Sequence[int]) -> DataFrame:
        """Read each of ``slots`` from its home version, adding the slot's starting row offset as ``ahead``."""

        def read_version(version: int) -> DataFrame:
            df = self.spark.read.schema(_SHARD_SCHEMA).parquet(
                self._path(version, "data")
            )
            return df.withColumn("home", lit(version))

        union_df = reduce(
            DataFrame.unionByName, map(read_version, sorted(set(slot_map.homes)))
        )
        return union_df.join(
            self._by_slot(slot_map, slots).drop("shard"), ["virtual_slot", "home"]
        ).drop("home")

    def _with_shard(self, df: DataFrame, slot_map: SlotMap) -> DataFrame:
        return df.join(
            self._by_slot(slot_map, range(self.slots)).select("virtual_slot", "shard"),
            "virtual_slot",
        )

    def _by_slot(self, slot_map: SlotMap, slots: Sequence[int]) -> DataFrame:
        """Build a broadcast lookup table for ``slots``. The slot count is fixed, so it stays small for any corpus."""
        columns = [
            range(len(slot_map.shards)),
            slot_map.shards,
            slot_map.homes,
            slot_map.rows_ahead(),
        ]
        lookup = pa.table(
            list(np.array(columns)[:, list(slots)]),
            names=["virtual_slot", "shard", "home", "ahead"],
        )
        return broadcast(
            self.spark.createDataFrame(
                lookup, "virtual_slot int, shard int, home int, ahead long"
            )
        )

    def _versions(self) -> list[int]:
        matches = (
            re.search(r"/version-(\d+)$", path)
            for path in glob_paths(self.spark, self.folder, "version-*")
        )
        return [int(match[1]) for match in matches if match]

    def _path(self, version: int, name: str) -> str:
        return f"{self.folder}/version-{version:06d}/{name}"


def balance_slots(
    slot_bytes: np.ndarray,
    previous_shards: np.ndarray,
    shard_count: int,
    tolerance: float,
) -> np.ndarray:
    """Assign each slot to a shard with few changes to ``previous_shards``, where -1 marks an unassigned slot.

    Slots without a valid shard go to the least loaded shard, largest first. Then, repeatedly, the most loaded
    shard that can reduce its gap to the least loaded one transfers the slot that reduces the gap most.
    """
    shards = previous_shards.copy()
    unassigned = (shards < 0) | (shards >= shard_count)
    loads = np.zeros(shard_count, np.int64)
    np.add.at(loads, shards[~unassigned], slot_bytes[~unassigned])
    for slot in sorted(np.flatnonzero(unassigned), key=lambda slot: -slot_bytes[slot]):
        # Assign empty slots round-robin, since future documents will fill them.
        shards[slot] = loads.argmin() if slot_bytes[slot] else slot % shard_count
        loads[shards[slot]] += slot_bytes[slot]
    while True:
        least_loaded = loads.argmin()
        gaps = loads[shards] - loads[least_loaded]
        movable = np.flatnonzero(
            (gaps > tolerance * loads.mean()) & (slot_bytes > 0) & (slot_bytes < gaps)
        )
        if not movable.size:
            return shards
        movable = movable[gaps[movable] == gaps[movable].max()]
        slot = movable[np.abs(gaps[movable] - 2 * slot_bytes[movable]).argmin()]
        loads[shards[slot]] -= slot_bytes[slot]
        loads[least_loaded] += slot_bytes[slot]
        shards[slot] = least_loaded
