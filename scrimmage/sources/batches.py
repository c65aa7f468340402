"""Parquet tables that are written incrementally, one batch at a time.

Each batch is written to a new directory (a segment) and is committed only once the table's manifest references it, so
an interrupted job can safely retry its last batch. Whenever ``fan_in`` segments accumulate at one level, they are
compacted into one segment at the next level, which keeps the segment count roughly logarithmic in the number of
batches. Segments are discovered through the manifest, never by listing the table directory.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from scrimmage.operators.joins import lookup_join
from scrimmage.sources.files import glob_paths, read_json, write_json

DEFAULT_FAN_IN = 8


class Segment(NamedTuple):
    folder: str
    level: int
    partitions: list[str] | None


@dataclass(frozen=True)
class Manifest:
    version: int
    last_batch_id: int
    schema: dict | None
    segments: list[Segment]


class BatchLog:
    """An append-only table of all committed batches, with each row's batch ID in the ``batch`` column.

    Compacted segments are sorted by ``sort_by`` to enable data skipping on those columns. ``partition_by``
    names a column of short string values that ``read`` can use for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_by: Sequence[str] = (),
        partition_by: str | None = None,
        fan_in: int = DEFAULT_FAN_IN,
    ):
        self.spark = spark
        self.path = path
        self.sort_by = list(sort_by)
        self.partition_by = partition_by
        self.fan_in = fan_in

    def manifest(self) -> Manifest:
        """Return the latest manifest. Writes alternate between two files, so a failed write leaves one intact."""
        manifests = filter(
            None,
            (
                read_json(self.spark, f"{self.path}/manifest-{slot}.json")
                for slot in (0, 1)
            ),
        )
        latest = max(manifests, key=lambda manifest: manifest["version"], default=None)
        if latest is None:
            return Manifest(0, -1, None, [])
        return Manifest(
            **latest
            | {"segments": [Segment(*segment) for segment in latest["segments"]]}
        )

    def exists(self) -> bool:
        return self.manifest().version > 0

    def next_batch_id(self) -> int:
        return self.manifest().last_batch_id + 1

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch and return the written rows. Idempotent: a committed batch ID is not appended again."""
        previous = self.manifest()
        rows = rows.withColumn("batch", lit(batch_id).cast("long"))
        new_segment = self._store(rows, level=0)
        if batch_id > previous.last_batch_id:
            segments = [*previous.segments, new_segment]
            while (
                len(segments) >= self.fan_in
                and segments[-self.fan_in].level == segments[-1].level
            ):
                older = segments[: -self.fan_in]
                to_compact = segments[-self.fan_in :]
                compacted_df = self._merge(
                    to_compact, rows.schema, is_everything=not older
                )
                compacted_df = (
                    compacted_df.orderBy(*self.sort_by)
                    if self.sort_by
                    else compacted_df
                )
                segments = [*older, self._store(compacted_df, to_compact[0].level + 1)]
            updated = Manifest(
                previous.version + 1, batch_id, rows.schema.jsonValue(), segments
            )
            write_json(
                self.spark,
                f"{self.path}/manifest-{updated.version % 2}.json",
                vars(updated),
            )
        return self._scan([new_segment], rows.schema).drop("batch")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._scan(*self._contents(), partitions)

    def _contents(self) -> tuple[list[Segment], StructType]:
        manifest = self.manifest()
        if not manifest.segments:
            raise FileNotFoundError(f"no complete batch in {self.path}")
        return manifest.segments, StructType.fromJson(manifest.schema)

    def _store(self, rows: DataFrame, level: int) -> Segment:
        folder = f"segment-{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        if self.partition_by is None:
            rows.write.parquet(path)
            return Segment(folder, level, None)
        partitioned_df = rows.withColumn("_part", col(self.partition_by)).hint(
            "rebalance", "_part"
        )
        partitioned_df.write.parquet(path, partitionBy="_part")
        return Segment(
            folder,
            level,
            [
                subdir.rpartition("=")[2]
                for subdir in glob_paths(self.spark, path, "_part=*")
            ],
        )

    def _scan(
        self,
        segments: Sequence[Segment],
        schema: StructType,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        folders = []
        for folder, _, segment_partitions in segments:
            selected = [
                value
                for value in segment_partitions or []
                if partitions is None or value in partitions
            ]
            folders += (
                [folder]
                if segment_partitions is None
                else [f"{folder}/_part={value}" for value in selected]
            )
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _merge(
        self, segments: Sequence[Segment], schema: StructType, is_everything: bool
    ) -> DataFrame:
        return self._scan(segments, schema)


class _ChangeLog(BatchLog):
    """A change log keyed by ``sort_by``, where the latest batch containing a key supersedes its earlier rows."""

    def current(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return (
            self._newest(*self._contents(), key_filter)
            .filter("NOT _deleted")
            .drop("_deleted", "batch")
        )

    def _merge(
        self, segments: Sequence[Segment], schema: StructType, is_everything: bool
    ) -> DataFrame:
        latest_df = self._newest(segments, schema, lambda rows: rows)
        # Retain tombstones as long as an older segment may still contain their keys.
        return latest_df.filter("NOT _deleted") if is_everything else latest_df

    def _newest(
        self,
        segments: Sequence[Segment],
        schema: StructType,
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        df = key_filter(self._scan(segments, schema))
        if len(segments) == 1:
            return df
        max_batch_df = (
            key_filter(self._scan(segments[1:], schema))
            .groupBy(*self.sort_by)
            .agg(F.max("batch").alias("_newest"))
        )
        versions_df = lookup_join(df, max_batch_df, self.sort_by, "left")
        return versions_df.filter("_newest IS NULL OR batch = _newest").drop("_newest")


class KeyedTable:
    """A merge-on-read table with upserts and deletes. Write cost scales with the changes, not the table size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fan_in: int = DEFAULT_FAN_IN,
    ):
        self.changes = _ChangeLog(spark, f"{path}/changes", keys, fan_in=fan_in)
        self.keys = list(keys)

    def exists(self) -> bool:
        return self.changes.exists()

    def upsert(
        self,
        rows: DataFrame,
        touched: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by key, delete keys that appear only in ``touched``, and return the written ``rows``.

        Streaming callers pass their own ``batch_id`` to make retries idempotent.
        """
        batch_id = self.changes.next_batch_id() if batch_id is None else batch_id
        changes_df = rows.withColumn("_deleted", lit(False))
        if touched is not None:
            tombstones_df = touched.select(*self.keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return (
            self.changes.write(batch_id, changes_df)
            .filter("NOT _deleted")
            .drop("_deleted")
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current snapshot. ``key_filter`` filters on key columns before the batches are merged."""
        return self.changes.current(key_filter)


def split_by_time(
    feed_df: DataFrame, time_column: str, num_batches: int
) -> list[DataFrame]:
    """Split a recorded feed into ``num_batches`` batches covering equal time intervals, oldest first."""
    epoch_micros = unix_micros(time_column)
    min_micros, max_micros = feed_df.agg(
        F.min(epoch_micros), F.max(epoch_micros)
    ).first()
    if min_micros is None:
        return [feed_df] * num_batches
    bounds = [
        min_micros + (max_micros + 1 - min_micros) * index // num_batches
        for index in range(num_batches + 1)
    ]
    timestamps = [timestamp_micros(lit(bound)) for bound in bounds]
    return [
        feed_df.filter((col(time_column) >= start) & (col(time_column) < end))
        for start, end in pairwise(timestamps)
    ]
