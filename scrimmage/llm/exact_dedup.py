"""Exact deduplication using Grace hash partitioning.

Records are hashed into buckets. A bucket that fits in memory is deduplicated in one open-addressing hash table. The
rest are spilled to disk and recursively repartitioned with a new hash until all fit. Rehashing cannot split a group
of duplicates, so before spilling each task pre-aggregates its duplicates into one record, the group leader. A skewed
group with a third of all rows is therefore reduced by many tasks in parallel. Hashes only select buckets and slots;
equality is checked on the full text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, octet_length, pmod, xxhash64

from scrimmage.llm.documents import (
    select_unique_texts,
    deduplicate_by_id,
    exclude_doc_ids,
)
from scrimmage.llm.staging import Stage, scratch_tables, stage_to_disk
from scrimmage.llm.tasks import Batches
from scrimmage.operators.joins import lookup_join
from scrimmage.workspace import distribute_package

DEFAULT_BUCKET_BYTES = 8 << 20
# Memory overhead per hash table record, excluding its text.
RECORD_OVERHEAD_BYTES = 128

_SPILL_SCHEMA = (
    "doc_id long, leader_id long, copies long, hash long, size long, content binary"
)
_RESULT_SCHEMA = "doc_id long, keep_id long, group_size long"


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = DEFAULT_BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` per document, keeping the largest id for each text.

    Hash table capacity is the larger of ``bucket_bytes`` and four times the bucket's largest record, so texts of
    any length are compared in full. Null and empty texts form one group. Rows with a null id are dropped, and
    rows with the same id count as one document. Other columns are ignored, and empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    records = select_unique_texts(docs).select(
        "doc_id",
        lit(1).cast("long").alias("copies"),
        xxhash64("text").alias("hash"),
        (octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        col("text").cast("binary").alias("content"),
    )
    with scratch_tables(docs.sparkSession) as spill:
        groups = stage_to_disk(
            _resolve_duplicates(records, bucket_bytes, spill, depth=0)
        )
    return groups.withColumn("kept", col("doc_id") == col("keep_id"))


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = DEFAULT_BUCKET_BYTES
) -> DataFrame:
    """Return one row, with all its columns, for each document kept by ``find_exact_duplicates``."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs, find_exact_duplicates(docs, bucket_bytes).filter("NOT kept")
    )


def _resolve_duplicates(
    records: DataFrame, bucket_bytes: int, spill: Stage, depth: int
) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` for each record, recursing on oversized buckets."""

    def preaggregate_duplicates(batches: Batches) -> Batches:
        for table in _buffer_batches(batches, bucket_bytes):
            yield from _assign_group_leaders(table).to_batches()

    def resolve_bucket(table: pa.Table) -> pa.Table:
        merged = _assign_group_leaders(table)
        return pa.table(
            {
                "doc_id": merged["doc_id"],
                "keep_id": merged["leader_id"],
                "group_size": merged["copies"],
            }
        )

    spilled_df = spill(records.mapInArrow(preaggregate_duplicates, _SPILL_SCHEMA))
    leaders = spilled_df.filter("doc_id = leader_id").drop("leader_id")
    # Target an average load factor of 0.5, so that buckets overflow only under skew.
    num_buckets = 2 * (leaders.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    leaders = leaders.withColumn(
        "bucket", pmod(xxhash64("hash", lit(depth)), num_buckets)
    )
    capacity = greatest(lit(bucket_bytes), 4 * F.max("size"))
    bucket_loads = leaders.groupBy("bucket").agg(
        ceil(F.sum("size") / capacity).alias("tables")
    )
    oversized_buckets = spill(bucket_loads.filter("tables > 1"))
    num_oversized = oversized_buckets.count()

    within_capacity_df = lookup_join(
        leaders, oversized_buckets, ["bucket"], "left_anti", num_oversized
    )
    resolved_df = within_capacity_df.groupBy("bucket").applyInArrow(
        resolve_bucket, _RESULT_SCHEMA
    )
    if num_oversized:
        salt = pmod(xxhash64("doc_id", lit(depth)), "tables")
        overflow_df = lookup_join(
            leaders, oversized_buckets, ["bucket"], "inner", num_oversized
        ).repartition("bucket", salt)
        overflow_df = overflow_df.sortWithinPartitions("hash").select(*records.columns)
        resolved_df = resolved_df.unionByName(
            _resolve_duplicates(overflow_df, bucket_bytes, spill, depth + 1)
        )
    resolved_leaders = resolved_df.withColumnRenamed("doc_id", "leader_id")
    return (
        spilled_df.select("doc_id", "leader_id")
        .join(resolved_leaders, "leader_id")
        .drop("leader_id")
    )


def _buffer_batches(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Buffer Arrow batches until they reach ``target_bytes`` and two rows, so oversized duplicates also get merged."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(buffered.nbytes for buffered in buffer) >= target_bytes
            and sum(map(len, buffer)) > 1
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_group_leaders(records: pa.Table) -> pa.Table:
    """Assign each record its group's leader (largest id) and total count. Set content to null for non-leaders."""
    ids = records["doc_id"].to_numpy()
    content = records["content"]
    group_indices = find_first_equal_indices(
        records["hash"].to_pylist(), content.to_pylist()
    )
    leader_ids = ids.copy()
    group_sizes = np.zeros(len(ids), np.int64)
    np.maximum.at(leader_ids, group_indices, ids)
    np.add.at(group_sizes, group_indices, records["copies"].to_numpy())
    return pa.table(
        {
            "doc_id": ids,
            "leader_id": leader_ids[group_indices],
            "copies": group_sizes[group_indices],
            "hash": records["hash"],
            "size": records["size"],
            "content": pc.if_else(
                pa.array(leader_ids[group_indices] == ids),
                content,
                pa.scalar(None, content.type),
            ),
        }
    )


def find_first_equal_indices(
    hashes: Sequence[int], contents: Sequence[bytes]
) -> np.ndarray:
    """Map each record to the index of the first with equal content, using linear probing at a load factor <= 0.5."""
    mask = (2 << len(hashes).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(hashes), np.intp)
    for index, (hash_value, content) in enumerate(zip(hashes, contents, strict=True)):
        slot = hash_value & mask
        while (existing := slots[slot]) >= 0 and (
            hashes[existing] != hash_value or contents[existing] != content
        ):
            slot = (slot + 1) & mask
        if existing < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices
