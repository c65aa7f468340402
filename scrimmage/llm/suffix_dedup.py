"""Exact substring deduplication across a corpus using suffix arrays.

A whole corpus is too large to index on one machine. However, identical byte windows have the same anchor, so fragments
are partitioned into small shards by anchor, and each shard's Burrows-Wheeler index finds the first occurrence of each
window. All other occurrences are duplicates. Three optimizations reduce shard count and size with the same result:

- A fragment with a unique anchor cannot contain a duplicate. Anchors are shuffled first, so its bytes never are.
- Identical fragments are deduplicated to their earliest position before sharding. If that leaves an anchor with a
  single fragment, its windows have nothing to be compared against.
- Fragments of an anchor that is still skewed are split again with a longer anchor, up to the full window length.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from scrimmage.llm.anchors import split_into_fragments
from scrimmage.llm.burrows_wheeler import find_first_occurrences
from scrimmage.llm.documents import select_unique_texts
from scrimmage.llm.expressions import let, named_struct
from scrimmage.llm.staging import Stage, scratch_tables, stage_to_disk
from scrimmage.llm.tasks import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    flatten_binary,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    rebatch_by_group,
)
from scrimmage.operators.joins import lookup_join

DEFAULT_MIN_LENGTH = 100
SHARD_BYTES = 1 << 18
BATCH_BYTES = 1 << 20


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = DEFAULT_MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``removed`` UTF-8 byte ranges and ``kept`` bytes.

    A byte is removed if it is in a ``min_length``-byte window that also occurs earlier, either in a document with a
    smaller id or at a lower offset in the same document, including overlapping occurrences. Matches never cross
    documents. Ranges are half-open [``start``, ``end``), never overlap or touch, and may split a multi-byte character.

    Null or empty texts have no bytes, and long texts are not truncated. Rows with a null id are dropped, and rows
    with the same id are treated as one document. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= 2 * min_length <= shard_bytes <= 1 << 19:
        raise ValueError(
            "min_length must be positive, and shard_bytes between twice that and 512 KiB"
        )
    corpus = select_unique_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    with scratch_tables(docs.sparkSession) as stage:
        candidates = stage(
            _merge_ranges_by_document(_find_candidate_windows(corpus, min_length))
        )
        first_occurrences = _find_first_occurrence_windows(
            _extract_passages(corpus, candidates, min_length),
            min_length,
            shard_bytes,
            stage,
        )
        duplicates = stage_to_disk(
            _subtract_ranges(candidates, _merge_ranges_by_document(first_occurrences))
        )
    removed = _covered_byte_ranges(min_length)
    return (
        corpus.join(duplicates, "doc_id", "left")
        .select("doc_id", "content", coalesce(removed, array()).alias("removed"))
        .select(
            "doc_id",
            length("content").cast("long").alias("n_bytes"),
            "removed",
            _remaining_content().alias("kept"),
        )
    )


def _anchor_lengths(window: int) -> list[int]:
    return sorted({max(window // 3, 1), max(2 * window // 3, 1), window})


def _find_candidate_windows(corpus: DataFrame, window: int) -> DataFrame:
    """Return the ranges of windows whose anchor occurs more than once in the corpus."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "content", 4 * BATCH_BYTES):
            fragments = split_into_fragments(
                *flatten_binary(batch["content"]), window, _anchor_lengths(window)[0]
            )
            anchor_codes = (
                pa.array(fragments.anchor).dictionary_encode().indices.to_numpy()
            )
            seen_before = np.diff(np.maximum.accumulate(anchor_codes), prepend=-1) == 0
            yield pa.record_batch(
                {
                    "anchor": pa.array(fragments.anchor, mask=seen_before),
                    "doc_id": batch["doc_id"].take(fragments.text),
                    "start": fragments.start.astype(np.int32),
                    "windows": fragments.windows.astype(np.int32),
                    "recurs": fragments.anchor_recurs
                    | (np.bincount(anchor_codes)[anchor_codes] > 1),
                }
            )

    anchors = map_batches(
        corpus,
        extract_anchors,
        "anchor long, doc_id long, start int, windows int, recurs boolean",
    )
    # Each batch emits an anchor once. Other occurrences are already candidates, so salt their keys to avoid skew.
    anchors = anchors.withColumn(
        "anchor", coalesce("anchor", xxhash64("doc_id", "start"))
    )
    counted_df = anchors.withColumn(
        "uses", count("*").over(Window.partitionBy("anchor"))
    )
    return counted_df.filter("recurs OR uses > 1").selectExpr(
        "doc_id", "start", "start + windows AS end"
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into sorted ``starts`` and ``ends`` arrays, merging adjacent ranges."""
    grouped = ranges.repartition("doc_id").groupBy("doc_id")
    starts = collect_list("start")
    ends = collect_list("end")
    return grouped.agg(
        _sorted_difference(starts, ends).alias("starts"),
        _sorted_difference(ends, starts).alias("ends"),
    )


def _sorted_difference(left: Column, right: Column) -> Column:
    return sort_array(array_except(left, right))


def _extract_passages(
    corpus: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes covered by each range of candidate windows."""

    def slice_passages(content: Column) -> Column:
        def build_passage(start: Column, end: Column) -> Column:
            return named_struct(
                start=start,
                content=substring(content, start + 1, end - start + window - 1),
            )

        return zip_with("starts", "ends", build_passage)

    return corpus.join(candidates, "doc_id").select(
        "doc_id", inline(let(col("content"), slice_passages))
    )


def _find_first_occurrence_windows(
    passages: DataFrame, window: int, shard_bytes: int, stage: Stage
) -> DataFrame:
    """Return the ranges of windows in ``passages`` that are the first occurrence of their byte sequence."""
    shard_fragments = shard_bytes // (2 * window)
    unskewed_dfs = []
    for anchor_bytes in _anchor_lengths(window):
        split_passages = partial(_fragment_passages, window, anchor_bytes)
        occurrences = map_batches(
            passages,
            split_passages,
            "anchor long, recurs boolean, content binary, doc_id long, start int",
        )
        earliest = occurrences.groupBy("anchor", "recurs", "content").agg(
            F.min(struct("doc_id", "start")).alias("place")
        )
        fragments = stage(earliest.select("anchor", "recurs", "content", "place.*"))
        if anchor_bytes == window:
            break
        skewed_anchors = stage(
            fragments.groupBy("anchor")
            .count()
            .filter(col("count") > shard_fragments)
            .select("anchor")
        )
        skewed_count = skewed_anchors.count()
        if not skewed_count:
            break
        unskewed_dfs.append(
            lookup_join(
                fragments, skewed_anchors, ["anchor"], "left_anti", skewed_count
            )
        )
        passages = lookup_join(
            fragments, skewed_anchors, ["anchor"], "left_semi", skewed_count
        )

    partitioned_df = reduce(DataFrame.unionByName, unskewed_dfs, fragments).repartition(
        "anchor"
    )
    sorted_df = partitioned_df.sortWithinPartitions("anchor", "doc_id", "start")
    return map_batches(
        sorted_df,
        partial(_index_shards, window, shard_fragments),
        "doc_id long, start int, end int",
    )


def _fragment_passages(window: int, anchor_bytes: int, batches: Batches) -> Batches:
    # Fragments overlap, so the output is larger than the input. Longer anchors increase the overlap.
    expansion_factor = 1 + 2 * window // (window - anchor_bytes + 2)
    for batch in split_batches_by_bytes(
        batches, "content", BATCH_BYTES // expansion_factor
    ):
        data, offsets = flatten_binary(batch["content"])
        fragments = split_into_fragments(data, offsets, window, anchor_bytes)
        for chunk_start in range(
            0, len(fragments.text), chunk_size := BATCH_BYTES // window
        ):
            text_idx, start, window_counts, anchor, recurs = (
                column[chunk_start : chunk_start + chunk_size] for column in fragments
            )
            sizes = window_counts + window - 1
            content = to_binary_array(
                data.take(concat_ranges(offsets[text_idx] + start, sizes)),
                lengths_to_offsets(sizes),
            )
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "recurs": recurs,
                    "content": content.cast(pa.binary()),
                    "doc_id": batch["doc_id"].take(text_idx),
                    "start": (batch["start"].to_numpy()[text_idx] + start).astype(
                        np.int32
                    ),
                }
            )


def _index_shards(window: int, shard_fragments: int, batches: Batches) -> Batches:
    shard: list[pa.RecordBatch] = []
    for batch in rebatch_by_group(batches, "anchor", shard_fragments):
        group_sizes = run_lengths(run_starts(batch["anchor"].to_numpy()), len(batch))
        needs_indexing = np.repeat(group_sizes > 1, group_sizes) | np.asarray(
            batch["recurs"]
        )
        singletons = batch.filter(~needs_indexing)
        window_counts = pc.binary_length(singletons["content"]).to_numpy() - window + 1
        yield _build_range_batch(
            singletons["doc_id"], singletons["start"].to_numpy(), window_counts
        )
        shard.append(batch.filter(needs_indexing))
        if sum(map(len, shard)) >= shard_fragments:
            yield _index_shard(pa.concat_batches(shard), window)
            shard = []
    if sum(map(len, shard)):
        yield _index_shard(pa.concat_batches(shard), window)


def _index_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of first-occurrence windows in one shard.

    Each anchor's fragments are in corpus order, so the first occurrence in the shard is also the first in the corpus.
    """
    data, offsets = flatten_binary(shard["content"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    first_offsets = find_first_occurrences(data, is_window_start, window)
    fragment_idx = np.searchsorted(offsets, first_offsets, "right") - 1
    run_idx = run_starts(first_offsets - np.arange(len(first_offsets)) + fragment_idx)
    fragment_idx = fragment_idx[run_idx]
    start = (
        shard["start"].to_numpy()[fragment_idx]
        + first_offsets[run_idx]
        - offsets[fragment_idx]
    )
    return _build_range_batch(
        shard["doc_id"].take(fragment_idx),
        start,
        run_lengths(run_idx, len(first_offsets)),
    )


def _build_range_batch(
    doc_ids: pa.Array, starts: np.ndarray, window_counts: np.ndarray
) -> pa.RecordBatch:
    starts, ends = starts.astype(np.int32), (starts + window_counts).astype(np.int32)
    return pa.record_batch({"doc_id": doc_ids, "start": starts, "end": ends})


def _subtract_ranges(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Subtract the ``inner`` ranges from the ``outer`` ranges, which must contain them.

    Each inner end becomes a start in the result, and each inner start becomes an end.
    """
    joined_df = outer.join(
        inner.toDF("doc_id", "inner_starts", "inner_ends"), "doc_id", "left"
    )
    starts = concat("starts", coalesce("inner_ends", array()))
    ends = concat("ends", coalesce("inner_starts", array()))
    return joined_df.select(
        "doc_id",
        _sorted_difference(starts, ends).alias("starts"),
        _sorted_difference(ends, starts).alias("ends"),
    )


def _covered_byte_ranges(window: int) -> Column:
    """Convert window ranges to the byte ranges they cover, merging overlapping and adjacent ranges."""

    def has_gap(end: Column, next_start: Column) -> Column:
        return coalesce(end + window - 1 < next_start, lit(True))

    starts = F.filter("starts", lambda start, i: has_gap(get("ends", i - 1), start))
    ends = F.filter("ends", lambda end, i: has_gap(end, get("starts", i + 1)))
    return zip_with(
        starts, ends, lambda start, end: named_struct(start=start, end=end + window - 1)
    )


def _remaining_content() -> Column:
    """Return ``content`` without the ``removed`` ranges.

    ``concat_ws`` accepts only strings, so segments are cast to string and back. The casts preserve the bytes.
    """

    def concat_segments(content: Column) -> Column:
        def slice_segment(start: Column, end: Column) -> Column:
            return substring(
                content, start + 1, coalesce(end, length(content)) - start
            ).cast("string")

        return concat_ws(
            "",
            zip_with(array_prepend("removed.end", 0), "removed.start", slice_segment),
        ).cast("binary")

    return let(col("content"), concat_segments)
