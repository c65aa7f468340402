"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from scrimmage.llm.components import connected_components
from scrimmage.llm.documents import (
    select_unique_texts,
    deduplicate_by_id,
    exclude_doc_ids,
)
from scrimmage.llm.hamming_join import DEFAULT_CELL_POINTS, build_similarity_edges
from scrimmage.llm.staging import scratch_tables, stage_to_disk
from scrimmage.llm.tasks import Batches, map_batches
from scrimmage.operators.joins import lookup_join

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 3
HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, signed ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``. Texts with
    no words, including null or empty ones, have fingerprint zero and are clustered normally. Long texts are not
    truncated. Rows with a null id are dropped, and rows with the same id are treated as one document. Other
    columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, pa.int64())}
            )

    encoded_df = select_unique_texts(docs).withColumn(
        "text", col("text").cast("binary")
    )
    fingerprints = map_batches(
        encoded_df, fingerprint_batches, "doc_id long, fingerprint long"
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_points: int = DEFAULT_CELL_POINTS
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of unique ``doc_id`` values and their ``fingerprint``.

    Identical fingerprints are deduplicated before the similarity join.
    """
    with scratch_tables(fingerprints.sparkSession) as stage:
        fingerprints = stage(fingerprints.select("doc_id", "fingerprint"))
        distinct_df = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        roots = connected_components(
            build_similarity_edges(distinct_df, max_distance, stage, cell_points), stage
        )
        components = distinct_df.join(roots, "node", "left").select(
            "fingerprint", coalesce("parent", "node").alias("component_id")
        )
        return stage_to_disk(lookup_join(fingerprints, components, ["fingerprint"]))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash by a strict per-bit majority vote over the shingles' XXH64 hashes, including duplicates.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
