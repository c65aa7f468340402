import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from scrimmage.llm import queries
from scrimmage.llm.tasks import split_batches_by_bytes, rebatch_by_group

QUERIES = [
    queries.grammar_token_store,
    queries.virtual_slot_shards,
    queries.simhash_near_dedup,
    queries.markov_secret_scan,
    queries.length_bucket_packing,
    queries.byte_bpe_round_trip,
    queries.quality_rules,
    queries.sentence_span_dedup,
    queries.suffix_array_dedup,
    queries.grace_hash_dedup,
    corpus_pipeline.run,
]


def test_rebatching_preserves_rows_and_groups():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 5, 5]
    batches = pa.table({"key": keys, "text": ["x" * key for key in keys]}).to_batches(3)
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", 2)
    ] == [[1] * 5, [2, 3, 3], [4, 5, 5, 5]]
    assert [len(batch) for batch in split_batches_by_bytes(batches, "text", 5)] == [
        3,
        3,
        2,
        1,
        1,
        1,
        1,
    ]
