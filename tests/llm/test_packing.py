from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrimmage.llm.packing import (
    PackingConfig,
    optimal_bucket_boundaries,
    assign_sequence_batches,
)
from scrimmage.llm.queries import length_bucket_packing
from tests.support import assert_same_table


def assert_valid_batches(packed_pdf, config: PackingConfig) -> None:
    sizes, counts = np.unique(packed_pdf.n_tokens, return_counts=True)
    boundaries = optimal_bucket_boundaries(sizes, counts, config.buckets)
    assert (packed_pdf.bucket == np.searchsorted(boundaries, packed_pdf.n_tokens)).all()
    assert (packed_pdf.padded_length == boundaries[packed_pdf.bucket]).all()
    assert sorted(set(packed_pdf.batch_id)) == list(
        range(packed_pdf.batch_id.nunique())
    )
    last_batch_ids = set(packed_pdf.groupby("bucket").batch_id.max())
    for batch_id, batch in packed_pdf.groupby("batch_id"):
        (length,) = set(batch.padded_length)
        assert (
            sorted(batch.batch_row) == list(range(len(batch)))
            and len(batch) * length <= config.token_budget
        )
        assert batch_id in last_batch_ids or len(batch) == config.token_budget // length


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**6), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    sizes, counts = np.array(sorted(histogram.items())).T

    def count_padded_tokens(boundaries) -> int:
        return sum(
            count * min(limit for limit in boundaries if limit >= size)
            for size, count in histogram.items()
        )

    candidates = [
        (*lower, sizes[-1])
        for num_splits in range(num_buckets)
        for lower in combinations(sizes[:-1], num_splits)
    ]
    actual = optimal_bucket_boundaries(sizes, counts, num_buckets)
    assert len(actual) <= num_buckets and count_padded_tokens(actual) == min(
        map(count_padded_tokens, candidates)
    )


def test_packing_preserves_document_token_counts(
    spark, small_dir, sample_texts, library_ids
):
    packed_pdf = length_bucket_packing(spark, small_dir).toPandas()
    assert_valid_batches(packed_pdf, PackingConfig())
    expected = {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in sample_texts.items()
    }
    assert packed_pdf.groupby("doc_id").n_tokens.sum().to_dict() == expected


def test_batches_for_skewed_lengths_are_independent_of_partition_count(
    spark, strained_spark
):
    config = PackingConfig(64, 3, 256)
    length_expr = "if(id % 3 = 0, 17, id % 150) AS n_tokens"
    single_partition_df, multi_partition_df = (
        assign_sequence_batches(
            session.range(0, 900, 1, num_partitions).selectExpr(
                "id AS doc_id", length_expr
            ),
            config,
        )
        for session, num_partitions in ((spark, 1), (strained_spark, 5))
    )
    assert_same_table(single_partition_df, multi_partition_df)
    assert_valid_batches(multi_partition_df.toPandas(), config)
    with pytest.raises(ValueError, match="token budget"):
        PackingConfig(max_length=100, token_budget=99)
