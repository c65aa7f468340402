import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from scrimmage.llm.documents import read_documents
from scrimmage.llm.grammar import MIN_PAIR_COUNT, compress
from scrimmage.llm.queries import grammar_token_store
from scrimmage.llm.token_store import TokenStore
from tests.support import records

PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 12)), max_size=12
)


@settings(max_examples=300)
@given(PHRASES, st.integers(-3, 200), st.integers(0, 200), st.sampled_from([40, 1000]))
def test_compression_round_trips_any_range(phrases, start, length, block_size):
    ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar = compress(np.array(ids, np.int32), block_size)

    def expand(symbol: int) -> list[int]:
        if symbol < grammar.terminals:
            return [symbol]
        return [
            token
            for child in grammar.rules[symbol - grammar.terminals]
            for token in expand(child)
        ]

    assert [token for symbol in grammar.sequence for token in expand(symbol)] == ids
    assert grammar.lengths.tolist() == [
        len(expand(grammar.terminals + rule)) for rule in range(len(grammar.rules))
    ]
    assert (
        grammar.decode(start, start + length).tolist()
        == ids[max(start, 0) : max(start + length, 0)]
    )


def test_compression_replaces_frequent_pairs_and_repeats_with_rules():
    rng = np.random.default_rng(1)
    pair_counts = Counter(
        pairwise(compress(rng.zipf(1.5, 20_000) % 500).sequence.tolist())
    )
    assert (
        max(count for (first, second), count in pair_counts.items() if first != second)
        < MIN_PAIR_COUNT
    )
    assert len(compress(np.tile(rng.permutation(1000), 64)).sequence) < 10
    assert len(compress(np.zeros(100_000, np.int32)).rules) < 20


def test_read_range_matches_token_stream(
    strained_spark, small_dir, output_dir, sample_texts, library_ids
):
    store = TokenStore(strained_spark, output_dir)
    docs_df = read_documents(strained_spark, small_dir)
    with pytest.raises(FileNotFoundError):
        store.read()
    # An end_id that does not fit in 16 bits forces the wider symbol dtype.
    store.write(docs_df, end_id=70_000, shard_tokens=5000)
    stream = np.array(
        [
            token
            for _, text in sorted(sample_texts.items())
            for token in (*library_ids(text), 70_000)
        ],
        "<u4",
    )
    manifest = store.manifest()
    assert manifest["n_tokens"] == len(stream) and len(manifest["parts"]) > 1

    boundary = manifest["part_starts"][1]
    for start, stop in [
        (0, len(stream) + 9),
        (boundary - 7, boundary + 7),
        (len(stream), len(stream) + 1),
    ]:
        assert (
            b"".join(ids for _, ids in records(store.read_range(start, stop)))
            == stream[start:stop].tobytes()
        )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs_df, end_id=2)
