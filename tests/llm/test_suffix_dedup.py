import random
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrimmage.llm.anchors import split_into_fragments
from scrimmage.llm.burrows_wheeler import bounded_lcp_array, build_suffix_array
from scrimmage.llm.queries import suffix_array_dedup
from scrimmage.llm.tasks import flatten_binary

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abab", b"a" * 13]), max_size=30
).map(b"".join)


def reference_dedup(texts: dict[int, str], window_size: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        keep_mask = np.ones(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                keep_mask[start : start + window_size] = False
            seen.add(window)
        removed_runs = [
            list(run)
            for keep, run in groupby(range(len(data)), keep_mask.__getitem__)
            if not keep
        ]
        rows.append(
            (
                doc_id,
                len(data),
                [(run[0], run[-1] + 1) for run in removed_runs],
                bytes(compress(data, keep_mask)),
            )
        )
    return rows


@settings(max_examples=300)
@given(REPETITIVE_BYTES.filter(len), st.integers(1, 25))
def test_bounded_lcp_array_matches_brute_force_reference(data, threshold):
    text = np.frombuffer(data, np.uint8)
    suffixes = build_suffix_array(text, threshold)
    prefixes = [
        (data * (threshold + 1))[start : start + threshold] for start in suffixes
    ]
    assert prefixes == sorted(prefixes) and sorted(suffixes) == list(range(len(data)))
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert bounded_lcp_array(text[suffixes - 1], threshold).tolist() == expected


@settings(max_examples=300)
@given(st.lists(REPETITIVE_BYTES, max_size=4), st.integers(1, 12), st.integers(0, 12))
def test_fragments_cover_each_window_once_and_duplicates_share_anchor(
    texts, anchor_bytes, extra_bytes
):
    window_size = anchor_bytes + extra_bytes
    anchors = {}
    covered = []
    fragments = split_into_fragments(
        *flatten_binary(pa.array(texts, pa.binary())), window_size, anchor_bytes
    )
    for text_index, offset, count, anchor, may_repeat in zip(*fragments, strict=True):
        windows = [
            texts[text_index][start : start + window_size]
            for start in range(offset, offset + count)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == count
        covered += [(text_index, start) for start in range(offset, offset + count)]
    assert covered == [
        (index, start)
        for index, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]
