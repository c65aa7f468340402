"""Split texts into fragments so that identical byte windows always fall in fragments with the same key.

A window's anchor (minimizer) is the minimum hash of its substrings of a fixed, shorter length. It depends only on the
window's bytes, and adjacent windows usually share it. A fragment is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from scrimmage.llm.tasks import concat_ranges, run_lengths

_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
# Windows hashed per block, sized to fit in the CPU cache regardless of text length.
_BLOCK_WINDOWS = 1 << 15


class Fragments(NamedTuple):
    """Per-fragment arrays: text index, start offset in the text, window count, anchor, and whether it repeats."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_recurs: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Fragments:
    """Split concatenated texts into fragments. Each window within a single text belongs to exactly one fragment."""
    hashes_per_window = window_bytes - anchor_bytes + 1
    num_windows = max(len(data) - window_bytes + 1, 0)
    anchors = np.empty(num_windows, np.uint64)
    ends_with_anchor = np.empty(num_windows, bool)
    for start in range(0, num_windows, _BLOCK_WINDOWS):
        block = slice(start, start + _BLOCK_WINDOWS)
        hashes = _substring_hashes(
            data[start : block.stop + window_bytes - 1], anchor_bytes
        )
        anchors[block] = _sliding_minima(hashes, hashes_per_window)
        ends_with_anchor[block] = hashes[hashes_per_window - 1 :] == anchors[block]

    is_boundary = np.ones(num_windows + 1, bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:num_windows])
    is_boundary[np.clip([offsets, offsets - window_bytes + 1], 0, num_windows)] = True
    run_offsets = np.flatnonzero(is_boundary[:num_windows])
    lengths = run_lengths(run_offsets, num_windows)
    # Periodic text can keep the same anchor indefinitely, so split runs at the maximum length for non-periodic text.
    num_splits = -(-lengths // hashes_per_window)
    split_offsets = (
        concat_ranges(np.zeros_like(num_splits), num_splits) * hashes_per_window
    )
    starts = np.repeat(run_offsets, num_splits) + split_offsets
    window_counts = np.minimum(
        np.repeat(lengths, num_splits) - split_offsets, hashes_per_window
    )

    ends_with_anchor[starts] = False
    anchor_recurs = np.zeros(len(starts), bool)
    anchor_recurs[np.searchsorted(starts, np.flatnonzero(ends_with_anchor)) - 1] = True
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_within_text = starts + window_bytes <= offsets[text_indices + 1]
    columns = (
        text_indices,
        starts - offsets[text_indices],
        window_counts,
        anchors[starts].view(np.int64),
        anchor_recurs,
    )
    return Fragments(*(column[is_within_text] for column in columns))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, starting from machine words and repeatedly doubling the span."""
    span = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(np.uint64)
        * _HASH_MULTIPLIER
    )
    while span < length:
        shift = min(span, length - span)
        hashes = (
            (hashes[:-shift] ^ hashes[:-shift] >> 29) + 3 * hashes[shift:]
        ) * _HASH_MULTIPLIER
        span += shift
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        values = np.minimum(values[:-shift], values[shift:])
        span += shift
    return values
