"""Longest common prefix (LCP) arrays computed from the Burrows-Wheeler transform (BWT), capped at a threshold.

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013), vectorised with one array per queue level. Suffixes wrap around the end of the text.
"""

import numpy as np

from scrimmage.llm.tasks import run_lengths, run_starts

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_TEXT_BYTES = 1 << POSITION_BITS


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` bytes, using prefix doubling on tied suffixes."""
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"one index holds at most {MAX_TEXT_BYTES} bytes")
    keys = np.zeros(size, np.int64)
    prefix_length = 2 * POSITION_BITS // 8
    for offset in range(prefix_length):
        keys = keys << 8 | np.roll(text, -offset)
    suffix_array = np.empty(size, np.intp)
    rows = np.arange(size)
    starts = np.arange(size)
    ranks = np.empty(size, np.int32)
    while True:
        sorted_keys = np.sort(keys << POSITION_BITS | starts)
        suffix_array[rows] = starts = sorted_keys & MAX_TEXT_BYTES - 1
        group_starts = run_starts(sorted_keys >> POSITION_BITS)
        if prefix_length >= depth or len(group_starts) == len(rows):
            return suffix_array
        group_sizes = run_lengths(group_starts, len(rows))
        ranks[starts] = group_ranks = np.repeat(rows.take(group_starts), group_sizes)
        tied_indices = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows = rows.take(tied_indices)
        starts = starts.take(tied_indices)
        keys = group_ranks.take(tied_indices) << POSITION_BITS | ranks.take(
            starts + prefix_length, mode="wrap"
        )
        prefix_length = 2 * prefix_length


class BackwardSearch:
    """Backward search over a BWT stored as a wavelet matrix, least significant bit first.

    The levels correspond to radix sort passes, so mapping a row interval through all of them yields
    the intervals of the suffixes extended left by one byte, one interval per distinct byte.
    """

    def __init__(self, bwt: np.ndarray):
        self._one_back = np.empty(len(bwt), np.int32)
        self._one_back[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        self._zeros_before = np.zeros((8, len(bwt) + 1), np.int32)
        for bit, zeros_before in enumerate(self._zeros_before):
            is_zero = bwt & 1 << bit == 0
            np.cumsum(is_zero, dtype=np.int32, out=zeros_before[1:])
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend(self, intervals: np.ndarray) -> np.ndarray:
        """Map the ``[start, end)`` row intervals of substrings to those of all their one-byte left extensions."""
        is_singleton = intervals[1] - intervals[0] == 1
        rows = self._one_back.take(intervals[0].compress(is_singleton))
        intervals = intervals.compress(~is_singleton, axis=1)
        for zeros_before in self._zeros_before:
            zero_counts = zeros_before.take(intervals)
            intervals = np.concatenate(
                [zero_counts, intervals - zero_counts + zeros_before[-1]], axis=1
            )
            intervals = intervals.compress(intervals[0] < intervals[1], axis=1)
        return np.concatenate([intervals, [rows, rows + 1]], axis=1)


def bounded_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length between each row's suffix and the previous row's, capped at ``threshold``.

    In the breadth-first traversal, level n holds the intervals of substrings of n + 1 bytes. If an interval ends
    where no shorter substring's did, the next row has an LCP of exactly n. Only those intervals are extended further.
    """
    size, search = len(bwt), BackwardSearch(bwt)
    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    intervals = np.array([[0], [size]], np.int32)
    for length in range(threshold):
        intervals = search.extend(intervals)
        intervals = intervals.compress(lcp.take(intervals[1]) == threshold, axis=1)
        if not intervals.size:
            break
        lcp[intervals[1]] = length
    return lcp[:-1]


def find_first_occurrences(
    text: np.ndarray, eligible_mask: np.ndarray, length: int
) -> np.ndarray:
    """Return the first eligible position of each distinct substring of ``length`` bytes, in ascending order."""
    suffix_array = build_suffix_array(text, length)
    lcp = bounded_lcp_array(text.take(suffix_array - 1), length)
    candidates = np.where(eligible_mask.take(suffix_array), suffix_array, len(text))
    is_first = np.zeros(len(text) + 1, bool)
    is_first[np.minimum.reduceat(candidates, np.flatnonzero(lcp < length))] = True
    return np.flatnonzero(is_first[:-1])
