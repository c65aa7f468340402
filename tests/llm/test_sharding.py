import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from scrimmage.llm.queries import virtual_slot_shards
from scrimmage.llm.sharding import balance_slots


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    by_shard = defaultdict(list)
    for shard, position in sorted(shard_positions):
        by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions))) for positions in by_shard.values()
    )


def test_shard_sizes_are_balanced(spark, medium_dir):
    assignments_pdf = virtual_slot_shards(spark, medium_dir).toPandas()
    sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and sizes.max() < 1.01 * sizes.min()
    assert_contiguous_positions(
        list(zip(assignments_pdf.shard, assignments_pdf.slot, strict=True))
    )


def test_rebalancing_corrects_skew_and_preserves_balanced_mapping():
    sizes = np.random.default_rng(1).integers(50, 150, 4096)
    initial_map = balance_slots(sizes, np.full(4096, -1), 24, 0.02)
    assert np.array_equal(balance_slots(sizes, initial_map, 24, 0.02), initial_map)

    skewed_sizes = np.where(initial_map == 0, 3 * sizes, sizes)
    rebalanced_map = balance_slots(skewed_sizes, initial_map, 24, 0.02)
    loads = np.bincount(rebalanced_map, skewed_sizes)
    assert (
        np.ptp(loads) <= 0.02 * loads.mean()
        and np.mean(rebalanced_map != initial_map) < 0.04
    )

    downscaled_map = balance_slots(sizes, initial_map, 23, 0.02)
    assert downscaled_map.max() == 22 and np.array_equal(
        downscaled_map[initial_map < 23], initial_map[initial_map < 23]
    )
