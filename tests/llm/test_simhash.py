import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from scrimmage.llm.components import connected_components
from scrimmage.llm.hamming_join import segment_counts
from scrimmage.llm.queries import simhash_near_dedup
from scrimmage.llm.simhash import cluster_fingerprints
from scrimmage.llm.staging import scratch_tables
from scrimmage.sources.raw import create_inline_table
from tests.support import records


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                fingerprint = fingerprints[node]
                stack += [
                    other
                    for other, value in fingerprints.items()
                    if (fingerprint ^ value).bit_count() <= max_distance
                ]
    return components


def expected_rows(texts: dict[int, str]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints, 3)
    return sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


def make_fingerprint_df(spark, values: list[int]):
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    return create_inline_table(
        spark, list(enumerate(signed)), "doc_id bigint, fingerprint bigint"
    )


def test_near_dedup_matches_brute_force_reference(spark, small_dir, sample_texts):
    assert records(simhash_near_dedup(spark, small_dir)) == expected_rows(sample_texts)


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_oversized_cells_preserves_components(spark, max_distance):
    rng = random.Random(max_distance)
    center = rng.getrandbits(64)
    noise_bits = [63, *rng.sample(range(63), 6 + 6 * max_distance)]
    cluster = [
        center ^ sum(1 << bit for bit in noise_bits if rng.random() < 0.3)
        for _ in range(400)
    ]
    # Swapping a segment's two bits preserves its popcount, so these fingerprints all map to the same point.
    colliding_values = [
        0x5555_5555_5555_5555
        ^ sum(3 << 2 * segment for segment in rng.sample(range(32), 1 + n % 3))
        for n in range(150)
    ]
    values = [*cluster, *colliding_values, *(rng.getrandbits(64) for _ in range(100))]
    expected = reference_components(dict(enumerate(values)), max_distance)
    assert 200 < len(set(expected.values())) < 600

    clustered_df = cluster_fingerprints(
        make_fingerprint_df(spark, values), max_distance, cell_points=60
    )
    assert dict(records(clustered_df, "doc_id", "component_id")) == expected


def test_point_hamming_distance_equals_manhattan_distance_of_segment_counts(spark):
    values = [random.Random(seed).getrandbits(64) for seed in range(30)]
    points = records(
        make_fingerprint_df(spark, values).select(
            "doc_id", segment_counts(col("fingerprint"))
        )
    )
    counts = np.array(
        [
            [(value >> shift & 3).bit_count() for shift in range(0, 64, 2)]
            for value in values
        ]
    )
    for index, point in points:
        distance = ((point ^ points[0][1]) % 2**64).bit_count()
        assert (
            distance
            == np.abs(counts[index] - counts[0]).sum()
            <= (values[index] ^ values[0]).bit_count()
        )


def test_connected_components_merge_chains_and_stars_across_partitions(strained_spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    with scratch_tables(strained_spark) as stage:
        roots = records(
            connected_components(
                create_inline_table(
                    strained_spark, edges * 2, "node long, parent long"
                ),
                stage,
            )
        )
    assert roots == [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1200)
    ]
