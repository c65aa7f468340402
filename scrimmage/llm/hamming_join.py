"""Hamming-distance self-join of 64-bit fingerprints, implemented as a grid range join on segment popcounts.

Each fingerprint maps to a point with 32 coordinates, the popcounts of its two-bit segments. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints. Segments are narrow because the popcounts of wide ones cluster around the mean and prune few candidates.

A single grid over all coordinates would give each cell thousands of neighbours. However, points within distance k
differ in at most k coordinates, so with the coordinates partitioned across k + 1 grids they share a cell in at least
one (pigeonhole principle). The same holds for the coordinates that still vary within a cell, so oversized cells are
recursively split into k + 1 finer grids. No match is missed, and the size of every cell a task processes is bounded.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from scrimmage.llm.components import EDGE_SCHEMA, contract_edges
from scrimmage.llm.expressions import indexes, let
from scrimmage.llm.staging import Stage
from scrimmage.llm.tasks import (
    Batches,
    map_batches,
    run_lengths,
    run_starts,
    rebatch_by_group,
)
from scrimmage.operators.joins import lookup_join

DEFAULT_CELL_POINTS = 1024
POINTS_PER_BATCH = 8192

_LOW_BITS = 0x5555_5555_5555_5555


def segment_counts(fingerprint: Column) -> Column:
    """Map a fingerprint to its point, with each segment's popcount encoded in unary: 00, 01 or 11.

    In this encoding, the Manhattan distance between two points is the number of bits in which they differ.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    stage: Stage,
    max_cell_points: int = DEFAULT_CELL_POINTS,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance``.

    The input must have one ``node`` per distinct ``fingerprint``.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    # A cell with more points than this varies in more than max_distance bits, so it can always be split.
    max_cell_points = max(max_cell_points, 1 << max_distance)
    build_grids = partial(_refine_grids, max_distance + 1)
    all_bits = lit(-1).cast("long")
    points = fingerprints.withColumns(
        {"point": segment_counts(col("fingerprint")), "cell": lit(0).cast("long")}
    )
    points = points.withColumns(build_grids(all_bits, all_bits))
    leaf_cells = []
    while True:
        coordinates = when(col("by_counts"), col("point")).otherwise(col("fingerprint"))
        cell = xxhash64("cell", "grid", coordinates.bitwiseAND(col("grid")))
        cells = points.withColumn("grid", explode("grids")).select(
            "node", "fingerprint", "point", cell.alias("cell")
        )
        cell_stats = cells.groupBy("cell").agg(
            count("*").alias("points"),
            *[
                bit_or(name).bitwiseXOR(bit_and(name)).alias(f"varying_{name}")
                for name in ("point", "fingerprint")
            ],
        )
        subgrids = build_grids(col("varying_point"), col("varying_fingerprint"))
        oversized = stage(
            cell_stats.filter(col("points") > max_cell_points)
            .withColumns(subgrids)
            .select("cell", *subgrids)
        )
        num_oversized = oversized.count()
        if not num_oversized:
            break
        leaf_cells.append(
            lookup_join(cells, oversized, ["cell"], "left_anti", num_oversized)
        )
        points = stage(lookup_join(cells, oversized, ["cell"], "inner", num_oversized))
    by_cell = (
        reduce(DataFrame.unionByName, leaf_cells, cells)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_batches(
        by_cell, partial(_find_edges_within_cells, max_distance), EDGE_SCHEMA
    )


def _refine_grids(
    grid_count: int, varying_counts: Column, varying_bits: Column
) -> dict[str, Column]:
    """Assign the segments whose popcounts vary in a cell to grids round-robin, giving one bitmask per grid.

    Falls back to single bits when there are fewer such segments than grids.
    """

    def segment_masks(varying: Column, width: int) -> Column:
        masks = expr(
            f"transform(sequence(0, 63, {width}), place -> shiftleft({(1 << width) - 1}L, place))"
        )
        return F.filter(masks, lambda mask: mask.bitwiseAND(varying) != 0)

    def assign_to_grids(masks: Column) -> Column:
        def grid_mask(grid_index: Column) -> Column:
            assigned = F.filter(masks, lambda _, i: i % grid_count == grid_index)
            return aggregate(
                assigned, lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
            )

        return transform(indexes(lit(grid_count)), grid_mask)

    by_counts = size(segment_masks(varying_counts, 2)) >= grid_count
    selected_masks = when(by_counts, segment_masks(varying_counts, 2)).otherwise(
        segment_masks(varying_bits, 1)
    )
    return {"by_counts": by_counts, "grids": let(selected_masks, assign_to_grids)}


def _find_edges_within_cells(max_distance: int, batches: Batches) -> Batches:
    """Prefilter each cell's pairs by Manhattan distance, verify their Hamming distance, and emit a spanning forest."""
    for batch in rebatch_by_group(batches, "cell", POINTS_PER_BATCH):
        nodes, fingerprints, points, cells = (
            column.to_numpy() for column in batch.columns
        )
        starts = run_starts(cells)
        sizes = run_lengths(starts, len(cells))
        remaining_in_cell = np.repeat(starts + sizes - 1, sizes) - np.arange(len(cells))
        rows = np.arange(len(cells))
        pairs = [np.empty((2, 0), np.intp)]
        for offset in range(1, sizes.max()):
            rows = rows[remaining_in_cell[rows] >= offset]
            candidates = rows[
                np.bitwise_count((points[rows] ^ points[rows + offset]).view(np.uint64))
                <= max_distance
            ]
            differing_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            ).view(np.uint64)
            verified = candidates[np.bitwise_count(differing_bits) <= max_distance]
            pairs.append(np.stack([verified, verified + offset]))
        yield contract_edges(*nodes[np.concatenate(pairs, axis=1)])
