"""Test that ranks, running totals and quantiles computed over slices match in-memory reference results."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from scrimmage.operators.ordering import SLICE_COLUMN, Ordering, describe_by_group
from scrimmage.sources.raw import create_inline_table
from tests.support import records

SCHEMA = "id bigint, team string, value double"
ORDERING = Ordering(["team"], ["value", "id"])

values = st.none() | st.sampled_from([-1.5, -0.0, 0.0, 0.0, 2.0, 7.0])


def numbered_rows(teams: list) -> st.SearchStrategy:
    pairs = st.lists(
        st.tuples(st.sampled_from(teams), values), min_size=20, max_size=60
    )
    return pairs.map(lambda rows: [(row_id, *row) for row_id, row in enumerate(rows)])


@given(
    rows=numbered_rows(["hot", "hot", "hot", "cold", None]), descending=st.booleans()
)
def test_slicing_preserves_ranks_and_running_totals(strained_spark, rows, descending):
    ordering = ORDERING.reversed() if descending else ORDERING
    sliced_df = ORDERING.split(create_inline_table(strained_spark, rows, SCHEMA))
    running_df = ordering.running(
        sliced_df,
        sums={"n": lit(1), "total": col("value")},
        maxima={"top_id": col("id")},
    )

    expected = []
    for team in {team for _, team, _ in rows}:
        group = [
            (value is None, value, row_id)
            for row_id, row_team, value in rows
            if row_team == team
        ]
        _, sorted_values, row_ids = zip(*sorted(group, reverse=descending))
        for row_number, (value, row_id) in enumerate(
            zip(sorted_values, row_ids), start=1
        ):
            window_values = [x for x in sorted_values[:row_number] if x is not None]
            rank = sorted_values.index(value) + 1
            expected.append(
                (
                    row_id,
                    row_number,
                    sum(window_values) if window_values else None,
                    max(row_ids[:row_number]),
                    rank,
                )
            )
    assert records(
        ordering.rank(running_df, "rank"), "id", "n", "total", "top_id", "rank"
    ) == sorted(expected)


@given(rows=numbered_rows(["hot", "hot", "hot", "cold"]))
def test_describe_by_group_matches_numpy(strained_spark, rows):
    rows = [*rows, (-1, "one value", 3.0), (-2, "no value", None)]
    quantiles = {"low": 0.25, "middle": 0.5, "high": 0.9}
    for summary in describe_by_group(
        create_inline_table(strained_spark, rows, SCHEMA), ["team"], "value", quantiles
    ).collect():
        group = [value for _, team, value in rows if team == summary.team]
        non_null = [value for value in group if value is not None]
        stddev = np.std(non_null, ddof=1) if len(non_null) > 1 else None
        expected_stats = (
            [
                np.mean(non_null),
                stddev,
                *np.quantile(non_null, [0, *quantiles.values(), 1]),
            ]
            if non_null
            else [None] * 7
        )
        assert list(summary[1:]) == pytest.approx(
            [len(non_null), len(group) - len(non_null), *expected_stats]
        )


def test_skewed_group_of_tied_values_is_split_evenly(strained_spark):
    df = strained_spark.range(20_000).select(
        "id", lit("hot").alias("team"), lit(0.0).alias("value")
    )
    sliced_df = ORDERING.split_if_large(df)
    assert (
        max(size for _, size in records(sliced_df.groupBy(SLICE_COLUMN).count()))
        < 20_000 / 3
    )
    assert records(ORDERING.rank(sliced_df, "rank").select("rank").distinct()) == [(1,)]


def test_small_groups_are_not_split(spark):
    assert (
        SLICE_COLUMN
        not in ORDERING.split_if_large(
            create_inline_table(spark, [(1, "cold", 1.0)], SCHEMA)
        ).columns
    )
