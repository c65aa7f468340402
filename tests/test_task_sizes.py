"""Run the large-data code paths on small tables: results stay the same while task count scales with row count."""

import re

import pytest
from scrimmage.operators.partitions import repartition_by_keys, get_num_partitions
from scrimmage.plans.tables import Tables
from tests.support import get_physical_plan


def max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_partition_size_stays_bounded_as_row_count_grows(spark):
    assert get_num_partitions(spark, 0) == get_num_partitions(spark, 250_000) == 1
    assert all(
        10**power / get_num_partitions(spark, 10**power) <= 1_000_000
        for power in range(6, 12)
    )


def test_repartition_is_skipped_for_skewed_keys(crowded_spark):
    skewed_df = crowded_spark.range(180_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    assert "Exchange" not in get_physical_plan(repartition_by_keys(skewed_df, ["key"]))


def test_features_shuffle_large_stats_input_once(crowded_spark, small_dir):
    plan = get_physical_plan(Tables(crowded_spark, small_dir).features)
    assert plan.count("REPARTITION_BY_NUM") == 1 and not re.search(
        r"hashpartitioning\(player_id.*week", plan
    )
