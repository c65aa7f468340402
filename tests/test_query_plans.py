"""Tests for physical plan properties that only affect performance at scale."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from scrimmage.operators.drafts import pick_log
from scrimmage.operators.joins import (
    filter_to_batch_keys,
    build_key_filter,
    lookup_join,
)
from scrimmage.operators.ordering import GROUP_ROWS_SETTING
from scrimmage.operators.quality import filter_rejected
from scrimmage.plans import backtests, drafts, features
from scrimmage.plans.tables import Tables
from scrimmage.workspace import staged
from tests.support import assert_same_table, get_physical_plan


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_player_join_and_feature_windows_share_one_shuffle_and_sort(spark, small_dir):
    plan_above_join, _, plan_below_join = get_physical_plan(
        Tables(spark, small_dir).features
    ).partition("SortMergeJoin")
    assert "Window" in plan_above_join and "Exchange" not in plan_above_join
    assert plan_above_join.count("Sort [") == 1
    assert extract_shuffle_keys(plan_below_join)[:2] == [
        ["player_id"],
        ["player_id", "season", "week"],
    ]


def test_selecting_only_points_prunes_stat_columns_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        Tables(spark, small_dir).player_week.select("player_id", "fantasy_points")
    )
    assert re.findall(r"partial_first\((\w+)", plan) == ["fantasy_points"]
    assert "published_at" not in plan and "birth_date" not in plan


def test_season_and_key_range_filters_are_pushed_down(spark, small_dir):
    tables = Tables(spark, small_dir, seasons=[2020, 2021])
    assert "PushedFilters: [In(season, [2020,2021])" in get_physical_plan(tables.picks)
    key_filter = build_key_filter(spark.range(5, 9).toDF("draft_id"), ["draft_id"])
    assert "GreaterThanOrEqual(draft_id,5)" in get_physical_plan(
        key_filter(Tables(spark, small_dir).picks)
    )


def test_latest_games_pushes_down_player_filter(spark, small_dir):
    all_players_df = features.latest_games(spark, small_dir)
    player_id = all_players_df.first().player_id
    single_player_df = features.latest_games(spark, small_dir, player_ids=[player_id])
    plan = get_physical_plan(single_player_df, "formatted")
    assert (
        f"EqualTo(player_id,{player_id})" in plan
        and f"EqualTo(gsis_id,{player_id})" in plan
    )
    assert_same_table(
        single_player_df, all_players_df.filter(col("player_id") == player_id)
    )


def test_lineups_are_exploded_after_final_shuffle(spark, small_dir):
    plan_above_explode = get_physical_plan(
        backtests.best_lineup(spark, small_dir)
    ).partition("Generate inline")[0]
    assert "Window" in plan_above_explode and "Exchange" not in plan_above_explode


def test_skew_join_optimization_applies_with_aggregated_lookup(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.max("payload"), F.max("count")
    )
    assert joined.collect()[0][1] == 20_000
    assert "skew=true" in get_physical_plan(joined)


def test_league_rosters_join_on_surrogate_key_instead_of_weights(spark, small_dir):
    plan = get_physical_plan(backtests.backtest_vs_actual(spark, small_dir))
    joins = " ".join(re.findall(r"Join \[.*", plan))
    assert "set_no" in joins and "weights" not in joins


def test_filter_rejected_prunes_staged_table_partitions(spark):
    staged_df = staged(
        spark.range(9).selectExpr("id", "if(id = 0, 'orphan', NULL) AS reason"),
        ["reason"],
    )
    assert "PartitionFilters: [isnotnull(reason" in get_physical_plan(
        filter_rejected(staged_df), "formatted"
    )


def test_batch_key_filter_prunes_season_partitions_without_shuffling_players(
    spark, small_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    players = staged(Tables(session, small_dir).players, ["season"])
    batch = session.range(3).selectExpr(
        "string(id) AS player_id", "2021 + id * 0 AS season"
    )
    filtered_players = filter_to_batch_keys(players, batch, ["player_id", "season"])
    assert (
        "Exchange" not in get_physical_plan(filtered_players).partition("FileScan")[0]
    )
    assert re.search(
        r"PartitionFilters: .*season#\d+L = 2021",
        get_physical_plan(filtered_players, "formatted"),
    )


def test_skewed_draft_is_balanced_across_partitions_without_aqe(spark, small_dir):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "5000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    picks = session.range(150_000).selectExpr(
        "if(id < 50000, 0, id div 200) AS draft_id",
        "if(id < 50000, id, id % 200) + 1 AS pick",
        "if(id % 3 = 0, 'favorite', string(id)) AS player_id",
        *[
            f"id % 12 AS {column}"
            for column in ("league_id", "roster_id", "manager_id")
        ],
        "2024L AS season",
    )
    partition_sizes = (
        pick_log(picks, Tables(session, small_dir).players)
        .groupBy(spark_partition_id())
        .count()
    )
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == 150_000 and max_rows < 0.11 * total_rows


def test_best_available_does_not_shuffle_on_best_rank(crowded_spark, small_dir):
    plan = get_physical_plan(drafts.best_available(crowded_spark, small_dir))
    assert not re.search("Exchange hashpartitioning.*best_rank", plan)


def test_draft_order_audit_shuffles_once_for_normal_sized_drafts(
    crowded_spark, small_dir
):
    assert extract_shuffle_keys(
        get_physical_plan(drafts.draft_order_audit(crowded_spark, small_dir))
    ) == [["draft_id"]]


def test_matchup_join_does_not_shuffle_games(crowded_spark, small_dir):
    plan = get_physical_plan(Tables(crowded_spark, small_dir).games_in_context)
    assert not any("opponent_team" in keys for keys in extract_shuffle_keys(plan))
