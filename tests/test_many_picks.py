"""Test that large-input code paths for backtests and draft models give the same results with fewer, bounded shuffles."""

from scrimmage.models.draft_policy import STATE_COLUMNS, evaluate_policy, fit_policy
from scrimmage.models.opponent_picks import build_pick_decisions
from scrimmage.operators import draft_assistant
from scrimmage.operators.leagues import actual_scores
from scrimmage.plans import backtests, history
from scrimmage.plans.tables import Tables
from scrimmage.rules import DEFAULT_LEAGUE
from scrimmage.sql import load_sql
from scrimmage.workspace import materialize
from tests.support import assert_same_table, get_physical_plan, run_sql
from tests.test_query_plans import extract_shuffle_keys


def test_restatement_does_not_recompute_corrected_table_merge(
    crowded_spark, small_dir, monkeypatch
):
    original_backtest = history.weekly_backtest
    plans = []

    def backtest_spy(rosters, scores, league):
        totals = original_backtest(rosters, scores, league)
        plans.append(get_physical_plan(totals))
        return totals

    monkeypatch.setattr(history, "weekly_backtest", backtest_spy)
    restated = (
        history.correction_restatement(crowded_spark, small_dir)
        .where("figure = 'running_points'")
        .toPandas()
    )
    assert len(plans) == 2 and not any("_newest" in plan for plan in plans)

    original_totals = run_sql(small_dir, load_sql("backtest_totals")).to_pandas()
    joined = restated.assign(roster_id=restated.subject_id.astype(int)).merge(
        original_totals
    )
    assert (
        len(joined) == len(restated) > 0
        and (joined.old_value - joined.running_points).abs().max() < 1e-9
    )


def test_policy_join_does_not_shuffle_decisions(crowded_spark):
    state_exprs = [f"id % 3 AS {column}" for column in STATE_COLUMNS]
    pick_exprs = [
        "id div 20 AS draft_id",
        "id % 4 AS roster_id",
        "2024L AS season",
        "'QB' AS position",
        "1d AS reward",
    ]
    decisions = materialize(
        crowded_spark.range(100).selectExpr(*state_exprs, *pick_exprs)
    )
    plan = get_physical_plan(evaluate_policy(fit_policy(decisions), decisions))
    assert not any("position" in keys for keys in extract_shuffle_keys(plan))


def test_actual_scores_sorts_only_after_repartition_on_large_input(
    spark, crowded_spark, medium_dir
):
    large_path_df, default_path_df = (
        actual_scores(Tables(session, medium_dir).raw("matchups"))
        for session in (crowded_spark, spark)
    )
    _, repartition_marker, plan_before_shuffle = get_physical_plan(
        large_path_df
    ).partition("REPARTITION_BY_NUM")
    assert repartition_marker and "Sort" not in plan_before_shuffle
    assert_same_table(large_path_df, default_path_df)


def test_drafts_simulated_in_one_batch_are_independent(spark, monkeypatch):
    picks = spark.range(600).selectExpr(
        "nullif(id div 60, 3) AS draft_id",
        "id % 60 + 1 AS pick",
        "id % 4 AS roster_id",
        "2023 + id div 90 % 2 AS season",
        "string(id * 7 % 61) AS player_id",
        "array('QB', 'RB', 'WR', 'TE', 'K')[id * 7 % 61 % 5] AS position",
    )
    board = spark.range(50).selectExpr(
        "string(id) AS player_id", "2024L AS season", "id * 3 % 50 AS board_rank"
    )
    batched_df = draft_assistant.simulate_assistant_picks(picks, board, DEFAULT_LEAGUE)
    assert extract_shuffle_keys(get_physical_plan(batched_df)) == [["batch"]]
    monkeypatch.setattr(draft_assistant, "BATCH_PICKS", 1)
    assert_same_table(
        batched_df,
        draft_assistant.simulate_assistant_picks(picks, board, DEFAULT_LEAGUE),
    )


def test_projected_lineups_avoid_calendar_join_on_large_input(crowded_spark, small_dir):
    lineups = backtests.projected_lineup_backtest(crowded_spark, small_dir)
    assert not any(
        "roster_id" in keys for keys in extract_shuffle_keys(get_physical_plan(lineups))
    )
    assert_same_table(
        lineups, run_sql(small_dir, load_sql("projected_lineup_backtest"))
    )


def test_round_and_position_count_windows_share_one_shuffle_on_large_input(
    spark, crowded_spark, small_dir
):
    sources = (Tables(session, small_dir) for session in (crowded_spark, spark))
    large_path_df, default_path_df = (
        build_pick_decisions(tables.picks, tables.players) for tables in sources
    )
    plan_after_join = get_physical_plan(large_path_df).partition("Join")[0]
    assert "Window" in plan_after_join and "Exchange" not in plan_after_join
    assert_same_table(large_path_df, default_path_df)
