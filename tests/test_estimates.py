"""Compare iterative fits with pure Python reference implementations, and approximate quantiles with exact values."""

from collections import defaultdict
from math import ceil, floor
from statistics import mean

import pytest

from scrimmage.models import pick_preferences
from scrimmage.operators.features import NUMERIC_FEATURES
from scrimmage.operators.joins import BROADCAST_ROWS_SETTING
from scrimmage.operators.partitions import TASK_ROWS_SETTING
from scrimmage.operators.profiling import QUARTILES
from scrimmage.plans import drafts, features
from scrimmage.plans.tables import Tables
from scrimmage.sql import load_sql
from scrimmage.workspace import materialize
from tests.support import assert_same_table, get_physical_plan, records, run_sql


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_quantiles_within(
    estimate, values: list[float], quantiles: dict[str, float], rank_error: float
) -> None:
    values, n = sorted(values), len(values)
    assert estimate.n == n
    for name, quantile in quantiles.items():
        min_rank = max(floor((quantile - rank_error) * n), 1)
        max_rank = min(ceil((quantile + rank_error) * n) + 1, n)
        assert values[min_rank - 1] <= estimate[name] <= values[max_rank - 1]


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_opponent_adjusted_ratings(session, awkward_dir):
    def fit_shrunk_effects(games, group_key, other_key, other_effects, mean_points):
        residuals = defaultdict(list)
        for game in games:
            residuals[game[group_key]].append(
                game["fantasy_points"] - mean_points - other_effects[game[other_key]]
            )
        return {
            name: sum(values) / (len(values) + 1) for name, values in residuals.items()
        }

    expected = {}
    groups = group_rows(
        run_sql(awkward_dir, load_sql("games_with_opponent")).to_pylist(),
        "season",
        "position",
    )
    for (season, position), games in groups.items():
        mean_points, defense_effects = mean(
            game["fantasy_points"] for game in games
        ), defaultdict(float)
        for _ in range(10):
            player_effects = fit_shrunk_effects(
                games, "player_id", "defense", defense_effects, mean_points
            )
            defense_effects = fit_shrunk_effects(
                games, "defense", "player_id", player_effects, mean_points
            )
        for (player,), player_games in group_rows(games, "player_id").items():
            metrics = (
                len(player_games),
                mean(game["fantasy_points"] for game in player_games),
                mean_points + player_effects[player],
            )
            expected[player, season, position] = pytest.approx(metrics, abs=1e-10)

    assert {
        row[:3]: row[3:]
        for row in records(features.opponent_adjusted_ratings(session, awkward_dir))
    } == expected


def test_draft_preference_weights(session, awkward_dir):
    picks = run_sql(
        awkward_dir, "FROM draft_picks WHERE player_id IS NOT NULL ORDER BY pick"
    ).to_pylist()
    pick_orders = [
        list(group_rows(draft, "season", "player_id"))
        for draft in group_rows(picks, "season", "draft_id").values()
    ]
    times_drafted = {
        player: sum(player in order for order in pick_orders)
        for order in pick_orders
        for player in order
    }
    weights = dict.fromkeys(times_drafted, 1.0)
    for _ in range(10):
        exposure = defaultdict(float)
        for remaining in (
            order[pick_index:]
            for order in pick_orders
            for pick_index in range(len(order))
        ):
            total_weight = sum(weights[player] for player in remaining)
            for player in remaining:
                exposure[player] += 1 / total_weight
        weights = {
            player: (1 + count) / (1 + exposure[player])
            for player, count in times_drafted.items()
        }

    fitted = records(drafts.draft_preference_weights(session, awkward_dir))
    assert {row[:2]: row[2] for row in fitted} == times_drafted
    assert {row[:2]: row[3] for row in fitted} == pytest.approx(weights, rel=1e-10)


def test_preference_iterations_avoid_joins_regardless_of_player_count(
    spark, strained_spark, small_dir, monkeypatch
):
    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    join_based_weights = drafts.draft_preference_weights(
        strained_spark, small_dir, iterations=2
    )
    session, plans = spark.newSession(), []
    session.conf.set(TASK_ROWS_SETTING, "300")
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    monkeypatch.setattr(pick_preferences, "materialize", materialize_spy)
    assert_same_table(
        drafts.draft_preference_weights(session, small_dir, iterations=2),
        join_based_weights,
    )
    assert plans and not any("Join" in plan for plan in plans)


def test_feature_quartiles_are_within_one_percent_rank_error(spark, medium_dir):
    features_pdf = Tables(spark, medium_dir).features.toArrow().to_pandas()
    values = features_pdf.melt(
        ["season", "position"], list(NUMERIC_FEATURES), "feature"
    ).dropna()
    grouped_values = (
        values[values.position.isin(["QB", "RB", "WR", "TE"])]
        .groupby(["feature", "season", "position"])
        .value
    )
    estimates = features.approx_feature_summary(spark, medium_dir).collect()
    assert {estimate[:3] for estimate in estimates} == set(grouped_values.groups)
    for estimate in estimates:
        assert_quantiles_within(
            estimate, list(grouped_values.get_group(estimate[:3])), QUARTILES, 0.01
        )
