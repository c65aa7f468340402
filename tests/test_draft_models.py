import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from scrimmage.models import draft_policy
from scrimmage.models.opponent_picks import (
    fit_pick_model,
    build_pick_decisions,
    predict_positions,
)
from scrimmage.models.training import load_model
from scrimmage.plans import draft_models
from scrimmage.plans.tables import Tables
from scrimmage.rules import LINEUP_POSITIONS
from scrimmage.schemas import PLAYERS_SCHEMA, RAW_TABLE_SCHEMAS
from scrimmage.sql import load_sql
from scrimmage.workspace import materialize
from tests.support import records, run_sql, create_df

PROBABILITY_COLUMNS = [f"p_{position.lower()}" for position in LINEUP_POSITIONS]


def load_valid_lineup_picks(data_dir: str):
    pick_log = run_sql(data_dir, load_sql("pick_log")).to_pandas()
    return pick_log[
        (pick_log.status == "valid") & pick_log.position.isin(LINEUP_POSITIONS)
    ]


def test_pick_decisions_count_only_earlier_picks_of_same_roster(
    strained_spark, awkward_dir
):
    tables = Tables(strained_spark, awkward_dir)
    picks = load_valid_lineup_picks(awkward_dir)
    expected = [
        (
            row.draft_id,
            row.pick,
            *(
                sum(roster[roster.pick < row.pick].position == position)
                for position in LINEUP_POSITIONS
            ),
        )
        for _, roster in picks.groupby(["draft_id", "roster_id"])
        for row in roster.itertuples()
    ]
    decisions = build_pick_decisions(tables.picks, tables.players)
    assert records(
        decisions, "draft_id", "pick", "qb", "rb", "wr", "te", "k", "dst"
    ) == sorted(expected)


def test_pick_model_beats_class_prior_baseline_on_held_out_drafts(
    spark, medium_dir, output_dir
):
    predictions = draft_models.opponent_pick_model(
        spark, medium_dir, output_dir
    ).toPandas()
    picks = load_valid_lineup_picks(medium_dir)
    held_out = picks[picks.season == 2024]
    assert sorted(
        zip(predictions.draft_id, predictions.pick, predictions.actual_position)
    ) == sorted(zip(held_out.draft_id, held_out.pick, held_out.position))

    probabilities = predictions[PROBABILITY_COLUMNS].to_numpy()
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert list(predictions.predicted_position) == [
        LINEUP_POSITIONS[index] for index in probabilities.argmax(axis=1)
    ]
    log_loss = -np.log(
        probabilities[
            predictions.index, predictions.actual_position.map(LINEUP_POSITIONS.index)
        ]
    ).mean()
    class_priors = picks[picks.season <= 2022].position.value_counts(normalize=True)
    assert (
        log_loss < 0.95 * -np.log(predictions.actual_position.map(class_priors)).mean()
    )
    assert load_model(spark, f"{output_dir}/pick_model") is not None


def test_positions_unseen_in_training_get_nonzero_probability(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    decisions = build_pick_decisions(tables.picks, tables.players)
    predictions = predict_positions(
        fit_pick_model(decisions.where("position = 'RB'"), trees=2), decisions
    ).toPandas()
    assert set(predictions.predicted_position) == {"RB"} and predictions.p_dst.min() > 0


def test_policy_learns_synthetic_signal_and_generalizes_to_later_season(spark):
    """Simulate random picks, with a points bonus for drafting a TE first and another for following it with an RB."""
    rng = random.Random(3)
    picks = []
    players = []
    totals = []
    for roster_id in range(3000):
        season, positions = 2022 + roster_id // 2000, rng.choices(
            ["QB", "RB", "WR", "TE"], k=2
        )
        for round_index, position in enumerate(positions):
            player = {"player_id": f"{roster_id}-{round_index}", "season": season}
            players.append({**player, "position": position})
            picks.append(
                {
                    **player,
                    "draft_id": roster_id // 10,
                    "pick": 10 * round_index + roster_id % 10 + 1,
                    "roster_id": roster_id,
                }
            )
        points = (
            rng.gauss(1000, 60)
            + 100 * (positions[0] == "TE")
            + 100 * (positions == ["TE", "RB"])
        )
        totals.append(
            {"roster_id": roster_id, "season": season, "season_points": points}
        )

    logged_decisions = build_pick_decisions(
        create_df(spark, RAW_TABLE_SCHEMAS["draft_picks"], *picks),
        create_df(spark, PLAYERS_SCHEMA, *players),
    )
    season_totals = create_df(
        spark, "roster_id bigint, season bigint, season_points double", *totals
    )
    decisions = materialize(
        draft_policy.build_rewarded_decisions(logged_decisions, season_totals)
    )
    policy = draft_policy.fit_policy(decisions.where("season = 2022"))

    choices = policy.where("is_choice AND (roster_pick_no = 1 OR te = 1)")
    assert records(choices, "roster_pick_no", "position") == [(1, "TE"), (2, "RB")]
    estimate = (
        draft_policy.evaluate_policy(policy, decisions).where("season = 2023").first()
    )
    assert estimate.estimated_gain > 15

    held_out = decisions.where("season = 2023").toPandas().merge(policy.toPandas())
    rosters = held_out.assign(
        ratio=held_out.policy_share / held_out.recorded_share
    ).groupby("roster_id")
    sample_indices = np.random.default_rng(1).integers(0, 1000, (500, 1000))
    importance_weights = rosters.ratio.prod().to_numpy()[sample_indices]
    rewards = rosters.reward.first().to_numpy()[sample_indices]
    bootstrap_gains = np.average(
        rewards, axis=1, weights=importance_weights
    ) - rewards.mean(axis=1)
    assert estimate.standard_error == pytest.approx(bootstrap_gains.std(), rel=0.15)

    high_temperature, low_temperature = (
        draft_policy.PolicySettings(temperature) for temperature in (5000.0, 100.0)
    )
    decisions_by_season = [
        decisions.where(col("season") == season) for season in (2022, 2023)
    ]
    assert (
        draft_policy.tune_policy_settings(
            *decisions_by_season, [high_temperature, low_temperature]
        )
        == low_temperature
    )


def test_policy_sums_to_one_per_state_and_trains_on_all_seasons(
    strained_spark, awkward_dir
):
    policy = draft_models.draft_policy_train(strained_spark, awkward_dir)
    assert policy.agg(F.sum("picks")).first()[0] == len(
        load_valid_lineup_picks(awkward_dir)
    )
    by_state = policy.groupBy(*draft_policy.STATE_COLUMNS)
    sums = by_state.agg(
        F.round(F.sum("recorded_share"), 9),
        F.round(F.sum("policy_share"), 9),
        count_if("is_choice"),
    )
    assert {row[-3:] for row in records(sums)} == {(1.0, 1.0, 1)}


def test_policy_evaluation_includes_every_roster(spark, small_dir):
    report = draft_models.draft_policy_evaluation(spark, small_dir).toPandas()
    picks = load_valid_lineup_picks(small_dir).query("season <= 2024")
    assert dict(zip(report.season, report.rosters)) == dict(
        picks.groupby("season").roster_id.nunique()
    )
    assert (
        report.effective_rosters.between(1, report.rosters).all()
        and np.isfinite(report.estimated_gain).all()
    )
