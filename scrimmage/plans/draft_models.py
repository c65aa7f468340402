"""Jobs that train and evaluate the opponent pick model and the draft policy on recorded drafts."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scrimmage.models import draft_policy, opponent_picks
from scrimmage.models.draft_policy import POLICY_GRID, PolicySettings
from scrimmage.models.training import save_model
from scrimmage.operators.backtest import season_points
from scrimmage.operators.lineups import Rosters
from scrimmage.operators.splits import DEFAULT_SPLIT, SeasonSplit
from scrimmage.plans.tables import Tables
from scrimmage.rules import DEFAULT_LEAGUE, LINEUP_POSITIONS, League
from scrimmage.schemas import ROSTER_KEY
from scrimmage.sources.files import write_json
from scrimmage.sources.output import Output
from scrimmage.workspace import materialize, staged


def opponent_pick_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Train and save ``pick_model`` to predict a roster's next drafted position, and return test-season predictions."""
    tables = Tables(spark, input_dir)
    decisions = materialize(
        split.assign(opponent_picks.build_pick_decisions(tables.picks, tables.players))
    )
    model = opponent_picks.fit_pick_model(decisions.filter("split = 'train'"))
    metadata = {"classes": LINEUP_POSITIONS, "split": asdict(split)}
    save_model(spark, Output(spark, output_dir).path("pick_model"), model, metadata)
    return opponent_picks.predict_positions(model, decisions.filter("split = 'test'"))


def draft_policy_train(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    league: League = DEFAULT_LEAGUE,
    grid: Sequence[PolicySettings] = POLICY_GRID,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Write ``draft_policy``: the probability of drafting each position next, for each roster state.

    The policy is trained on drafts from all seasons, with the backtested season score as the reward.
    ``split`` is only used to select hyperparameters from ``grid``, which are saved to ``draft_policy.json``.
    """
    output = Output(spark, output_dir)
    decisions = _build_rewarded_decisions(spark, input_dir, league)
    settings = _select_policy_settings(split.assign(decisions), grid)
    policy = output.write("draft_policy", draft_policy.fit_policy(decisions, settings))
    write_json(
        spark,
        output.path("draft_policy.json"),
        asdict(settings) | draft_policy.state_limits(league),
    )
    return policy


def draft_policy_evaluation(
    spark: SparkSession,
    input_dir: str,
    *,
    league: League = DEFAULT_LEAGUE,
    grid: Sequence[PolicySettings] = POLICY_GRID,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Estimate the learned policy's lift in season points over the recorded managers, with a standard error.

    The policy is fitted on the training seasons and tuned on the validation season.
    Estimates for both are optimistically biased, so rely on the test season.
    """
    decisions = split.assign(
        _build_rewarded_decisions(spark, input_dir, league, split.seasons)
    )
    settings = _select_policy_settings(decisions, grid)
    policy = draft_policy.fit_policy(decisions.filter("split = 'train'"), settings)
    report = split.assign(draft_policy.evaluate_policy(policy, decisions))
    return report.withColumns(
        {name: lit(float(value)) for name, value in asdict(settings).items()}
    )


def _select_policy_settings(
    decisions: DataFrame, grid: Sequence[PolicySettings]
) -> PolicySettings:
    return draft_policy.tune_policy_settings(
        decisions.filter("split = 'train'"), decisions.filter("split = 'val'"), grid
    )


def _build_rewarded_decisions(
    spark: SparkSession,
    input_dir: str,
    league: League,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    tables = Tables(spark, input_dir, seasons=seasons, weights=league.scoring)
    totals = materialize(
        season_points(Rosters(tables.valid_picks), tables.scores, league)
    )
    decisions = opponent_picks.build_pick_decisions(tables.picks, tables.players)
    states = staged(
        decisions.select(
            "draft_id", *ROSTER_KEY, *draft_policy.STATE_COLUMNS, "position"
        )
    )
    return materialize(draft_policy.build_rewarded_decisions(states, totals, league))
