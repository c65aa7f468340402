"""Jobs for the baseline forecast: the mean of a player's last three games, with two fallbacks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrimmage.operators import baseline
from scrimmage.operators.features import (
    NUMERIC_FEATURES,
    get_next_week,
    upcoming_features,
    with_prior_season,
    with_trailing_averages,
)
from scrimmage.operators.quality import DataQualityError
from scrimmage.operators.schedule import get_scheduled_players
from scrimmage.operators.splits import (
    DEFAULT_SPLIT,
    SeasonSplit,
    build_labeled_examples,
    modeled,
)
from scrimmage.plans.tables import Tables
from scrimmage.schemas import GAME_KEY
from scrimmage.sources.output import Output
from scrimmage.workspace import materialize

log = logging.getLogger(__name__)


def baseline_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
    history: Sequence[str] = (),
) -> DataFrame:
    """Write the fitted ``position_means`` and the ``baseline_predictions`` for all validation and test games."""
    tables = Tables(spark, input_dir, split=split, history=history)
    output = Output(spark, output_dir)
    position_means = output.write("position_means", tables.position_means)
    return output.write(
        "baseline_predictions",
        baseline.held_out_predictions(tables.examples, position_means),
    )


def baseline_evaluation(
    spark: SparkSession,
    input_dir: str,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
    strict: bool = False,
    history: Sequence[str] = (),
) -> DataFrame:
    """Report baseline error metrics by position for the validation and test seasons.

    Logs the number of games without a projection. In strict mode, any such game raises ``DataQualityError``.
    """
    tables = Tables(spark, input_dir, split=split, history=history)
    report = materialize(baseline.evaluate_splits(tables.baseline_games, "baseline"))
    missing_count = sum(
        row.missing for row in report.filter("position = 'ALL'").collect()
    )
    if missing_count and strict:
        raise DataQualityError(
            f"the baseline has no projection for {missing_count} games"
        )
    log.log(
        logging.WARNING if missing_count else logging.INFO,
        "games without a baseline projection: %d",
        missing_count,
    )
    return report.filter("n > 0").drop("missing")


def predictor_comparison(
    spark: SparkSession, input_dir: str, *, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compare each feature, used as a standalone predictor, with the baseline on the validation season."""
    return baseline.compare_predictors(
        Tables(spark, input_dir, split=split).baseline_games.filter("split = 'val'")
    )


def baseline_calibration(
    spark: SparkSession, input_dir: str, *, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Report where the baseline over- or underpredicts on the test season, in two-point bins."""
    games = Tables(spark, input_dir, split=split).baseline_games.filter(
        "split = 'test'"
    )
    return baseline.compute_calibration(games, "baseline")


def trailing_window_sweep(
    spark: SparkSession,
    input_dir: str,
    *,
    lengths: Sequence[int] = range(1, 11),
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Find the trailing window length with the lowest validation error for each position."""
    tables = Tables(spark, input_dir, split=split)
    features = with_prior_season(
        with_trailing_averages(tables.player_week, sorted({3, *lengths}))
    )
    games = baseline.with_baseline(
        build_labeled_examples(features, split).filter("split = 'val'"),
        tables.position_means,
    )
    return baseline.sweep_trailing_windows(games, lengths)


def next_game_projections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
    history: Sequence[str] = (),
) -> DataFrame:
    """Project points for the week after the latest played week, for each modeled player with a scheduled game.

    Overwrites only that week's partition of ``next_game_projections``.
    """
    tables = Tables(spark, input_dir, history=history)
    played_games = materialize(
        tables.player_week.select(*GAME_KEY, "position", "fantasy_points")
    )
    season, week = get_next_week(played_games)
    scheduled_players = get_scheduled_players(
        modeled(tables.players), tables.raw("raw_schedules"), season, week
    )
    position_means = baseline.fit_position_means(played_games, split)
    games = baseline.with_baseline(
        upcoming_features(played_games, scheduled_players), position_means, "projected"
    )
    projections = games.select(
        *scheduled_players.columns, *NUMERIC_FEATURES, "projected"
    )
    if season is None:
        return projections
    return Output(spark, output_dir).write_partition(
        "next_game_projections", projections, season=season, week=week
    )
