"""Jobs that score kickers, defenses and full seasons, and compare scoring formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scrimmage.operators import formats, points
from scrimmage.operators.baseline import (
    evaluate_forecast,
    fit_position_means,
    with_baseline,
)
from scrimmage.operators.splits import (
    DEFAULT_SPLIT,
    SeasonSplit,
    build_labeled_examples,
)
from scrimmage.plans.tables import Tables
from scrimmage.rules import (
    DEFENSE_WEIGHTS,
    FULL_PPR,
    KICKER_WEIGHTS,
    POINTS_ALLOWED_TIERS,
    SCORING_FORMATS,
    YARDS_ALLOWED_TIERS,
    ScoringTiers,
    Weights,
)
from scrimmage.sources.output import Output
from scrimmage.sources.raw import create_inline_table, read_raw


def season_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = FULL_PPR,
    history: Sequence[str] = (),
) -> DataFrame:
    """Write ``season_totals``: the number of scored games and total points per player and season."""
    totals_df = points.season_totals(
        Tables(spark, input_dir, weights=weights, history=history).player_week
    )
    return Output(spark, output_dir).write("season_totals", totals_df)


def kicker_points(
    spark: SparkSession, input_dir: str, *, weights: Weights = KICKER_WEIGHTS
) -> DataFrame:
    """Score each kicker's game by extra points and field-goal distance."""
    return points.kicker_points(read_raw(spark, input_dir, "kicker_stats"), weights)


def dst_points(
    spark: SparkSession,
    input_dir: str,
    *,
    weights: Weights = DEFENSE_WEIGHTS,
    points_tiers: ScoringTiers = POINTS_ALLOWED_TIERS,
    yards_tiers: ScoringTiers = YARDS_ALLOWED_TIERS,
) -> DataFrame:
    """Score each team defense's game from its events and the points and yards it allowed."""
    return points.dst_points(
        read_raw(spark, input_dir, "team_stats"), weights, points_tiers, yards_tiers
    )


def all_position_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = FULL_PPR,
) -> DataFrame:
    """Write ``all_position_points``: the weekly scores of offensive players, kickers and team defenses."""
    scores_df = Tables(spark, input_dir, weights=weights).scores
    return Output(spark, output_dir).write_seasons("all_position_points", scores_df)


def scoring_formats(
    spark: SparkSession, input_dir: str, *, format_weights: DataFrame | None = None
) -> DataFrame:
    """Rank every player-season, overall and by position, under multiple scoring formats.

    ``format_weights`` has the columns (scoring_format, stat, weight) and defaults to Full PPR, Half PPR and Standard.
    """
    return formats.with_position_rank(
        formats.with_overall_rank(
            _compute_format_totals(spark, input_dir, format_weights)
        )
    )


def format_rank_agreement(
    spark: SparkSession, input_dir: str, *, format_weights: DataFrame | None = None
) -> DataFrame:
    """Measure how much position ranks differ between Full PPR and the other scoring formats."""
    return formats.rank_agreement(
        formats.with_position_rank(
            _compute_format_totals(spark, input_dir, format_weights)
        )
    )


def baseline_by_format(
    spark: SparkSession,
    input_dir: str,
    *,
    weights_by_format: Mapping[str, Weights] = SCORING_FORMATS,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Report the baseline's test errors per position under each scoring format."""
    player_week_df = Tables(spark, input_dir).player_week
    means_df = fit_position_means(
        formats.format_games(player_week_df, weights_by_format),
        split,
        by=["scoring_format"],
    )
    test_df = build_labeled_examples(
        formats.format_features(player_week_df, weights_by_format), split
    ).filter("split = 'test'")
    return evaluate_forecast(
        with_baseline(test_df, means_df), "baseline", ["scoring_format", "position"]
    )


def _compute_format_totals(
    spark: SparkSession, input_dir: str, format_weights: DataFrame | None
) -> DataFrame:
    if format_weights is None:
        weight_rows = [
            (name, *rule)
            for name, weights in SCORING_FORMATS.items()
            for rule in weights.items()
        ]
        format_weights = create_inline_table(
            spark, weight_rows, "scoring_format string, stat string, weight double"
        )
    return formats.format_totals(Tables(spark, input_dir).player_week, format_weights)
