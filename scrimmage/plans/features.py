"""Jobs that build the feature table and model datasets, plus reports for validating them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from scrimmage.models import ratings
from scrimmage.operators import context, leakage, profiling
from scrimmage.operators.corrections import build_game_versions
from scrimmage.operators.features import MODEL_FEATURES
from scrimmage.operators.splits import (
    DEFAULT_SPLIT,
    SeasonSplit,
    build_labeled_examples,
    modeled,
)
from scrimmage.plans.tables import Tables
from scrimmage.rules import FULL_PPR, Weights
from scrimmage.schemas import GAME_KEY
from scrimmage.sources.files import write_json
from scrimmage.sources.output import Output
from scrimmage.workspace import materialize

log = logging.getLogger(__name__)


def feature_table_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = FULL_PPR,
    history: Sequence[str] = (),
) -> DataFrame:
    """Write ``features``: trailing-average, season-to-date and prior-season features for each player-week."""
    tables = Tables(spark, input_dir, weights=weights, history=history)
    return Output(spark, output_dir).write_seasons("features", tables.features)


def context_features_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``context_features``: pre-game age, experience, missed games and matchup for each player-week."""
    context_features = Tables(spark, input_dir).games_in_context.select(
        *GAME_KEY, *context.CONTEXT_FEATURES
    )
    return Output(spark, output_dir).write_seasons("context_features", context_features)


def season_splits_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
    history: Sequence[str] = (),
) -> DataFrame:
    """Write ``splits``: features and labels for the training, validation and test games, partitioned by split.

    Games with a null label are excluded, and their counts are written to ``unlabeled_rows.json``.
    """
    output = Output(spark, output_dir)
    games = split.assign(modeled(Tables(spark, input_dir, history=history).features))
    games = materialize(
        games.select(*GAME_KEY, "split", *MODEL_FEATURES, "fantasy_points")
    )
    labeled_games = output.write(
        "splits", games.filter("fantasy_points IS NOT NULL"), partition_by=["split"]
    )
    unlabeled_counts = dict(
        games.groupBy("split").agg(count_if(isnull("fantasy_points"))).collect()
    )
    write_json(spark, output.path("unlabeled_rows.json"), unlabeled_counts)
    log.info("rows without a label: %s", unlabeled_counts)
    return labeled_games


def category_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Write ``category_codes``: the position and team encodings, identifying values unseen in training."""
    codes = profiling.category_codes(Tables(spark, input_dir).player_week, split)
    return Output(spark, output_dir).write("category_codes", codes)


def season_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count games, players and weeks per season to check that the ingested data is complete."""
    return profiling.summarize_season_coverage(Tables(spark, input_dir).player_week)


def position_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report mean points by position to check that scores are on the expected scale."""
    return profiling.summarize_positions(Tables(spark, input_dir).player_week)


def feature_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact counts, mean, standard deviation, min, max and quartiles for each numeric feature."""
    return profiling.summarize_features(Tables(spark, input_dir).features)


def approx_feature_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate feature quartiles by season and position for low-cost drift monitoring."""
    return profiling.summarize_features_approx(Tables(spark, input_dir).features)


def split_position_mix(
    spark: SparkSession, input_dir: str, *, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Report each split's size, seasons and position distribution. Differing distributions suggest a faulty filter."""
    return profiling.split_position_mix(
        build_labeled_examples(Tables(spark, input_dir).player_week, split)
    )


def latest_games(
    spark: SparkSession,
    input_dir: str,
    *,
    games: int = 12,
    player_ids: Sequence[str] | None = None,
    season: int | None = None,
) -> DataFrame:
    """List players' latest games with previous score and trailing average, optionally filtered by player or season."""
    return profiling.get_latest_games(
        _get_player_features(spark, input_dir, player_ids), games, season
    )


def season_opening_games(
    spark: SparkSession,
    input_dir: str,
    *,
    games: int = 5,
    player_ids: Sequence[str] | None = None,
    season: int | None = None,
) -> DataFrame:
    """List the first games of each season (or of ``season``), where prior-season data is the fallback for recent form."""
    opening_games = profiling.get_season_opening_games(
        _get_player_features(spark, input_dir, player_ids), games
    )
    return (
        opening_games
        if season is None
        else opening_games.filter(col("season") == season)
    )


def feature_leakage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the games whose features depend on stat lines or corrections that arrived after the game's week began."""
    tables = Tables(spark, input_dir)
    versions = build_game_versions(
        tables.raw("raw_stats"), tables.raw("stat_corrections")
    )
    return leakage.find_leaking_games(
        versions, tables.players, leakage.week_cutoffs(tables.raw("raw_schedules"))
    )


def opponent_strength(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rate matchups by the points each defense has allowed to each position in prior games."""
    return context.opponent_strength(
        Tables(spark, input_dir).player_week_with("opponent_team")
    )


def opponent_adjusted_ratings(
    spark: SparkSession, input_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Rate each player-season, adjusting for the strength of opposing defenses."""
    return ratings.opponent_adjusted_ratings(
        Tables(spark, input_dir).player_week_with("opponent_team"), iterations
    )


def missed_games(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the team games each player missed, as a proxy for injury history."""
    tables = Tables(spark, input_dir)
    return context.missed_games(tables.player_week, tables.raw("raw_schedules"))


def age_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how scoring varies with age at each position."""
    tables = Tables(spark, input_dir)
    return context.age_curve(tables.player_week, tables.raw("raw_rosters"))


def _get_player_features(
    spark: SparkSession, input_dir: str, player_ids: Sequence[str] | None
) -> DataFrame:
    features = Tables(spark, input_dir).features
    return (
        features
        if player_ids is None
        else features.filter(col("player_id").isin(list(player_ids)))
    )
