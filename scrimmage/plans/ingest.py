"""Jobs that ingest the provider's rosters, schedules and stat lines, and report data quality issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrimmage.operators import player_week, players, schedule
from scrimmage.operators.quality import (
    accepted,
    filter_rejected,
    find_duplicate_keys,
    require_no_violations,
)
from scrimmage.plans.tables import Tables
from scrimmage.rules import CANCELED_GAME_BYES, FULL_PPR, Weights
from scrimmage.schemas import PLAYER_SEASON_KEY, WEEKLY_STATS_SCHEMA
from scrimmage.sources.output import Output
from scrimmage.workspace import materialize, staged

PLAYER_WEEK_SORT_COLUMNS = ("season", "week", "player_id")


def players_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seasons: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write ``players``: one row per rostered player and season, with the team's bye week.

    Players whose team does not have exactly one bye go to ``quarantine/players``, or fail the job in strict mode.
    """
    return write_players(
        Output(spark, output_dir), Tables(spark, input_dir, seasons=seasons), strict
    )


def weekly_stats_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Write ``weekly_stats``: the eleven scored stats of every game played at a fantasy position."""
    weekly_stats_df = Tables(spark, input_dir, seasons=seasons).games.select(
        *WEEKLY_STATS_SCHEMA.names
    )
    return Output(spark, output_dir).write_seasons(
        "weekly_stats", weekly_stats_df, seasons
    )


def player_week_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seasons: Sequence[int] | None = None,
    weights: Weights = FULL_PPR,
    strict: bool = False,
) -> DataFrame:
    """Write ``player_week`` from the raw tables: every game with its player attributes and fantasy points.

    Stat lines that match no named player go to ``quarantine/player_week``, or fail the job in strict mode.
    A rerun overwrites the given seasons.
    """
    tables = Tables(spark, input_dir, seasons=seasons, weights=weights)
    players_df = materialize(tables.players)
    require_no_violations(
        find_duplicate_keys(players_df, PLAYER_SEASON_KEY), "players repeats keys"
    )
    return store_player_week(
        Output(spark, output_dir), tables.games, players_df, seasons, strict
    )


def bye_weeks(
    spark: SparkSession,
    input_dir: str,
    *,
    canceled_games: Sequence[tuple[int, str, int]] = CANCELED_GAME_BYES,
) -> DataFrame:
    """Derive each team's bye week from gaps in the regular-season schedule, excluding known canceled games."""
    return schedule.bye_weeks(
        Tables(spark, input_dir).raw("raw_schedules"), canceled_games
    )


def bye_week_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the roster teams that do not have exactly one bye week. Their players cannot be loaded."""
    tables = Tables(spark, input_dir)
    return players.find_bye_week_violations(tables.raw("raw_rosters"), tables.byes)


def repeated_roster_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the duplicate player-season keys in the rosters, with the row that deduplication keeps."""
    return players.find_duplicate_roster_keys(
        Tables(spark, input_dir).raw("raw_rosters")
    )


def orphan_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the player-seasons whose stat lines match no valid player, with the reason."""
    tables = Tables(spark, input_dir)
    return player_week.find_orphan_stats(tables.games, tables.screened_players)


def position_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the games whose stat line position differs from the roster position.

    Ingestion filters on the stat line position and modeling on the roster's, so they can disagree on these games.
    """
    return player_week.find_position_mismatches(
        Tables(spark, input_dir).player_week_with("position AS line_position")
    )


def write_players(output: Output, tables: Tables, strict: bool) -> DataFrame:
    """Write ``players`` and its quarantine table for ``tables.seasons``."""
    validated_df = materialize(tables.screened_players)
    if strict:
        require_no_violations(
            filter_rejected(validated_df), "players have no single bye week"
        )
    output.write_seasons(
        "quarantine/players", filter_rejected(validated_df), tables.seasons
    )
    return output.write_seasons("players", accepted(validated_df), tables.seasons)


def store_player_week(
    output: Output,
    games: DataFrame,
    roster: DataFrame,
    seasons: Sequence[int] | None,
    strict: bool,
) -> DataFrame:
    """Join scored games to players, then write the sorted ``player_week`` table and its quarantine table."""
    validated_df = staged(
        player_week.validate_games(games, roster), partition_by=["reason"]
    )
    if strict:
        player_week.require_no_orphans(validated_df)
    output.write_seasons(
        "quarantine/player_week", filter_rejected(validated_df), seasons
    )
    return output.write_seasons(
        "player_week",
        accepted(validated_df).orderBy(*PLAYER_WEEK_SORT_COLUMNS),
        seasons,
    )
