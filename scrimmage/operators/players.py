"""The player dimension, keyed by player and season because team, bye week and position can change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, min_by, when

from scrimmage.operators.joins import lookup_join
from scrimmage.operators.schedule import summarize_team_byes
from scrimmage.schemas import PLAYER_SEASON_KEY


def _normalize_rosters(rosters: DataFrame) -> DataFrame:
    return rosters.filter("gsis_id IS NOT NULL").withColumnsRenamed(
        {"gsis_id": "player_id", "full_name": "name"}
    )


def deduplicate_rosters(rosters: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the earliest roster row of each player-season, so a traded player has one team."""
    return (
        _normalize_rosters(rosters)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*[min_by(c, "src_order").alias(c) for c in columns])
    )


def validate_players(rosters: DataFrame, byes: DataFrame) -> DataFrame:
    """Join each rostered player-season to its bye week, setting ``reason`` if the team has no bye or several.

    All positions are kept: a linebacker who carries the ball once still needs a player row to join to.
    """
    players = deduplicate_rosters(rosters, "name", "position", "team")
    reason = when(isnull("bye_count"), "no_bye").when(
        col("bye_count") > 1, "several_byes"
    )
    return lookup_join(
        players, summarize_team_byes(byes), ["season", "team"], "left"
    ).select(
        *PLAYER_SEASON_KEY,
        "name",
        "position",
        "team",
        "bye_week",
        reason.alias("reason")
    )


def find_bye_week_violations(rosters: DataFrame, byes: DataFrame) -> DataFrame:
    """Find roster teams that do not have exactly one bye week, with the number of affected ``players``."""
    teams = (
        deduplicate_rosters(rosters, "team")
        .groupBy("season", "team")
        .agg(count("*").alias("players"))
    )
    return (
        teams.join(summarize_team_byes(byes), ["season", "team"], "left")
        .filter("bye_week IS NULL")
        .select("season", "team", "bye_count", "first_bye", "last_bye", "players")
        .fillna({"bye_count": 0})
    )


def find_duplicate_roster_keys(rosters: DataFrame) -> DataFrame:
    """Find duplicate player-seasons, reporting how their rows differ and which row deduplication keeps."""
    variants = (
        _normalize_rosters(rosters)
        .groupBy(*PLAYER_SEASON_KEY, "team", "position")
        .agg(count("*").alias("listings"), F.min("src_order").alias("src_order"))
    )
    return (
        variants.groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.sum("listings").alias("row_count"),
            count_distinct("team").alias("teams"),
            count_distinct("position").alias("positions"),
            F.min("src_order").alias("kept_src_order"),
            min_by("team", "src_order").alias("kept_team"),
        )
        .filter("row_count > 1")
    )
