"""Weekly kicker and defense points, a combined score table for all positions, and season totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, expr, isnotnull, lit

from scrimmage.functions.numeric import round_points, sum_or_zero
from scrimmage.functions.scoring import tiered_points, weighted_points
from scrimmage.operators.joins import full_join_games, join_player_season
from scrimmage.operators.quality import drop_exact_duplicates
from scrimmage.rules import (
    DEFENSE_PREFIX,
    DEFENSE_WEIGHTS,
    KICKER_WEIGHTS,
    LOADED_POSITIONS,
    OFFENSE_STATS,
    POINTS_ALLOWED_TIERS,
    YARDS_ALLOWED_TIERS,
    ScoringTiers,
    Weights,
)
from scrimmage.schemas import GAME_KEY, PLAYER_SEASON_KEY


def season_totals(player_week: DataFrame) -> DataFrame:
    """Compute the scored game count and total points per player-season."""
    return player_week.groupBy(*PLAYER_SEASON_KEY).agg(*season_total_columns())


def season_total_columns() -> list[Column]:
    return [
        count("fantasy_points").alias("games_played"),
        round_points(sum_or_zero("fantasy_points")).alias("total_fantasy_points"),
    ]


def kicker_points(
    kicker_stats: DataFrame, weights: Weights = KICKER_WEIGHTS
) -> DataFrame:
    return drop_exact_duplicates(
        kicker_stats.select(*GAME_KEY, weighted_points(weights).alias("kicker_points")),
        GAME_KEY,
    )


def dst_points(
    team_stats: DataFrame,
    weights: Weights = DEFENSE_WEIGHTS,
    points_tiers: ScoringTiers = POINTS_ALLOWED_TIERS,
    yards_tiers: ScoringTiers = YARDS_ALLOWED_TIERS,
) -> DataFrame:
    """Score each team defense per game as weighted event points plus tiered points for points and yards allowed."""
    keys = ["team", "season", "week"]
    components = team_stats.select(
        *keys,
        weighted_points(weights).alias("event_points"),
        tiered_points(col("points_allowed"), points_tiers).alias("points_tier"),
        tiered_points(col("total_yards_allowed"), yards_tiers).alias("yards_tier"),
    )
    return drop_exact_duplicates(components, keys).withColumn(
        "dst_points", expr("event_points + points_tier + yards_tier")
    )


def lineup_scores(
    games: DataFrame,
    kicker_scores: DataFrame,
    defense_scores: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Compute weekly ``points`` for lineup-eligible players (offense plus kicking) and team defenses.

    A missing offense or kicking row counts as zero, while a null score makes the total null. The
    offense stats and ``other_points`` are included so that a league can apply its own weights.
    """
    offense = games.select(
        *GAME_KEY, *OFFENSE_STATS, "fantasy_points", lit(True).alias("has_line")
    )
    player_scores = full_join_games(
        offense, kicker_scores.withColumn("has_kicks", lit(True))
    ).selectExpr(
        *GAME_KEY,
        *[
            f"if(has_line, {column}, 0) AS {column}"
            for column in (*OFFENSE_STATS, "fantasy_points")
        ],
        "if(has_kicks, kicker_points, 0) AS other_points",
    )
    eligible_players = players.filter(
        isnotnull("name")
        & col("position").isin(*LOADED_POSITIONS)
        & ~col("player_id").startswith(DEFENSE_PREFIX)
    )
    team_scores = defense_scores.select(
        concat(lit(DEFENSE_PREFIX), "team").alias("player_id"),
        "season",
        "week",
        col("dst_points").alias("other_points"),
        lit("DST").alias("position"),
    ).withColumns(dict.fromkeys((*OFFENSE_STATS, "fantasy_points"), lit(0.0)))
    scores = join_player_season(
        player_scores, eligible_players.select(*PLAYER_SEASON_KEY, "position")
    ).unionByName(team_scores)
    points = round_points(col("fantasy_points") + col("other_points"))
    return scores.select(
        *GAME_KEY, "position", points.alias("points"), *OFFENSE_STATS, "other_points"
    )
