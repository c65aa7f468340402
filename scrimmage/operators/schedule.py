"""Team schedules, opponents and bye weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    min_by,
    sort_array,
    stack,
    when,
)

from scrimmage.operators.joins import lookup_join
from scrimmage.rules import CANCELED_GAME_BYES
from scrimmage.schemas import GAME_KEY


def team_games(schedules: DataFrame) -> DataFrame:
    """Unpivot each game into home and away rows with ``team`` and ``opponent``."""
    stacked = stack(lit(2), "home_team", "away_team", "away_team", "home_team")
    return schedules.select("*", stacked.alias("team", "opponent")).drop(
        "home_team", "away_team"
    )


def get_regular_season_weeks(schedules: DataFrame) -> DataFrame:
    """Return the sorted ``weeks`` with a regular-season game for each season and team."""
    games = team_games(schedules.filter(col("game_type") == "REG"))
    return games.groupBy("season", "team").agg(
        sort_array(collect_set("week")).alias("weeks")
    )


def bye_weeks(
    schedules: DataFrame,
    excluded_byes: Sequence[tuple[int, str, int]] = CANCELED_GAME_BYES,
) -> DataFrame:
    """Return the regular-season weeks in which a team has no game but other teams do, except for ``excluded_byes``."""
    season_weeks = flatten(collect_set("weeks").over(Window.partitionBy("season")))
    team_weeks = get_regular_season_weeks(schedules).withColumn(
        "idle", array_except(season_weeks, "weeks")
    )
    byes = team_weeks.select("season", "team", explode("idle").alias("bye_week"))
    for season, team, week in excluded_byes:
        byes = byes.filter(
            (col("season") != season)
            | (col("team") != team)
            | (col("bye_week") != week)
        )
    return byes


def summarize_team_byes(byes: DataFrame) -> DataFrame:
    """Return the bye count and week range per season and team. ``bye_week`` is null unless there is exactly one bye."""
    return byes.groupBy("season", "team").agg(
        count("*").alias("bye_count"),
        F.min("bye_week").alias("first_bye"),
        F.max("bye_week").alias("last_bye"),
        when(count("*") == 1, F.min("bye_week")).alias("bye_week"),
    )


def get_scheduled_players(
    players: DataFrame, schedules: DataFrame, season: int | None, week: int | None
) -> DataFrame:
    """Return players whose team plays in the given week, with the ``opponent`` from the team's lowest game id that week."""
    games = team_games(
        schedules.filter((col("season") == season) & (col("week") == week))
    )
    opponents = games.groupBy("season", "week", "team").agg(
        min_by("opponent", "game_id").alias("opponent")
    )
    return lookup_join(players, opponents, ["season", "team"]).select(
        *GAME_KEY, "position", "team", "opponent"
    )
