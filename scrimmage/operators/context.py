"""Context features: opponent strength, missed games and player age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
    size,
    struct,
    try_divide,
    when,
    year,
)

from scrimmage.operators.features import career
from scrimmage.operators.joins import join_player_season, lookup_join
from scrimmage.operators.players import deduplicate_rosters
from scrimmage.operators.schedule import get_regular_season_weeks
from scrimmage.operators.splits import modeled
from scrimmage.schemas import PLAYER_SEASON_KEY
from scrimmage.workspace import materialize

CONTEXT_FEATURES = ("age", "career_games", "missed_to_date", "opponent_allowed_avg")


def games_with_opponent(player_week: DataFrame) -> DataFrame:
    """Filter to games at modeled positions with a non-null score and ``opponent_team``."""
    return modeled(player_week).filter(
        "fantasy_points IS NOT NULL AND opponent_team IS NOT NULL"
    )


def opponent_strength(player_week: DataFrame) -> DataFrame:
    """Compute weekly points allowed per defense and position, and their mean over the season's prior weeks."""
    weekly = (
        games_with_opponent(player_week)
        .groupBy("season", "week", col("opponent_team").alias("defense"), "position")
        .agg(F.sum("fantasy_points").alias("points_allowed"))
    )
    season_window = Window.partitionBy("season", "defense", "position").orderBy("week")
    prior_weeks = season_window.rowsBetween(Window.unboundedPreceding, -1)
    return weekly.withColumns(
        {
            "earlier_games": count("*").over(prior_weeks),
            "allowed_to_date_avg": avg("points_allowed").over(prior_weeks),
        }
    )


def missed_games(player_week: DataFrame, schedules: DataFrame) -> DataFrame:
    """Count the regular-season team games missed so far per player-season, and find the longest absence."""
    player_seasons = player_week.groupBy(*PLAYER_SEASON_KEY, "team").agg(
        collect_set("week").alias("played")
    )
    latest_weeks = player_week.groupBy("season").agg(F.max("week").alias("latest_week"))
    weeks_to_date = F.filter("weeks", lambda week: week <= col("latest_week")).alias(
        "due"
    )
    team_schedules = (
        get_regular_season_weeks(schedules)
        .join(latest_weeks, "season")
        .select("season", "team", weeks_to_date)
    )
    team_weeks = coalesce("due", array())
    return (
        lookup_join(player_seasons, team_schedules, ["season", "team"], "left")
        .withColumn("absence", _longest_absence(team_weeks, col("played")))
        .select(
            *PLAYER_SEASON_KEY,
            size(team_weeks).cast("long").alias("team_games"),
            size(array_except(team_weeks, "played")).cast("long").alias("missed"),
            col("absence.games").alias("longest_absence"),
            col("absence.start").alias("absence_start"),
        )
    )


def _longest_absence(team_weeks: Column, played_weeks: Column) -> Column:
    """Return ``games`` and ``start`` of the longest streak of ``team_weeks`` not played. Ties go to the earliest."""
    empty_streak = expr("named_struct('games', 0L, 'start', bigint(NULL))")

    def update_streaks(acc: Column, week: Column) -> Column:
        current, longest = acc["current"], acc["longest"]
        extended = struct(
            (current["games"] + 1).alias("games"),
            coalesce(current["start"], week).alias("start"),
        )
        current = when(array_contains(played_weeks, week), empty_streak).otherwise(
            extended
        )
        longest = when(current["games"] > longest["games"], current).otherwise(longest)
        return struct(current.alias("current"), longest.alias("longest"))

    return aggregate(
        team_weeks,
        struct(empty_streak.alias("current"), empty_streak.alias("longest")),
        update_streaks,
    )["longest"]


def _age() -> Column:
    """Return the age a player turns in the season's calendar year."""
    return (col("season") - year("birth_date")).alias("age")


def age_curve(player_week: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute points per game by position and age, and the same players' year-over-year change.

    The change is less affected by survivorship bias, since only good players have long careers.
    """
    season_averages = (
        player_week.filter("fantasy_points IS NOT NULL")
        .groupBy(*PLAYER_SEASON_KEY, "position")
        .agg(avg("fantasy_points").alias("level"))
    )
    prior_season = (
        Window.partitionBy("player_id").orderBy("season").rangeBetween(-1, -1)
    )
    changes = season_averages.withColumn(
        "change", col("level") - first("level").over(prior_season)
    )
    return (
        join_player_season(
            modeled(changes),
            deduplicate_rosters(rosters, "birth_date").filter("birth_date IS NOT NULL"),
        )
        .groupBy("position", _age())
        .agg(
            count("*").alias("player_seasons"),
            avg("level").alias("mean_level"),
            count("change").alias("paired"),
            avg("change").alias("mean_change"),
        )
    )


def with_context_features(
    player_week: DataFrame, rosters: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Add the ``CONTEXT_FEATURES``, all known before kickoff, to games with an ``opponent_team`` column.

    The features are the player's age, career games to date, team games missed so far this season,
    and the points per game the opponent has allowed to players at that position so far.
    Matchups are materialized and counted eagerly. If small, they are broadcast to avoid reshuffling the games.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    season_to_date = (
        Window.partitionBy(*PLAYER_SEASON_KEY)
        .orderBy("week")
        .rowsBetween(*preceding_rows)
    )
    roster_entries = deduplicate_rosters(rosters, "team", "birth_date")
    profiles = lookup_join(
        roster_entries, get_regular_season_weeks(schedules), ["season", "team"], "left"
    ).drop("team")
    team_weeks = coalesce("weeks", array())
    team_games = size(F.filter(team_weeks, lambda week: week < col("week")))
    player_features = join_player_season(player_week, profiles, "left").withColumns(
        {
            "age": _age(),
            "career_games": count("*").over(career().rowsBetween(*preceding_rows)),
            "missed_to_date": team_games
            - count_if(array_contains(team_weeks, col("week"))).over(season_to_date),
        }
    )

    matchup_keys = ["season", "opponent_team", "position"]
    prior_weeks = (
        Window.partitionBy(*matchup_keys).orderBy("week").rowsBetween(*preceding_rows)
    )
    points_allowed = materialize(
        player_week.groupBy(*matchup_keys, "week")
        .agg(
            F.sum("fantasy_points").alias("total"),
            count("fantasy_points").alias("games"),
        )
        .withColumn(
            "opponent_allowed_avg",
            try_divide(
                F.sum("total").over(prior_weeks), F.sum("games").over(prior_weeks)
            ),
        )
    )
    games = lookup_join(
        player_features,
        points_allowed,
        [*matchup_keys, "week"],
        "left",
        points_allowed.count(),
    )
    return games.select(*player_week.columns, *CONTEXT_FEATURES)
