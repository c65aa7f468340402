"""Point-in-time features of ``fantasy_points``. The current and later games are excluded to prevent leakage.

The input has one row per player and week, so the number of weeks bounds every window partition. All
windows use the same sort order and share one shuffle. ``series`` lists the key columns of one time
series: the player, or for example the player and scoring format.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

TRAILING_GAMES = (3, 5)
NUMERIC_FEATURES = (
    "trailing_3g_avg",
    "trailing_5g_avg",
    "season_to_date_avg",
    "prior_season_total_points",
    "prior_season_games_played",
    "prior_season_avg_points",
)
CATEGORICAL_FEATURES = ("position", "team")
MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

_PLAYER_KEYS = ("player_id",)


def career(series: Sequence[str] = _PLAYER_KEYS) -> WindowSpec:
    return Window.partitionBy(*series).orderBy("season", "week")


def trailing_column_name(games: int) -> str:
    return f"trailing_{games}g_avg"


def with_trailing_averages(
    games: DataFrame,
    window_sizes: Sequence[int] = TRAILING_GAMES,
    series: Sequence[str] = _PLAYER_KEYS,
) -> DataFrame:
    """Add rolling means of previous games, spanning seasons and absences. Null scores count toward the window size."""
    avg_points = avg("fantasy_points")
    career_window = career(series)
    return games.withColumns(
        {
            trailing_column_name(n): avg_points.over(career_window.rowsBetween(-n, -1))
            for n in window_sizes
        }
    )


def with_season_to_date(
    games: DataFrame, series: Sequence[str] = _PLAYER_KEYS
) -> DataFrame:
    """Add the mean score of the season's earlier games, which is null for the first game."""
    prior_weeks = (
        Window.partitionBy(*series, "season")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return games.withColumn(
        "season_to_date_avg", avg("fantasy_points").over(prior_weeks)
    )


def with_prior_season(
    games: DataFrame, series: Sequence[str] = _PLAYER_KEYS
) -> DataFrame:
    """Add total points, scored games and mean for the immediately preceding season, or nulls if it had no games."""
    prior_season = Window.partitionBy(*series).orderBy("season").rangeBetween(-1, -1)
    has_prior_season = count("*").over(prior_season) > 0
    total_points = coalesce(F.sum("fantasy_points").over(prior_season), lit(0.0))
    totals = {
        "prior_season_total_points": when(has_prior_season, total_points),
        "prior_season_games_played": when(
            has_prior_season, count("fantasy_points").over(prior_season)
        ),
    }
    return games.withColumns(totals).withColumn(
        "prior_season_avg_points", try_divide(*totals)
    )


def with_features(games: DataFrame, series: Sequence[str] = _PLAYER_KEYS) -> DataFrame:
    """Add the six numeric features and keep every row."""
    return with_prior_season(
        with_season_to_date(with_trailing_averages(games, series=series), series),
        series,
    )


def get_next_week(history: DataFrame) -> tuple[int, int] | tuple[None, None]:
    """Return the latest season in ``history`` and its latest week plus one. Triggers one small job."""
    latest = history.agg(F.max(struct("season", "week"))).first()[0]
    return (latest.season, latest.week + 1) if latest else (None, None)


def union_with_upcoming(history: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Union played and upcoming games, flagging the latter with ``is_upcoming``."""
    return upcoming.withColumn("is_upcoming", lit(True)).unionByName(
        history, allowMissingColumns=True
    )


def upcoming_features(
    history: DataFrame, upcoming: DataFrame, series: Sequence[str] = _PLAYER_KEYS
) -> DataFrame:
    """Compute features for unplayed games. Expects one ``upcoming`` row per series, later than all of ``history``."""
    all_games = union_with_upcoming(
        history.select(*series, "season", "week", "fantasy_points"), upcoming
    )
    return (
        with_features(all_games, series)
        .filter("is_upcoming")
        .select(*upcoming.columns, *NUMERIC_FEATURES)
    )


def current_form(games: DataFrame) -> DataFrame:
    """Return each player's latest game, with trailing and season means that include that game."""
    latest_first = Window.partitionBy("player_id").orderBy(desc("season"), desc("week"))
    ranked = games.withColumns(
        {
            "games_ago": row_number().over(latest_first),
            "last_season": first("season").over(latest_first),
        }
    )
    points = col("fantasy_points")
    in_last_season = col("season") == col("last_season")
    return ranked.groupBy("player_id", "last_season").agg(
        min_by("week", "games_ago").alias("last_week"),
        *[
            avg(when(col("games_ago") <= n, points)).alias(f"form_{n}g")
            for n in TRAILING_GAMES
        ],
        avg(when(in_last_season, points)).alias("season_avg"),
        count(when(in_last_season, points)).alias("season_games"),
    )
