"""Build the scored player-week table from the provider's stat lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from scrimmage.functions.numeric import sum_or_zero
from scrimmage.functions.scoring import offense_stats, weighted_points
from scrimmage.operators.joins import join_player_season
from scrimmage.operators.partitions import repartition_by_keys
from scrimmage.operators.quality import (
    DataQualityError,
    accepted,
    conform_to_schema,
    drop_exact_duplicates,
    filter_rejected,
    find_duplicate_keys,
    require_no_violations,
)
from scrimmage.rules import FULL_PPR, LOADED_POSITIONS, MODELED_POSITIONS, Weights
from scrimmage.schemas import (
    GAME_KEY,
    PLAYER_SEASON_KEY,
    PLAYER_WEEK_SCHEMA,
    PLAYERS_SCHEMA,
    WEEKLY_STATS_SCHEMA,
    get_required_columns,
)


def score_stat_lines(
    raw_lines: DataFrame, weights: Weights = FULL_PPR, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Filter to fantasy positions and select the weekly schema, the ``keep`` expressions and ``fantasy_points``.

    This only filters and projects, so it also works on streaming DataFrames.
    """
    stat_lines = raw_lines.filter(col("position").isin(*LOADED_POSITIONS)).withColumns(
        offense_stats()
    )
    return stat_lines.selectExpr(*WEEKLY_STATS_SCHEMA.names, *keep).withColumn(
        "fantasy_points", weighted_points(weights)
    )


def scored_games(
    raw_lines: DataFrame, weights: Weights = FULL_PPR, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Score and deduplicate to one row per game. Scoring runs first, so jobs that only need points shuffle no stat columns.

    Triggers one count job. Large inputs are partitioned by player, which also benefits the player join and feature windows.
    """
    return drop_exact_duplicates(
        repartition_by_keys(score_stat_lines(raw_lines, weights, keep), ["player_id"]),
        GAME_KEY,
    )


def validate_games(games: DataFrame, players: DataFrame) -> DataFrame:
    """Left join scored games to players, setting ``reason`` to 'orphan' for games without a named player."""
    joined = join_player_season(games, players, "left")
    return _reorder_columns(joined).withColumn("reason", when(isnull("name"), "orphan"))


def join_players(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return the rows that pass ``validate_games``, using an inner join to allow predicate pushdown."""
    return _reorder_columns(
        join_player_season(games, players.filter("name IS NOT NULL"))
    )


def _reorder_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        f"`{column}`" for column in df.columns if column not in PLAYER_WEEK_SCHEMA.names
    ]
    return df.selectExpr(*PLAYER_WEEK_SCHEMA.names, *extra_cols)


def normalize_player_week(
    players: DataFrame, weekly: DataFrame, weights: Weights = FULL_PPR
) -> DataFrame:
    """Validate, join and score players and weekly stats tables from any source. Extra columns pass through.

    Raises ``DataQualityError`` on a missing column, a null or duplicate key, a non-key column present
    in both tables, or a stat line without a named player.
    """
    players = conform_to_schema(players, PLAYERS_SCHEMA, "players")
    weekly = conform_to_schema(weekly, WEEKLY_STATS_SCHEMA, "weekly_stats")
    overlapping_cols = sorted(
        set(players.columns) & set(weekly.columns) - set(PLAYER_SEASON_KEY)
    )
    if overlapping_cols:
        raise DataQualityError(
            f"players and weekly_stats both have the columns {', '.join(overlapping_cols)}"
        )
    for table_name, df, schema, keys in (
        ("players", players, PLAYERS_SCHEMA, PLAYER_SEASON_KEY),
        ("weekly_stats", weekly, WEEKLY_STATS_SCHEMA, GAME_KEY),
    ):
        required_cols = get_required_columns(schema)
        null_rows = df.select(*required_cols).filter(
            " OR ".join(f"{column} IS NULL" for column in required_cols)
        )
        require_no_violations(null_rows, f"{table_name} has nulls in required columns")
        require_no_violations(
            find_duplicate_keys(df, keys), f"{table_name} repeats keys"
        )
    validated_games = validate_games(
        weekly.withColumn("fantasy_points", weighted_points(weights)), players
    )
    require_no_orphans(validated_games)
    return accepted(validated_games)


def require_no_orphans(validated_games: DataFrame) -> None:
    require_no_violations(
        filter_rejected(validated_games).select(*PLAYER_SEASON_KEY).distinct(),
        "stat lines have no named player",
    )


def find_orphan_stats(games: DataFrame, validated_players: DataFrame) -> DataFrame:
    """Find player-seasons whose games have no matching valid player, with the first ``reason`` that applies."""
    player_seasons = games.groupBy(*PLAYER_SEASON_KEY).agg(
        count("*").alias("line_count"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
    reason = (
        when(isnull("listed"), "not_on_roster")
        .when(isnotnull("reason"), "bad_bye")
        .when(isnull("name"), "null_name")
    )
    joined = player_seasons.join(
        validated_players.withColumn("listed", lit(True)),
        list(PLAYER_SEASON_KEY),
        "left",
    )
    return filter_rejected(
        joined.select(
            *PLAYER_SEASON_KEY,
            reason.alias("reason"),
            "line_count",
            "first_week",
            "last_week",
        )
    )


def find_position_mismatches(player_week: DataFrame) -> DataFrame:
    """Summarize games whose ``line_position`` differs from the roster position, and flag modeled roster positions."""
    mismatches = player_week.filter("NOT position <=> line_position")
    return (
        mismatches.groupBy(
            "season", "line_position", col("position").alias("roster_position")
        )
        .agg(
            count("*").alias("games"),
            count_distinct("player_id").alias("players"),
            sum_or_zero("fantasy_points").alias("total_points"),
        )
        .withColumn(
            "modeled", col("roster_position").isin(*MODELED_POSITIONS).eqNullSafe(True)
        )
    )
