"""Data profiling reports for checking the player-week and feature tables before model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    lag,
    lit,
    row_number,
)

from scrimmage.functions.numeric import round_for_report
from scrimmage.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, career
from scrimmage.operators.ordering import Ordering, approx_quantiles, describe_by_group
from scrimmage.operators.splits import SeasonSplit, modeled
from scrimmage.rules import MODELED_POSITIONS
from scrimmage.schemas import GAME_KEY, PLAYER_SEASON_KEY

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize_season_coverage(player_week: DataFrame) -> DataFrame:
    """Return the game, scored game and player counts and the week range for each season."""
    return player_week.groupBy("season").agg(
        count("*").alias("games"),
        count("fantasy_points").alias("scored_games"),
        count_distinct("player_id").alias("players"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def summarize_positions(player_week: DataFrame) -> DataFrame:
    """Return the scored game count and mean points for each position."""
    return (
        player_week.filter("position IS NOT NULL")
        .groupBy("position")
        .agg(
            count("fantasy_points").alias("games"),
            avg("fantasy_points").alias("mean_points"),
        )
        .withColumn("mean_rounded", round_for_report("mean_points"))
    )


def summarize_features(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return one row of exact summary statistics per feature, even if the input is empty."""
    stats = describe_by_group(
        features.unpivot([], list(columns), "feature", "value"),
        ["feature"],
        "value",
        QUARTILES,
    )
    feature_names = features.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("feature")
    )
    return feature_names.join(stats, "feature", "left").fillna(
        {"n": 0, "null_count": 0}
    )


def summarize_features_approx(features: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quartiles per feature, season and modeled position, within a rank error of 1 / ``accuracy``."""
    unpivoted = modeled(features).unpivot(
        ["season", "position"], list(NUMERIC_FEATURES), "feature", "value"
    )
    return approx_quantiles(
        unpivoted, ["feature", "season", "position"], "value", QUARTILES, accuracy
    )


def split_position_mix(examples: DataFrame) -> DataFrame:
    """Compute each position's share of each dataset split. The windows only process a few aggregated rows."""
    counts = examples.groupBy("split", "position").agg(
        count("*").alias("n"), collect_set("season").alias("years")
    )
    split_window = Window.partitionBy("split")
    split_rows = F.sum("n").over(split_window)
    seasons = array_sort(
        array_distinct(flatten(collect_list("years").over(split_window)))
    )
    return counts.select(
        "split",
        "position",
        "n",
        split_rows.alias("split_rows"),
        (col("n") / split_rows).alias("share"),
        row_number()
        .over(split_window.orderBy(desc("n"), "position"))
        .cast("long")
        .alias("count_rank"),
        array_join(seasons.cast("array<string>"), ",").alias("seasons"),
    )


def get_latest_games(
    features: DataFrame, num_games: int = 12, season: int | None = None
) -> DataFrame:
    """Return each player's last ``num_games`` games, optionally within one ``season``, numbered oldest first.

    The previous game's points and the trailing averages span seasons even when ``season`` is given.
    """
    career_window = career()
    game_log = features.withColumn(
        "previous_game_points", lag("fantasy_points").over(career_window)
    )
    if season is not None:
        game_log = game_log.filter(col("season") == season)
    total_games = count("*").over(
        career_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return game_log.select(
        *GAME_KEY,
        (
            row_number().over(career_window) - greatest(total_games - num_games, lit(0))
        ).alias("game_no"),
        "name",
        "fantasy_points",
        "previous_game_points",
        "trailing_3g_avg",
        "trailing_5g_avg",
    ).filter("game_no >= 1")


def get_season_opening_games(features: DataFrame, num_games: int = 5) -> DataFrame:
    """Return the first ``num_games`` games of each player-season."""
    game_no = row_number().over(Window.partitionBy(*PLAYER_SEASON_KEY).orderBy("week"))
    return features.select(
        *GAME_KEY,
        game_no.cast("long").alias("game_no"),
        "name",
        "fantasy_points",
        "season_to_date_avg",
        "prior_season_total_points",
        "prior_season_avg_points",
    ).filter(col("game_no") <= num_games)


def category_codes(player_week: DataFrame, split: SeasonSplit) -> DataFrame:
    """Label-encode each categorical feature in alphabetical order, with overall and training counts per category."""
    in_training = (
        col("season").isin(*split.train)
        & col("position").isin(*MODELED_POSITIONS)
        & isnotnull("fantasy_points")
    )
    unpivoted = player_week.unpivot(
        [in_training.alias("in_training")],
        list(CATEGORICAL_FEATURES),
        "feature",
        "category",
    )
    counts = (
        unpivoted.filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(count("*").alias("n"), count_if("in_training").alias("train_rows"))
    )
    ordering = Ordering(["feature"], ["category"])
    indexed = ordering.row_number(ordering.split_if_large(counts), "place")
    return indexed.select(
        "feature", "category", (col("place") - 1).alias("code"), "n", "train_rows"
    )
