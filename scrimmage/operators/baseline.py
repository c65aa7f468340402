"""Baseline forecast for model comparison: trailing average, falling back to prior-season and position means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from scrimmage.functions.numeric import (
    POINT_TOLERANCE,
    error_metrics,
    improvement_pct,
    round_points,
)
from scrimmage.operators.features import trailing_column_name
from scrimmage.operators.splits import DEFAULT_SPLIT, SeasonSplit, modeled
from scrimmage.schemas import GAME_KEY

SINGLE_FEATURE_PREDICTORS = (
    "trailing_5g_avg",
    "season_to_date_avg",
    "prior_season_avg_points",
)


def fit_position_means(
    games: DataFrame, split: SeasonSplit = DEFAULT_SPLIT, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each modeled position's mean score over the training seasons, used as the final fallback.

    Seasons are selected with a conditional aggregate. A filter would be pushed down into a separate
    scan, whereas this reuses the scan and first shuffle of the games being forecast.
    """
    train_mean = avg(when(col("season").isin(*split.train), col("fantasy_points")))
    return (
        modeled(games)
        .groupBy(*by, "position")
        .agg(train_mean.alias("position_mean"))
        .filter("position_mean IS NOT NULL")
    )


def _forecast_with_fallback(trailing_column: str) -> Column:
    return coalesce(trailing_column, "prior_season_avg_points", "position_mean")


def with_baseline(
    games: DataFrame, position_means: DataFrame, output_column: str = "baseline"
) -> DataFrame:
    """Add the baseline forecast as ``output_column``, its fallback ``tier``, and the ``position_mean``."""
    join_keys = [
        column for column in position_means.columns if column != "position_mean"
    ]
    tier = (
        when(isnotnull("trailing_3g_avg"), "trailing")
        .when(isnotnull("prior_season_avg_points"), "prior_season")
        .when(isnotnull("position_mean"), "position")
        .otherwise("none")
    )
    # Safe to broadcast: at most one row per modeled position and scoring format.
    joined = games.join(broadcast(position_means), join_keys, "left")
    return joined.withColumns(
        {output_column: _forecast_with_fallback("trailing_3g_avg"), "tier": tier}
    )


def held_out_predictions(examples: DataFrame, position_means: DataFrame) -> DataFrame:
    """Return the baseline's ``projected`` score and ``tier`` with the ``actual`` score for validation and test games."""
    games = with_baseline(
        examples.filter("split != 'train'"), position_means, "projected"
    )
    return games.selectExpr(
        *GAME_KEY, "split", "position", "fantasy_points AS actual", "projected", "tier"
    )


def evaluate_forecast(
    games: DataFrame, forecast_column: str, by: Sequence[str] = ("position",)
) -> DataFrame:
    """Compute ``n``, ``mae`` and ``rmse`` of a forecast column per group, excluding null forecasts."""
    forecasts = games.filter(isnotnull(forecast_column))
    return forecasts.groupBy(*by).agg(
        count("*").alias("n"), *error_metrics(forecast_column, "fantasy_points")
    )


def evaluate_splits(games: DataFrame, forecast_column: str) -> DataFrame:
    """Compute error metrics by split and position, with an 'ALL' row per split. ``missing`` counts null forecasts."""
    grouped = games.groupingSets(
        [["split", "position"], ["split"]], "split", "position"
    )
    return grouped.agg(
        count(forecast_column).alias("n"),
        *error_metrics(forecast_column, "fantasy_points"),
        count_if(isnull(forecast_column)).alias("missing"),
    ).fillna({"position": "ALL"})


def compare_with_baseline(
    games: DataFrame, by: Sequence[str], suffix: str = "_model"
) -> DataFrame:
    """Compare the error metrics of the ``baseline`` and ``projected`` columns in a single pass."""
    metrics = games.groupBy(*by).agg(
        count("*").alias("n"),
        *error_metrics("baseline", "fantasy_points", "_baseline"),
        *error_metrics("projected", "fantasy_points", suffix),
    )
    return metrics.withColumn(
        "mae_improvement_pct", improvement_pct("mae_baseline", f"mae{suffix}")
    )


def compare_predictors(
    games: DataFrame, predictors: Sequence[str] = SINGLE_FEATURE_PREDICTORS
) -> DataFrame:
    """Evaluate each feature as a standalone forecast, falling back to ``baseline`` where it is null."""
    unpivoted = games.filter("baseline IS NOT NULL").unpivot(
        ["position", "fantasy_points", "baseline"],
        list(predictors),
        "predictor",
        "value",
    )
    forecasts = unpivoted.withColumn("projected", coalesce("value", "baseline"))
    return compare_with_baseline(forecasts, ["predictor", "position"], suffix="")


def compute_calibration(
    games: DataFrame, forecast_column: str, band_width: int = 2
) -> DataFrame:
    """Compare forecast and actual scores per position and forecast band."""
    forecast = col(forecast_column)
    actual = col("fantasy_points")
    band = floor(round_points(forecast) / band_width) * band_width
    return (
        games.filter(forecast.isNotNull())
        .groupBy("position", band.alias("band_low"))
        .agg(
            count("*").alias("n"),
            avg(forecast).alias("mean_projected"),
            avg(actual).alias("mean_actual"),
            avg(F.abs(forecast - actual)).alias("mae"),
            count_if(forecast - actual > POINT_TOLERANCE).alias("too_high"),
        )
    )


def sweep_trailing_windows(games: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Evaluate the baseline with each trailing window size instead of three games, and flag the best per position.

    ``games`` must have the trailing average column for every size and the columns added by ``with_baseline``.
    """
    forecasts = [
        struct(
            lit(n).cast("long").alias("window_games"),
            _forecast_with_fallback(trailing_column_name(n)).alias("forecast"),
        )
        for n in window_sizes
    ]
    exploded = games.select("position", "fantasy_points", inline(array(*forecasts)))
    rank_window = Window.partitionBy("position").orderBy(
        round_points("mae"), "window_games"
    )
    metrics = evaluate_forecast(exploded, "forecast", ["window_games", "position"])
    return metrics.withColumn("is_best", row_number().over(rank_window) == 1)
