"""Player ratings adjusted for opponent strength.

Per season and position, a score is modeled as the mean plus a player effect plus an opponent
effect. The two sets of effects are estimated alternately, each shrunk toward zero by a prior
equivalent to one average game.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from scrimmage.models.training import partition_count
from scrimmage.operators.context import games_with_opponent
from scrimmage.operators.joins import lookup_join
from scrimmage.schemas import PLAYER_SEASON_KEY
from scrimmage.workspace import cached, materialize

_OPPONENT_KEYS = ("season", "position", "opponent_team")
_PLAYER_RESIDUAL_SQL = "fantasy_points - mean_score - opponent_effect"


def opponent_adjusted_ratings(
    player_week: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return games, mean points and ``rating`` (expected score against an average opponent) per player-season.

    Games are cached and partitioned by player, so each iteration shuffles only the opponent effects.
    """
    scores = materialize(
        games_with_opponent(player_week).select(
            "player_id", *_OPPONENT_KEYS, "fantasy_points"
        )
    )
    by_player = scores.repartition(
        partition_count(scores), *PLAYER_SEASON_KEY
    ).sortWithinPartitions(*PLAYER_SEASON_KEY)
    with cached(by_player) as games:
        effects = materialize(_init_opponent_effects(games))
        num_effects = effects.count()
        # Skip the last iteration's opponent update, which does not affect the ratings.
        for _ in range(iterations - 1):
            effects = materialize(
                _update_opponent_effects(
                    lookup_join(games, effects, _OPPONENT_KEYS, lookup_rows=num_effects)
                )
            )
        return materialize(
            _compute_player_ratings(
                lookup_join(games, effects, _OPPONENT_KEYS, lookup_rows=num_effects)
            )
        )


def _init_opponent_effects(games: DataFrame) -> DataFrame:
    opponent_totals = games.groupBy(*_OPPONENT_KEYS).agg(
        F.sum("fantasy_points").alias("total"), count("*").alias("games")
    )
    position_window = Window.partitionBy("season", "position")
    mean_score = F.sum("total").over(position_window) / F.sum("games").over(
        position_window
    )
    return opponent_totals.select(
        *_OPPONENT_KEYS,
        mean_score.alias("mean_score"),
        lit(0.0).alias("opponent_effect"),
    )


def _update_opponent_effects(games: DataFrame) -> DataFrame:
    player_window = Window.partitionBy(*PLAYER_SEASON_KEY)
    player_effect = F.sum(expr(_PLAYER_RESIDUAL_SQL)).over(player_window) / (
        count("*").over(player_window) + 1
    )
    return (
        games.withColumn("player_effect", player_effect)
        .groupBy(*_OPPONENT_KEYS, "mean_score")
        .agg(
            expr(
                "sum(fantasy_points - mean_score - player_effect) / (count(*) + 1) AS opponent_effect"
            )
        )
    )


def _compute_player_ratings(games: DataFrame) -> DataFrame:
    return games.groupBy(*PLAYER_SEASON_KEY, "position").agg(
        count("*").alias("games"),
        avg("fantasy_points").alias("mean_points"),
        expr(
            f"first(mean_score) + sum({_PLAYER_RESIDUAL_SQL}) / (count(*) + 1) AS rating"
        ),
    )
