"""Estimate player preference weights with a Plackett-Luce model of pick order.

The model is fitted with the minorize-maximize (MM) algorithm (Hunter, 2004) and a gamma prior (Caron and Doucet,
2012). A pick's ``pool`` is a suffix sum of weights over its draft and a player's ``exposure`` is a prefix sum of
``1 / pool``, so each iteration is linear in the number of picks.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from scrimmage.models.training import partition_count
from scrimmage.operators.drafts import ROOM_KEYS, first_picks_by_room
from scrimmage.operators.joins import lookup_join
from scrimmage.operators.ordering import SLICE_COLUMN, Ordering
from scrimmage.operators.partitions import repartition_by_keys, get_num_partitions
from scrimmage.workspace import cached, materialize, distribute_package

_PLAYER_KEYS = ("season", "player_id")
_BLOCK_KEYS = ("block", "season")
_PICK_ORDER = Ordering(ROOM_KEYS, ["pick"])


def fit_preference_weights(picks: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``times_drafted`` and the Plackett-Luce ``weight`` per season and player."""
    firsts = _PICK_ORDER.split_if_large(
        first_picks_by_room(repartition_by_keys(picks, ROOM_KEYS))
    )
    fit_fn = _fit_on_slices if SLICE_COLUMN in firsts.columns else _fit_on_blocks
    return fit_fn(firsts, iterations)


def _fit_on_blocks(firsts: DataFrame, iterations: int) -> DataFrame:
    """Fit with picks cached in blocks of whole draft rooms, so each iteration shuffles only one row per block and player.

    A block is a range of drafts from one season, which have most of their players in common.
    """
    distribute_package(firsts.sparkSession)
    num_partitions = get_num_partitions(firsts.sparkSession, firsts.count())
    range_partitioned = firsts.where("season IS NOT NULL").repartitionByRange(
        num_partitions, "season", "draft_id"
    )
    # Range boundaries are sampled, so checkpoint to keep the block assignment stable.
    blocks = materialize(range_partitioned.withColumn("block", spark_partition_id()))
    player_window = Window.partitionBy(*_PLAYER_KEYS)
    weight = (1 + F.sum("picks").over(player_window)) / (
        1 + F.sum("exposure").over(player_window)
    )
    with cached(
        blocks.repartition(num_partitions, *_BLOCK_KEYS).sortWithinPartitions(
            *_BLOCK_KEYS, "draft_id", "pick"
        )
    ) as choices:
        counts = choices.groupBy(*_BLOCK_KEYS, "player_id").agg(
            count("*").alias("picks")
        )
        weights = materialize(counts.withColumn("weight", lit(1.0)))
        schema = weights.withColumnRenamed("weight", "exposure").schema.toNullable()
        for _ in range(iterations):
            block_weights = weights.toDF(*weights.columns).repartition(
                num_partitions, *_BLOCK_KEYS
            )
            exposures = (
                choices.groupBy(*_BLOCK_KEYS)
                .cogroup(block_weights.groupBy(*_BLOCK_KEYS))
                .applyInArrow(_compute_exposures, schema)
            )
            weights = materialize(
                exposures.withColumn("weight", weight).drop("exposure")
            )
    return weights.groupBy(*_PLAYER_KEYS).agg(
        F.sum("picks").alias("times_drafted"), F.max("weight").alias("weight")
    )


def _compute_exposures(choices: pa.Table, weights: pa.Table) -> pa.Table:
    """Return ``weights`` with ``weight`` replaced by each player's total ``exposure`` across the block's drafts."""
    choices = choices.sort_by([("draft_id", "ascending"), ("pick", "ascending")])
    draft_index = pd.Series(pc.rank(choices["draft_id"], tiebreaker="dense").to_numpy())
    player_index = pc.index_in(choices["player_id"], weights["player_id"]).to_numpy()
    pool_weight = (
        pd.Series(weights["weight"].to_numpy()[player_index])[::-1]
        .groupby(draft_index[::-1])
        .cumsum()[::-1]
    )
    exposure = np.bincount(
        player_index, (1 / pool_weight).groupby(draft_index).cumsum(), weights.num_rows
    )
    return weights.drop_columns("weight").append_column("exposure", pa.array(exposure))


def _fit_on_slices(firsts: DataFrame, iterations: int) -> DataFrame:
    """Fit draft rooms too large for one task by joining each pick to its weight and computing running sums across slices."""
    with cached(
        firsts.repartition(partition_count(firsts), *_PICK_ORDER.partition_keys(firsts))
    ) as choices:
        counts = choices.groupBy(*_PLAYER_KEYS).agg(count("*").alias("times_drafted"))
        weights = materialize(counts.withColumn("weight", lit(1.0)))
        num_players = weights.count()
        for _ in range(iterations):
            weights = materialize(
                _update_weights(
                    lookup_join(choices, weights, _PLAYER_KEYS, lookup_rows=num_players)
                )
            )
    return weights


def _update_weights(choices: DataFrame) -> DataFrame:
    with_pool = _PICK_ORDER.reversed().running(choices, sums={"pool": col("weight")})
    with_exposure = _PICK_ORDER.running(with_pool, sums={"exposure": 1 / col("pool")})
    return with_exposure.groupBy(*_PLAYER_KEYS).agg(
        count("*").alias("times_drafted"),
        expr("(1 + count(*)) / (1 + sum(exposure)) AS weight"),
    )
