"""Resumable backfill that loads multiple seasons into the output tables in batches."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scrimmage.functions.scoring import weighted_points
from scrimmage.operators.splits import DEFAULT_SPLIT
from scrimmage.plans.ingest import store_player_week, write_players
from scrimmage.plans.tables import Tables
from scrimmage.schemas import PLAYER_WEEK_SCHEMA, PLAYERS_SCHEMA, WEEKLY_STATS_SCHEMA
from scrimmage.sources.files import read_json, write_json
from scrimmage.sources.output import Output
from scrimmage.sources.raw import create_inline_table

log = logging.getLogger(__name__)

DEFAULT_SEASONS = tuple(DEFAULT_SPLIT.seasons)
SEASONS_PER_STEP = 3


def backfill_seasons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    reload: Sequence[int] = (),
    seasons_per_step: int = SEASONS_PER_STEP,
) -> DataFrame:
    """Load seasons into ``players``, ``weekly_stats`` and ``player_week``, and return row counts per season.

    Each season's status is checkpointed in ``_backfill``. Completed seasons are skipped unless they are
    in ``reload``. Seasons left partially written by an interrupted run are reloaded.
    """
    output = Output(spark, output_dir)
    _load_pending(output, input_dir, seasons, reload, seasons_per_step)
    return _count_stored_rows(output, sorted({*seasons, *reload}))


def _load_pending(
    output: Output,
    input_dir: str,
    seasons: Sequence[int],
    reload: Sequence[int],
    seasons_per_step: int,
) -> None:
    spark = output.spark
    status_paths = {
        season: output.path(f"_backfill/{season}.json")
        for season in sorted({*seasons, *reload})
    }
    pending = [
        season
        for season, path in status_paths.items()
        if season in reload or read_json(spark, path) != "complete"
    ]
    for batch in batched(pending, seasons_per_step):
        log.info("loading seasons %s", batch)
        for season in batch:
            write_json(spark, status_paths[season], "loading")
        _load_seasons(output, Tables(spark, input_dir, seasons=batch))
        for season in batch:
            write_json(spark, status_paths[season], "complete")


def _load_seasons(output: Output, tables: Tables) -> None:
    players = write_players(output, tables, strict=False)
    weekly_stats = output.write_seasons(
        "weekly_stats", tables.games.select(*WEEKLY_STATS_SCHEMA.names), tables.seasons
    )
    games = weekly_stats.withColumn("fantasy_points", weighted_points(tables.weights))
    store_player_week(output, games, players, tables.seasons, strict=False)


def _count_stored_rows(output: Output, seasons: Sequence[int]) -> DataFrame:
    counts = create_inline_table(
        output.spark, [(season,) for season in seasons], "season bigint"
    )
    for table, schema, agg_exprs in (
        ("players", PLAYERS_SCHEMA, ["count(*) AS players_rows"]),
        ("weekly_stats", WEEKLY_STATS_SCHEMA, ["count(*) AS weekly_rows"]),
        (
            "player_week",
            PLAYER_WEEK_SCHEMA,
            ["count(*) AS player_week_rows", "sum(fantasy_points) AS total_points"],
        ),
    ):
        counts = counts.join(
            output.read(table, schema).groupBy("season").agg(*map(expr, agg_exprs)),
            "season",
            "left",
        )
    return counts.fillna(0)
