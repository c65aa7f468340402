"""Read stored player-week tables as input for downstream jobs, in place of the raw stat lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scrimmage.operators.quality import conform_to_schema
from scrimmage.schemas import GAME_KEY, PLAYER_WEEK_SCHEMA
from scrimmage.sources.batches import BatchLog, KeyedTable


def read_player_week(spark: SparkSession, path: str) -> DataFrame:
    """Read a player-week table stored as plain Parquet, a ``KeyedTable`` (corrections) or a ``BatchLog`` (streaming).

    Raises ``DataQualityError`` with the path and the sorted names of any missing schema columns.
    """
    for table in (KeyedTable(spark, path, GAME_KEY), BatchLog(spark, path)):
        if table.exists():
            return conform_to_schema(table.read(), PLAYER_WEEK_SCHEMA, path)
    return conform_to_schema(spark.read.parquet(path), PLAYER_WEEK_SCHEMA, path)


def read_history(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union player-week tables, taking each game from the first table that contains it.

    Each row includes its source table's index as ``table_no`` and its ``correction_id``, if any.
    """
    history_df = None
    for table_no, path in enumerate(paths):
        table_df = read_player_week(spark, path)
        correction_id = (
            col("correction_id") if "correction_id" in table_df.columns else lit(None)
        )
        games_df = table_df.select(
            *PLAYER_WEEK_SCHEMA.names,
            lit(table_no).alias("table_no"),
            correction_id.cast("long").alias("correction_id")
        )
        history_df = (
            games_df
            if history_df is None
            else history_df.unionByName(
                games_df.join(history_df, list(GAME_KEY), "left_anti")
            )
        )
    if history_df is None:
        raise ValueError("name at least one stored player-week table")
    return history_df
