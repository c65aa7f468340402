"""Jobs that read stored player-week tables, so that results include stat corrections and manually uploaded history."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from scrimmage.functions.numeric import differs
from scrimmage.models.boosting import BoostingConfig
from scrimmage.models.projection import DEFAULT_BOOSTING
from scrimmage.operators.backtest import weekly_backtest
from scrimmage.operators.baseline import held_out_predictions, with_baseline
from scrimmage.operators.features import NUMERIC_FEATURES, with_features
from scrimmage.operators.lineups import Rosters
from scrimmage.operators.partitions import repartition_by_keys
from scrimmage.operators.splits import DEFAULT_SPLIT, SeasonSplit, modeled
from scrimmage.operators.value_board import build_value_board
from scrimmage.plans import corrections, uploads
from scrimmage.plans.saved_models import SavedModel
from scrimmage.plans.tables import Tables
from scrimmage.rules import DEFAULT_LEAGUE, FULL_PPR, League, Weights
from scrimmage.schemas import GAME_KEY, PLAYER_SEASON_KEY, ROSTER_KEY
from scrimmage.sources.batches import KeyedTable
from scrimmage.sources.output import Output
from scrimmage.workspace import materialize, staged

# Maps each metric that corrections can affect to its (table name, key columns, value column).
RESTATED_METRICS = {
    "projection": ("corrected_predictions", GAME_KEY, "projected"),
    "draft_value": ("corrected_value_board", PLAYER_SEASON_KEY, "draft_value"),
    "running_points": (
        "corrected_backtest_totals",
        (*ROSTER_KEY, "week"),
        "running_points",
    ),
}


def stored_history_projections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = FULL_PPR,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Write the corrected and uploaded player-week tables, then project every game from their combined history."""
    output = Output(spark, output_dir)
    corrections.stat_corrections_merge(spark, input_dir, output.folder)
    uploads.csv_player_week_build(spark, input_dir, output.path("uploads"))
    sources = {
        "provider": output.path("corrected_player_week"),
        "csv": output.path("uploads/player_week"),
    }
    return project_history(
        spark, sources, output.folder, weights=weights, boosting=boosting, split=split
    )


def project_history(
    spark: SparkSession,
    sources: Mapping[str, str],
    output_dir: str | None = None,
    *,
    weights: Weights = FULL_PPR,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Write ``history_projections``: the features, baseline and model projection of every game at a modeled position.

    ``sources`` maps source names to stored player-week table paths in priority order; no raw tables are needed.
    Each game is read from the first source that contains it. Its ``source`` column holds that source's name, or
    'correction' for a corrected game. The saved model is keyed by a hash of the history and reused until that changes.
    """
    tables = Tables(
        spark, None, weights=weights, split=split, history=list(sources.values())
    )
    source_col = when(isnotnull("correction_id"), "correction").otherwise(
        lit(list(sources))[col("table_no")]
    )
    # Materialize the history and its features, since training, the fallback means and the projections reuse them.
    games_df = tables.stored_history.select(
        *GAME_KEY, source_col.alias("source"), "position", "team", "fantasy_points"
    )
    tables.player_week = staged(games_df)
    tables.features = materialize(
        modeled(with_features(repartition_by_keys(tables.player_week, ["player_id"])))
    )
    model = SavedModel(tables, output_dir, settings=boosting).load_or_train()
    projections_df = model.project(
        with_baseline(tables.features, tables.position_means)
    )
    columns = [
        *GAME_KEY,
        "source",
        "position",
        "fantasy_points",
        *NUMERIC_FEATURES,
        "baseline",
        "projected",
    ]
    return Output(spark, output_dir).write_seasons(
        "history_projections", projections_df.select(*columns)
    )


def correction_restatement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    league: League = DEFAULT_LEAGUE,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Propagate stat corrections to the baseline, value board and backtest, and return the changed metrics.

    The three result tables are initialized from uncorrected data. Each run then updates them from
    ``corrected_player_week`` and returns the metrics that changed since the previous run. A single
    correction can shift a position's fallback mean or replacement level, so the results are fully
    recomputed, but only changed rows are written.
    """
    output = Output(spark, output_dir)
    original_tables = Tables(spark, input_dir, weights=league.scoring, split=split)
    rosters = Rosters(original_tables.valid_picks)
    corrections.stat_corrections_merge(spark, input_dir, output.folder)
    history_paths = [output.path("corrected_player_week")]
    corrected_tables = Tables(
        spark, input_dir, weights=league.scoring, split=split, history=history_paths
    )
    # Stage the corrected table: it merges its batches on every read, and the three results would read it four times.
    corrected_tables.stored_history = repartition_by_keys(
        staged(corrected_tables.stored_history), ["player_id"]
    )
    corrected_tables.players = original_tables.players = materialize(
        original_tables.players
    )
    metric_builders = {
        "projection": lambda tables: held_out_predictions(
            tables.examples, tables.position_means
        ),
        "draft_value": lambda tables: build_value_board(
            tables.last_season_projections, league
        ),
        "running_points": lambda tables: weekly_backtest(
            rosters, tables.scores, league
        ),
    }

    def restate_metric(metric: str) -> DataFrame:
        table_name, keys, value_column = RESTATED_METRICS[metric]
        table = KeyedTable(spark, output.path(table_name), keys)
        if not table.exists():
            table.upsert(metric_builders[metric](original_tables))
        changes_df = corrections.write_changes(
            table, table.read(), metric_builders[metric](corrected_tables)
        )
        return changes_df.select(
            lit(metric).alias("figure"),
            col(keys[0]).cast("string").alias("subject_id"),
            "season",
            (col("week") if "week" in keys else lit(0)).cast("long").alias("week"),
            col(f"old.{value_column}").alias("old_value"),
            col(f"new.{value_column}").alias("new_value"),
        ).filter(differs(col("old_value"), col("new_value")))

    return reduce(DataFrame.unionByName, map(restate_metric, RESTATED_METRICS))
