"""Tests for downstream jobs that read stored, corrected and uploaded player-week tables."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scrimmage.models.boosting import BoostingConfig
from scrimmage.operators.features import NUMERIC_FEATURES, with_features
from scrimmage.operators.quality import DataQualityError
from scrimmage.plans import backtests, history, scoring
from scrimmage.plans.tables import Tables
from scrimmage.schemas import GAME_KEY
from scrimmage.sql import load_sql
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.small_league import (
    correction,
    make_draft_picks,
    line,
    make_roster_row,
    make_schedule,
)
from tests.support import assert_same_table, records, run_sql

FAST_BOOSTING = BoostingConfig(max_rounds=3, patience=2)


def test_corrections_propagate_to_later_projections_draft_board_and_backtest(
    spark, tmp_path, output_dir
):
    tables = {
        "raw_schedules": make_schedule(2023, 2024),
        "raw_rosters": [make_roster_row("WR1", 2023), make_roster_row("WR1")],
        "raw_stats": [
            line("WR1", 1, 6, 2023),
            line("WR1", 1, 2),
            line("WR1", 3, 4),
            line("WR1", 4, 1),
        ],
        "stat_corrections": [
            correction("WR1", 3, 10, issued=20),
            correction("WR1", 5, 0, issued=9, season=2023),
        ],
        "draft_picks": make_draft_picks(7, {1: (42, "WR1")}),
    }
    data_dir = write_tables(tmp_path, tables)
    assert records(history.correction_restatement(spark, data_dir, output_dir)) == [
        ("projection", "WR1", 2023, 5, None, 6),
        ("projection", "WR1", 2024, 1, 6, 3),
        ("projection", "WR1", 2024, 3, 4, 8 / 3),
        ("running_points", "42", 2024, 3, 6, 12),
        *[("running_points", "42", 2024, week, 7, 13) for week in range(4, 15)],
    ]
    files_before_rerun = set(Path(output_dir).rglob("*"))
    assert history.correction_restatement(spark, data_dir, output_dir).isEmpty()
    assert set(Path(output_dir).rglob("*")) == files_before_rerun

    totals = backtests.backtest_totals(
        spark, data_dir, history=[f"{output_dir}/corrected_player_week"]
    )
    assert records(totals.where("week = 14"), "running_points") == [(13,)]

    tables["stat_corrections"].append(correction("WR1", 1, 9, issued=25, season=2023))
    restated_df = history.correction_restatement(
        spark, write_tables(tmp_path, tables), output_dir
    )
    assert records(restated_df.where("figure != 'projection'")) == [
        ("draft_value", "WR1", 2024, 0, 6, 9)
    ]


def test_restatement_matches_diff_of_two_full_builds(
    strained_spark, awkward_dir, tmp_path
):
    def compute_metrics(data_dir: str) -> pd.Series:
        select_lists = {
            "baseline_predictions": "'projection' AS figure, player_id AS subject_id, season, week, projected AS value",
            "draft_value_board": "'draft_value', player_id, season, 0, draft_value",
            "backtest_totals": "'running_points', roster_id::VARCHAR, season, week, running_points",
        }
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM ({load_sql(name)})"
            for name, columns in select_lists.items()
        )
        return (
            run_sql(data_dir, query)
            .to_pandas()
            .set_index(["figure", "subject_id", "season", "week"])
            .value
        )

    tables = generate_edge_case_tables()
    sorted_corrections = sorted(
        tables["stat_corrections"],
        key=lambda row: (row["issued_at"], row["correction_id"]),
    )
    latest_by_key = {
        tuple(row[key] for key in GAME_KEY): row
        for row in [*tables["raw_stats"], *sorted_corrections]
    }
    tables["raw_stats"] = [
        row for row in latest_by_key.values() if not row.get("voided")
    ]
    comparison = pd.concat(
        {
            "old_value": compute_metrics(awkward_dir),
            "new_value": compute_metrics(write_tables(tmp_path, tables)),
        },
        axis=1,
    )
    changed = comparison[
        ((comparison.old_value - comparison.new_value).abs() > 1e-6)
        | (comparison.isna().sum(axis=1) == 1)
    ].reset_index()
    assert changed.figure.nunique() == 3
    assert_same_table(
        history.correction_restatement(strained_spark, awkward_dir),
        pa.Table.from_pandas(changed),
    )


def test_projections_use_corrected_and_uploaded_games(spark, small_dir, output_dir):
    projections_df = history.stored_history_projections(
        spark, small_dir, output_dir, boosting=FAST_BOOSTING
    )
    query = f"""
        WITH provided AS ({load_sql("corrected_player_week")}), uploaded AS ({load_sql("csv_player_week")})
        SELECT *, if(correction_id IS NULL, 'provider', 'correction') AS source FROM provided
        UNION ALL BY NAME
        SELECT *, 'csv' AS source FROM uploaded ANTI JOIN provided USING (player_id, season, week)
    """
    games = with_features(spark.createDataFrame(run_sql(small_dir, query)))
    columns = [*GAME_KEY, "source", "position", "fantasy_points", *NUMERIC_FEATURES]
    assert projections_df.columns == [*columns, "baseline", "projected"]
    assert_same_table(
        projections_df.select(*columns),
        games.where("position IN ('QB', 'RB', 'WR', 'TE')").select(*columns),
    )
    projections_pdf = projections_df.toPandas()
    assert (
        set(projections_pdf.source) == {"provider", "correction", "csv"}
        and np.isfinite(projections_pdf.projected).all()
    )

    def list_saved_models() -> set[Path]:
        return set(Path(output_dir).glob("projection_model-*/pipeline-*"))

    initial_models = list_saved_models()
    subset_path = f"{output_dir}/fewer games"
    games.where("week < 9").write.parquet(subset_path)
    for _ in ("trains", "reuses"):
        history.project_history(
            spark,
            {"own": subset_path, "again": subset_path},
            output_dir,
            boosting=FAST_BOOSTING,
        )
        assert len(list_saved_models()) == 2 and initial_models < list_saved_models()


def test_history_features_are_computed_once(spark, small_dir, output_dir, feature_rows):
    games_path = f"{output_dir}/games"
    Tables(spark, small_dir).player_week.write.parquet(games_path)
    history.project_history(
        spark, {"own": games_path}, output_dir, boosting=BoostingConfig(max_rounds=1)
    )
    assert feature_rows.value == spark.read.parquet(games_path).count()


def test_missing_columns_error_names_the_stored_table(spark, output_dir):
    spark.range(1).selectExpr("'A' AS player_id", "2024 AS season").write.parquet(
        output_dir
    )
    with pytest.raises(
        DataQualityError,
        match="job output lacks the columns bye_week, fantasy_points, .*, week$",
    ):
        history.project_history(spark, {"own": output_dir})
