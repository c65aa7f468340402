import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from scrimmage.operators.quality import DataQualityError
from scrimmage.plans import corrections
from scrimmage.plans.tables import Tables
from scrimmage.schemas import GAME_KEY, RAW_STAT_COLUMNS, RAW_TABLE_SCHEMAS
from scrimmage.sources import batches
from scrimmage.sources.batches import BatchLog, KeyedTable
from scrimmage.sources.files import write_bytes
from scrimmage.sources.output import Output
from scrimmage.sources.raw import create_inline_table
from scrimmage.sql import load_sql
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_table, records, run_sql, create_df

PROVIDER_POINTS_SCHEMA = (
    "player_id string, season bigint, week bigint, fantasy_points_ppr double"
)


def line(week: int, receptions: int) -> dict:
    stats = dict.fromkeys(RAW_STAT_COLUMNS, 0) | {"receptions": receptions}
    return {"player_id": "A", "season": 2024, "week": week, "position": "WR", **stats}


def correction(day: int, week: int, receptions: int | None) -> dict:
    metadata = {
        "correction_id": day,
        "issued_at": datetime(2024, 10, day, tzinfo=UTC),
        "voided": receptions is None,
    }
    return line(week, receptions) | metadata


@pytest.fixture
def one_player_dir(tmp_path) -> str:
    games = [(1, "AAA", "BBB"), (9, "BBB", "CCC")]
    roster_row = {
        "src_order": 1,
        "gsis_id": "A",
        "full_name": "A",
        "position": "WR",
        "team": "AAA",
        "season": 2024,
    }
    tables = {
        "raw_rosters": [roster_row],
        "raw_schedules": [
            {
                "season": 2024,
                "week": week,
                "game_type": "REG",
                "home_team": home,
                "away_team": away,
            }
            for week, home, away in games
        ],
        "raw_stats": [line(1, 1), line(2, 2)],
    }
    return write_tables(tmp_path, tables)


def test_corrections_apply_exactly_once_despite_reordering_and_failure(
    spark, one_player_dir, output_dir, monkeypatch
):
    corrections.stat_corrections_merge(spark, one_player_dir, output_dir, batches=1)
    output = Output(spark, output_dir)
    players = Tables(spark, one_player_dir).players

    def apply_batch(*rows: dict) -> tuple:
        batch = create_df(spark, RAW_TABLE_SCHEMAS["stat_corrections"], *rows)
        return tuple(corrections.apply_corrections(output, batch, players).values())

    def read_stored_rows() -> list[tuple]:
        return records(
            corrections.corrected_player_week(output).read(),
            "week",
            "fantasy_points",
            "correction_id",
        )

    def fail_commit_write(spark, path, content, write=batches.write_json):
        if "corrected_player_week" in path:
            raise OSError("simulated failure")
        write(spark, path, content)

    newer_corrections = (
        correction(11, 1, 10),
        correction(12, 2, None),
        correction(13, 3, 30),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(batches, "write_json", fail_commit_write)
        apply_batch(*newer_corrections)
    assert read_stored_rows() == [(1, 1, None), (2, 2, None)]

    assert apply_batch(*newer_corrections) == (1, 1, 1)
    assert apply_batch(
        *newer_corrections[2:], correction(1, 1, None), correction(2, 2, 99)
    ) == (0, 0, 0)
    assert read_stored_rows() == [(1, 10, 11), (3, 30, 13)]
    report = json.loads(Path(output_dir, "merge_reports/1.json").read_text())
    assert report == {"inserted": 1, "updated": 1, "removed": 1}


def test_incremental_refresh_matches_rebuild_and_rewrites_only_corrected_players(
    spark, awkward_dir, output_dir
):
    assert not corrections.feature_refresh(spark, awkward_dir, output_dir).isEmpty()
    assert corrections.feature_refresh(spark, awkward_dir, output_dir).isEmpty()

    table = KeyedTable(spark, f"{output_dir}/corrected_features", GAME_KEY)
    rebuild_sql = f"SELECT * EXCLUDE (corrected) FROM ({load_sql('feature_versions')}) WHERE corrected"
    assert_same_table(table.read(), run_sql(awkward_dir, rebuild_sql))
    rewritten_df = table.changes.read().filter("batch > 0")
    assert records(rewritten_df.select("batch").distinct()) == [(1,)]
    assert rewritten_df.join(
        Tables(spark, awkward_dir).raw("stat_corrections"), "player_id", "left_anti"
    ).isEmpty()


def test_keyed_table_upsert_replaces_all_rows_per_key_across_compactions(
    spark, output_dir
):
    table = KeyedTable(spark, output_dir, ["key"], fan_in=2)
    steps = [
        (
            [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
            [],
            [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
        ),
        ([("a", 3)], ["a", "b"], [("a", 3), ("c", 1)]),
        ([("b", 2)], ["c"], [("a", 3), ("b", 2)]),
        ([("c", 2), ("c", 3)], ["a"], [("b", 2), ("c", 2), ("c", 3)]),
        ([], ["b"], [("c", 2), ("c", 3)]),
        ([("d", 1)], [], [("c", 2), ("c", 3), ("d", 1)]),
    ]
    for batch_id, (rows, affected_keys, expected) in enumerate(steps):
        keys_df = create_inline_table(
            spark, [(key,) for key in affected_keys], "key string"
        )
        for _ in ("first attempt", "retry"):
            table.upsert(
                create_inline_table(spark, rows, "key string, value bigint"),
                keys_df,
                batch_id,
            )
        assert records(table.read()) == expected
    assert [segment.level for segment in table.changes.manifest().segments] == [2, 1]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2

    # Truncate the latest manifest to simulate a crash mid-write.
    write_bytes(spark, f"{output_dir}/changes/manifest-0.json", b'{"version": 6, "last')
    assert records(table.read()) == steps[-2][-1]


def test_incremental_runs_pick_up_new_stats_and_roster_changes(
    spark, tmp_path, output_dir
):
    def run_merge_and_refresh() -> None:
        corrections.stat_corrections_merge(spark, data_dir, output_dir)
        corrections.feature_refresh(spark, data_dir, output_dir)

    tables = generate_edge_case_tables()
    initial_tables = tables | {
        "raw_stats": [
            row
            for row in tables["raw_stats"]
            if (row["season"], row["week"]) != (2025, 3)
        ],
        "raw_rosters": [
            row | {"team": "AAA", "full_name": "Old name"}
            for row in tables["raw_rosters"][:-50]
        ],
        "stat_corrections": tables["stat_corrections"][::2],
    }
    data_dir = write_tables(tmp_path, initial_tables)
    run_merge_and_refresh()
    write_tables(tmp_path, tables)
    run_merge_and_refresh()

    player_week_table, features_table = (
        KeyedTable(spark, f"{output_dir}/corrected_{name}", GAME_KEY)
        for name in ("player_week", "features")
    )
    assert_same_table(
        player_week_table.read(), run_sql(data_dir, load_sql("corrected_player_week"))
    )
    rebuild_sql = f"SELECT * EXCLUDE (corrected) FROM ({load_sql('feature_versions')}) WHERE corrected"
    assert_same_table(features_table.read(), run_sql(data_dir, rebuild_sql))
    ledger_df = BatchLog(spark, f"{output_dir}/correction_ledger").read()
    assert ledger_df.count() == len(
        {row["correction_id"] for row in tables["stat_corrections"]}
    )

    files_before_rerun = set(Path(output_dir).rglob("*"))
    run_merge_and_refresh()
    assert set(Path(output_dir).rglob("*")) == files_before_rerun


@pytest.mark.parametrize(
    ("figures", "problem"),
    [
        ([1.005, 2.0], None),
        ([1.02, 2.0], "disagree"),
        ([None, 2.0], "disagree"),
        ([], "no game could be compared"),
    ],
)
def test_strict_reconciliation_passes_only_when_points_match(
    spark, one_player_dir, figures, problem
):
    rows = [("A", 2024, week, points) for week, points in enumerate(figures, start=1)]
    provider_df = create_inline_table(
        spark, [*rows, ("A", 2023, 1, 50.0)], PROVIDER_POINTS_SCHEMA
    )
    if problem:
        with pytest.raises(DataQualityError, match=problem):
            corrections.reconcile_points(
                spark, one_player_dir, provider_points=provider_df, strict=True
            )
    else:
        summary = corrections.reconcile_points(
            spark, one_player_dir, provider_points=provider_df, strict=True
        )
        assert records(summary) == [(2024, 2, 0, 0, 0.005, True)]


def test_mismatches_are_listed_with_their_reason(spark, one_player_dir):
    provider_df = create_inline_table(
        spark,
        [("A", 2024, 1, 1.01), ("A", 2024, 2, float("nan"))],
        PROVIDER_POINTS_SCHEMA,
    )
    mismatches_df = corrections.list_point_mismatches(
        spark, one_player_dir, provider_points=provider_df
    )
    assert records(mismatches_df, "week", "gap", "reason") == [
        (1, 0.01, "differs"),
        (2, None, "no_provider_figure"),
    ]
