from pathlib import Path

import pytest

from scrimmage.plans import backfill
from scrimmage.sql import load_sql
from tests.support import assert_same_table, run_sql


def list_files_by_season(base_dir: str) -> dict[str, set[Path]]:
    seasons = {path.name for path in Path(base_dir).glob("*/season=*")}
    return {
        season: set(Path(base_dir).glob(f"*/{season}/*.parquet")) for season in seasons
    }


def test_restart_rewrites_only_incomplete_or_requested_partitions(
    spark, small_dir, output_dir, monkeypatch
):
    original_store = backfill.store_player_week

    def fail_on_second_batch(output, games, players, seasons, strict):
        if 2024 in seasons:
            raise OSError("simulated failure")
        return original_store(output, games, players, seasons, strict)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(backfill, "store_player_week", fail_on_second_batch)
        backfill.backfill_seasons(spark, small_dir, output_dir, seasons_per_step=5)
    files_before = list_files_by_season(output_dir)

    counts_df = backfill.backfill_seasons(spark, small_dir, output_dir, reload=[2020])
    rewritten = {
        season
        for season, files in list_files_by_season(output_dir).items()
        if files != files_before[season]
    }
    assert rewritten == {"season=2020", "season=2024"}
    assert_same_table(counts_df, run_sql(small_dir, load_sql("backfill_counts")))
