"""Test that block-based lineup selection matches the window implementation without replicating games per roster."""

import pytest
from scrimmage.plans import backtests
from scrimmage.plans.tables import Tables
from scrimmage.rules import League
from tests.support import assert_same_table

LEAGUE = League(
    roster_slots={"QB": 1, "RB": 1, "WR": 2, "K": 0, "FLEX": 2}, reg_season_weeks=3
)


def make_tied_scores(spark):
    """Build game scores with missing weeks, ties, negative and null points, and positions ineligible to start."""
    games = spark.range(0, 300, 1, 1).selectExpr(
        "string(id div 5) AS player_id",
        "2024L AS season",
        "id % 5 AS week",
        "array('QB', 'RB', 'RB', 'WR', 'WR', 'TE', 'K', 'DST', 'LB', NULL)[id div 5 % 10] AS position",
        "nullif(pmod(xxhash64(id, 2), 9), 8) * 1.1d - 2 AS points",
        "pmod(xxhash64(id, 3), 50) / 3 AS projected",
        "nullif(pmod(xxhash64(id, 4), 5), 4) * 1d AS merit",
    )
    return games.filter("pmod(xxhash64(player_id, week), 4) > 0")


def test_league_backtest_receives_draft_ids_for_partitioning(
    crowded_spark, small_dir, monkeypatch
):
    def select_draft_ids(picks, scores, rules):
        return picks.select("draft_id").distinct()

    monkeypatch.setattr(backtests.backtest, "league_backtest", select_draft_ids)
    expected_draft_ids = (
        Tables(crowded_spark, small_dir).valid_picks.select("draft_id").distinct()
    )
    assert_same_table(
        backtests.league_backtest(crowded_spark, small_dir), expected_draft_ids
    )
