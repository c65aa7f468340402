"""Test jobs against hand-computed results on small inputs, and check invariants that must hold for any input."""

from datetime import UTC

import pytest
from pyspark.sql import functions as F

from scrimmage.plans import backtests, drafts, features, leagues
from scrimmage.rules import FULL_PPR
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.small_league import (
    correction,
    make_timestamp,
    make_draft_picks,
    make_league_export,
    line,
    make_roster_row,
    make_schedule,
)
from tests.support import assert_same_table, records


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables) -> list[tuple]:
        return records(
            job(
                spark,
                write_tables(
                    tmp_path,
                    {"raw_schedules": make_schedule(2022, 2023, 2024)} | tables,
                ),
            )
        )

    return run_job


def test_draft_value_is_points_over_replacement_level(run):
    prior_season_points = {
        f"QB{number:02d}": 100 - number for number in range(1, 15)
    } | {"TE1": 12, "TE2": None}
    board = run(
        drafts.draft_value_board,
        raw_rosters=[
            make_roster_row(player, season)
            for player in [*prior_season_points, "TE3"]
            for season in (2023, 2024)
        ],
        raw_stats=[
            *(
                line(player, 1, points, 2023)
                for player, points in prior_season_points.items()
            ),
            line("QB14", 1, 500),
        ],
    )
    assert len(board) == 15
    assert [board[0], *board[-3:]] == [
        (2024, "QB01", "QB", 99, 1, 87, 12, 1),
        (2024, "QB13", "QB", 87, 13, 87, 0, 14),
        (2024, "QB14", "QB", 86, 14, 87, -1, 15),
        (2024, "TE1", "TE", 12, 1, 0, 12, 2),
    ]


def test_best_available_player_changes_only_when_drafted(run):
    prior_season_points = {"WR1": 30, "WR2": 20, "WR3": 5}
    picks = {
        1: (1, "WR2"),
        2: (2, None),
        3: (2, "WR1"),
        4: (1, "WR1"),
        5: (1, "WR3"),
        6: (2, "other"),
    }
    assert run(
        drafts.best_available,
        raw_rosters=[
            make_roster_row(player, season)
            for player in prior_season_points
            for season in (2023, 2024)
        ],
        raw_stats=[
            line(player, 1, points, 2023)
            for player, points in prior_season_points.items()
        ],
        draft_picks=make_draft_picks(7, picks),
    ) == [
        (7, 1, "WR2", "WR1", 1, 30, 10),
        (7, 2, None, "WR1", 1, 30, None),
        (7, 3, "WR1", "WR1", 1, 30, 0),
        (7, 4, "WR1", "WR3", 3, 5, None),
        (7, 5, "WR3", "WR3", 3, 5, 0),
        (7, 6, "other", None, None, None, None),
    ]


def test_picks_fill_position_slots_then_flex_then_bench(run):
    drafted_players = [
        "RB1",
        "RB2",
        "RB1",
        "RB3",
        "DST-AAA",
        "TE1",
        "TE2",
        "unknown",
        *(f"QB{number}" for number in range(7)),
    ]
    states = run(
        drafts.draft_state,
        raw_rosters=[
            make_roster_row(player)
            for player in set(drafted_players) - {"unknown", "DST-AAA"}
        ],
        draft_picks=make_draft_picks(
            7, {pick: (1, player) for pick, player in enumerate(drafted_players, 1)}
        ),
    )
    assert states[:3] == [
        (7, 1, 1, "RB1", "RB", 1, "RB", 8),
        (7, 2, 1, "RB2", "RB", 2, "RB", 7),
        (7, 4, 1, "RB3", "RB", 3, "FLEX", 6),
    ]
    expected_later_slots = [
        ("DST", 5),
        ("TE", 4),
        ("BENCH", 4),
        ("BENCH", 4),
        ("QB", 3),
        *[("BENCH", 3)] * 5,
        ("OVER", 3),
    ]
    assert [state[-2:] for state in states[3:]] == expected_later_slots


def test_draft_order_audit_counts_each_violation_type(run):
    valid_picks = make_draft_picks(
        1, {1: (1, "A"), 2: (2, "B"), 3: (2, "C"), 4: (1, "D")}
    )
    invalid_picks = make_draft_picks(
        2, {1: (3, "A"), 2: (4, "B"), 3: (3, "A"), 4: (3, None), 6: (4, "C")}
    )
    assert run(drafts.draft_order_audit, draft_picks=valid_picks + invalid_picks) == [
        (1, 2, 4, 4, 0, 0, 0, 0, True),
        (2, 2, 5, 6, 1, 1, 1, 1, False),
    ]


def test_players_with_equal_adp_share_a_rank(run):
    first_draft = make_draft_picks(
        1, {1: (1, "WR1"), 2: (2, "WR2"), 3: (2, "WR1"), 4: (1, "DST-AAA")}
    )
    second_draft = make_draft_picks(
        2, {1: (3, "WR2"), 2: (4, "WR1"), 3: (4, "WR3"), 4: (3, "unknown")}
    )
    rosters = [make_roster_row(player) for player in ("WR1", "WR2", "WR3")]
    assert run(
        drafts.draft_adp, draft_picks=first_draft + second_draft, raw_rosters=rosters
    ) == [
        ("DST-AAA", 2024, "DST", 1, 4, 1),
        ("WR1", 2024, "WR", 2, 1.5, 1),
        ("WR2", 2024, "WR", 2, 1.5, 1),
        ("WR3", 2024, "WR", 1, 3, 3),
        ("unknown", 2024, None, 1, 4, None),
    ]


def test_availability_counts_only_drafts_that_reach_the_pick(run):
    picks = (
        make_draft_picks(1, {12: (1, "A"), 25: (1, None)})
        + make_draft_picks(2, {13: (2, "A")})
        + make_draft_picks(3, {30: (3, None)})
    )
    rows = run(drafts.pick_availability, draft_picks=picks)
    assert rows[:3] == [
        (2024, "A", 1, 3, 3, 1),
        (2024, "A", 13, 3, 2, 2 / 3),
        (2024, "A", 25, 2, 1, 0.5),
    ]
    assert rows[3:] == [(2024, "A", pick, 0, 0, None) for pick in range(37, 182, 12)]


def test_head_to_head_counts_a_result_per_opponent_per_week(run):
    points = {"WR1": (10, 1), "WR2": (5, 6), "WR3": (5, 2)}
    assert run(
        backtests.draft_head_to_head,
        raw_rosters=[make_roster_row(player) for player in points],
        raw_stats=[
            line(player, week, score)
            for player in points
            for week, score in zip((1, 3), points[player])
        ],
        draft_picks=make_draft_picks(7, {1: (1, "WR1"), 2: (2, "WR2"), 3: (3, "WR3")}),
    ) == [
        (7, 2024, 1, 2, 2, 24, 11, 1),
        (7, 2024, 2, 2, 1, 25, 11, 1),
        (7, 2024, 3, 1, 2, 25, 7, 3),
    ]


def test_bye_counts_as_gap_only_when_no_backup_is_available(run):
    teams = {"QB1": "AAA", "QB2": "CCC", "TE1": "CCC", "TE2": "DDD"}
    assert run(
        backtests.roster_bye_gaps,
        raw_rosters=[
            make_roster_row(player, team=team) for player, team in teams.items()
        ],
        draft_picks=make_draft_picks(
            7, {pick: (1, player) for pick, player in enumerate([*teams, "DST-CCC"], 1)}
        ),
    ) == [(1, 2024, 3, 4, 4, 1)]


def test_standings_rank_by_record_then_points(run):
    games = [
        (1, 2, 100, 90),
        (3, 4, 80, 80),
        (2, 3, 120, 70),
        (1, 4, 60, 61),
        (1, None, 99, None),
        (1, 3, float("nan"), 5),
    ]
    columns = ("home_roster_id", "away_roster_id", "home_score", "away_score")
    common_fields = {"league_id": 1, "season": 2024, "week": 1, "is_playoff": False}
    matchups = [
        {"matchup_id": matchup_id, **common_fields, **dict(zip(columns, game))}
        for matchup_id, game in enumerate(games)
    ]
    matchups += [matchups[0], matchups[0] | {"matchup_id": 99, "is_playoff": True}]
    assert run(
        leagues.league_standings,
        matchups=matchups,
        league_exports=[make_league_export(1)],
    ) == [
        (1, 2024, 1, 1, 1, 0, 160, 151, 3, False),
        (1, 2024, 2, 1, 1, 0, 210, 170, 2, True),
        (1, 2024, 3, 0, 1, 1, 150, 200, 4, False),
        (1, 2024, 4, 1, 0, 1, 141, 140, 1, True),
    ]


def test_player_totals_use_league_season_length_and_scoring_weights(run):
    assert run(
        leagues.league_player_totals,
        raw_rosters=[make_roster_row("WR1")],
        raw_stats=[
            line("WR1", 1, 4) | {"receiving_yards": 50},
            line("WR1", 3, None),
            line("WR1", 4, 6),
        ],
        draft_picks=[
            row
            for league in (1, 2, 3)
            for row in make_draft_picks(league, {1: (league, "WR1")}, league)
        ],
        league_exports=[
            make_league_export(
                1, scoring={"receptions": 0.5, "other": 9}, reg_season_weeks=3
            ),
            make_league_export(2, scoring=FULL_PPR),
        ],
    ) == [(1, 2024, "WR1", 1, 2, 9), (2, 2024, "WR1", 2, 15, 15)]


def test_bye_week_neither_breaks_nor_extends_missed_game_streak(run):
    assert run(
        features.missed_games,
        raw_rosters=[make_roster_row(player) for player in ("WR1", "WR2", "WR3")],
        raw_stats=[
            line("WR1", 4, 1),
            line("WR2", 3, None),
            *(line("WR3", week, 1) for week in (1, 3, 4)),
        ],
    ) == [
        ("WR1", 2024, 3, 2, 2, 1),
        ("WR2", 2024, 3, 2, 1, 1),
        ("WR3", 2024, 3, 0, 0, None),
    ]


def test_age_curve_pairs_only_consecutive_seasons(run):
    rosters = [
        make_roster_row(player, season, born=2000)
        for player in ("WR1", "WR2")
        for season in (2022, 2023, 2024)
    ]
    stat_lines = [
        line("WR1", 1, 4, 2023),
        line("WR1", 1, 6),
        line("WR1", 3, 10),
        line("WR2", 1, 7, 2022),
        line("WR2", 1, 2),
    ]
    assert run(
        features.age_curve,
        raw_rosters=[*rosters, make_roster_row("WR3")],
        raw_stats=[*stat_lines, line("WR3", 1, 50)],
    ) == [
        ("WR", 22, 1, 7, 0, None),
        ("WR", 23, 1, 4, 0, None),
        ("WR", 24, 2, 5, 1, 4),
    ]


def test_leakage_audit_flags_late_arriving_and_retracted_stats(run):
    leaks = run(
        features.feature_leakage_audit,
        raw_rosters=[make_roster_row("WR1"), make_roster_row("WR2")],
        raw_stats=[
            line("WR1", 1, 8, published=15),
            line("WR1", 3, 2),
            line("WR1", 4, 0),
        ]
        + [line("WR2", week, 2 * week) for week in (1, 3, 4, 5)],
        stat_corrections=[correction("WR2", 3, None, issued=22)],
    )
    assert [(*row[:3], row[3].astimezone(UTC), *row[4:]) for row in leaks] == [
        ("WR1", 2024, 3, make_timestamp(15), None, None, None, None, None, None, 3),
        ("WR2", 2024, 4, make_timestamp(20), 4, 4, 4, None, None, None, 3),
    ]


@pytest.mark.parametrize("job", [drafts.best_available, drafts.draft_state])
def test_later_picks_do_not_change_earlier_rows(spark, awkward_dir, tmp_path, job):
    tables = generate_edge_case_tables()
    tables["draft_picks"] = [row for row in tables["draft_picks"] if row["pick"] <= 12]
    assert_same_table(
        job(spark, write_tables(tmp_path, tables)),
        job(spark, awkward_dir).where("pick <= 12"),
    )


def test_pick_value_never_exceeds_best_available(spark, awkward_dir):
    assert (
        drafts.best_available(spark, awkward_dir).agg(F.min("value_passed")).first()[0]
        >= 0
    )


def test_availability_never_increases_during_a_draft(spark, awkward_dir):
    counts = (
        drafts.pick_availability(spark, awkward_dir).toPandas().sort_values("at_pick")
    )
    assert (
        counts.groupby(["season", "player_id"])[["drafts_reaching", "drafts_available"]]
        .diff()
        .max()
        .max()
        <= 0
    )


def test_head_to_head_totals_reconcile(spark, awkward_dir):
    for _, draft_results in (
        backtests.draft_head_to_head(spark, awkward_dir)
        .toPandas()
        .groupby(["draft_id", "season"])
    ):
        assert draft_results.wins.sum() == draft_results.losses.sum()
        assert set(draft_results.wins + draft_results.losses + draft_results.ties) == {
            14 * (len(draft_results) - 1)
        }
