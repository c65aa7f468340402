import json
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count

from scrimmage.operators.baseline import fit_position_means, with_baseline
from scrimmage.operators.features import NUMERIC_FEATURES, with_features
from scrimmage.operators.quality import DataQualityError
from scrimmage.operators.splits import SeasonSplit
from scrimmage.plans import baseline, features
from scrimmage.plans.tables import Tables
from scrimmage.schemas import GAME_KEY
from scrimmage.sources.raw import create_inline_table
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_table, records

GAMES_SCHEMA = "player_id string, season bigint, week bigint, fantasy_points double"

# A spans several seasons with a gap in weeks, B skips a season, C is a rookie, and D has a season with null points.
# Columns after GAMES_SCHEMA: trailing 3-game, 5-game and season-to-date averages, then prior-season total, games, mean.
WORKED_EXAMPLE = [
    ("A", 2022, 16, 10, None, None, None, None, None, None),
    ("A", 2022, 17, 20, 10, 10, 10, None, None, None),
    ("A", 2023, 1, 30, 15, 15, None, 30, 2, 15),
    ("A", 2023, 2, 40, 20, 20, 30, 30, 2, 15),
    ("A", 2023, 10, 50, 30, 25, 35, 30, 2, 15),
    ("A", 2024, 1, 60, 40, 30, None, 120, 3, 40),
    ("A", 2024, 2, 70, 50, 40, 60, 120, 3, 40),
    ("B", 2022, 5, 8, None, None, None, None, None, None),
    ("B", 2024, 1, 12, 8, 8, None, None, None, None),
    ("C", 2024, 3, 5, None, None, None, None, None, None),
    ("D", 2023, 1, None, None, None, None, None, None, None),
    ("D", 2024, 1, 6, None, None, None, 0, 0, None),
    ("D", 2024, 2, 9, 6, 6, 6, 0, 0, None),
]

scores = st.none() | st.integers(-5, 40)
career_strategy = st.dictionaries(
    st.tuples(st.integers(2020, 2023), st.integers(1, 6)), scores, min_size=8
)


def test_features_match_worked_example(spark):
    games = create_inline_table(
        spark, [row[:4] for row in reversed(WORKED_EXAMPLE)], GAMES_SCHEMA
    )
    assert records(with_features(games)) == WORKED_EXAMPLE


@given(career=career_strategy, new_score=scores)
def test_score_does_not_leak_into_features_of_same_or_earlier_games(
    spark, career, new_score
):
    variants = {"as played": career} | {
        str(game): {**career, game: new_score} for game in career
    }
    rows = [
        (name, *game, score)
        for name, variant in variants.items()
        for game, score in variant.items()
    ]
    feature_records = records(
        with_features(create_inline_table(spark, rows, GAMES_SCHEMA)),
        *GAME_KEY,
        *NUMERIC_FEATURES,
    )
    features_by_key = {(row[0], row[1:3]): row[3:] for row in feature_records}
    assert len(feature_records) == len(rows)
    for changed_game in career:
        assert all(
            features_by_key[str(changed_game), game]
            == features_by_key["as played", game]
            for game in career
            if game <= changed_game
        )


@pytest.mark.parametrize(
    "seasons", [([], 2, 3), ([1, 2], 2, 3), ([1], 2, 2), ([1], 3, 2), ([1, 4], 2, 3)]
)
def test_season_split_rejects_overlapping_or_out_of_order_seasons(seasons):
    with pytest.raises(ValueError, match="must follow one another"):
        SeasonSplit(*seasons)


def test_splits_use_configured_seasons_and_count_unlabeled_games(
    spark, awkward_dir, output_dir
):
    splits_df = features.season_splits_build(
        spark, awkward_dir, output_dir, split=SeasonSplit([2018], 2021, 2025)
    )
    assert records(splits_df.select("season", "split").distinct()) == [
        (2018, "train"),
        (2021, "val"),
        (2025, "test"),
    ]
    unlabeled_filter = "season = 2018 AND fantasy_points IS NULL AND position IN ('QB', 'RB', 'WR', 'TE')"
    unlabeled_counts = json.loads(Path(output_dir, "unlabeled_rows.json").read_text())
    assert (
        unlabeled_counts["train"]
        == Tables(spark, awkward_dir).player_week.filter(unlabeled_filter).count()
        > 0
    )


def test_baseline_falls_back_through_tiers_to_training_means(spark):
    history = [("RB", 2020, 8), ("RB", 2022, 10), ("RB", 2023, 99), ("TE", 2024, 99)]
    means = fit_position_means(
        create_inline_table(
            spark, history, "position string, season bigint, fantasy_points double"
        )
    )
    cases = [
        ("RB", None, None, 9, "position"),
        ("RB", None, 7, 7, "prior_season"),
        ("RB", 0, 7, 0, "trailing"),
        ("TE", None, None, None, "none"),
    ]
    schema = "position string, trailing_3g_avg double, prior_season_avg_points double"
    games = create_inline_table(spark, [case[:3] for case in cases], schema)
    assert (
        records(with_baseline(games, means), *games.columns, "baseline", "tier")
        == cases
    )


def test_missing_projections_are_logged_or_raise_in_strict_mode(
    spark, awkward_dir, caplog
):
    empty_train_split = SeasonSplit([2000], 2018, 2019)
    baseline.baseline_evaluation(spark, awkward_dir, split=empty_train_split)
    assert "games without a baseline projection" in caplog.text
    with pytest.raises(DataQualityError, match="no projection"):
        baseline.baseline_evaluation(
            spark, awkward_dir, split=empty_train_split, strict=True
        )


def test_rerunning_projections_overwrites_only_the_projected_week(
    spark, awkward_dir, output_dir, tmp_path
):
    tables = generate_edge_case_tables()
    tables["raw_stats"] = [
        row for row in tables["raw_stats"] if (row["season"], row["week"]) < (2025, 3)
    ]
    data_dirs = [write_tables(tmp_path, tables), awkward_dir, awkward_dir]
    row_counts = [
        baseline.next_game_projections(spark, data_dir, output_dir).count()
        for data_dir in data_dirs
    ]
    counts_by_week = (
        spark.read.parquet(f"{output_dir}/next_game_projections")
        .groupBy("week")
        .agg(count("*"))
    )
    assert records(counts_by_week) == [(3, row_counts[0]), (4, row_counts[2])]


def test_context_features_do_not_leak_current_or_future_weeks(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    cutoff = (2023, 13)
    stats_to_date = [
        row for row in tables["raw_stats"] if (row["season"], row["week"]) <= cutoff
    ]
    tables["raw_stats"] = [
        row | {"receptions": 99} if (row["season"], row["week"]) == cutoff else row
        for row in stats_to_date
    ]
    tables["raw_rosters"] = [
        row for row in tables["raw_rosters"] if row["season"] <= cutoff[0]
    ]
    expected_df = features.context_features_build(spark, awkward_dir).filter(
        "season * 100 + week <= 202313"
    )
    assert_same_table(
        features.context_features_build(spark, write_tables(tmp_path, tables)),
        expected_df,
    )


def test_latest_games_season_filter_preserves_full_career_features(spark, awkward_dir):
    all_seasons_df = features.latest_games(spark, awkward_dir, games=1000)
    one_season_df = features.latest_games(spark, awkward_dir, games=1000, season=2022)
    assert_same_table(
        one_season_df.drop("game_no"),
        all_seasons_df.filter("season = 2022").drop("game_no"),
    )
    assert not one_season_df.filter(
        "game_no = 1 AND previous_game_points IS NOT NULL"
    ).isEmpty()
