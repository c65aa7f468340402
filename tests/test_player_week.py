from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from scrimmage.operators.player_week import normalize_player_week
from scrimmage.operators.quality import DataQualityError
from scrimmage.operators.schedule import bye_weeks
from scrimmage.plans import ingest
from scrimmage.rules import OFFENSE_STATS
from scrimmage.schemas import PLAYER_WEEK_SCHEMA, PLAYERS_SCHEMA, WEEKLY_STATS_SCHEMA
from scrimmage.sources.raw import create_inline_table, raw_path
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_table, records, create_df

RB_PLAYER = {
    "player_id": "1",
    "name": "Runner",
    "position": "RB",
    "team": "AAA",
    "bye_week": 7,
    "season": 2025,
}
WR_PLAYER = {
    "player_id": "2",
    "name": "Catcher",
    "position": "WR",
    "team": "BBB",
    "bye_week": 9,
    "season": 2025,
}
ZERO_STAT_LINE = {"season": 2025, "week": 1, **dict.fromkeys(OFFENSE_STATS, 0)}
RB_STAT_LINE = {
    **ZERO_STAT_LINE,
    "player_id": "1",
    "rush_yds": 80,
    "rush_td": 1,
    "receptions": 3,
    "rec_yds": 20,
}
WR_STAT_LINE = {
    **ZERO_STAT_LINE,
    "player_id": "2",
    "receptions": 6,
    "rec_yds": 95,
    "rec_td": 1,
}


def test_joins_stats_to_players_on_player_id_and_season(spark):
    players = create_df(
        spark,
        PLAYERS_SCHEMA,
        RB_PLAYER,
        WR_PLAYER,
        {**RB_PLAYER, "season": 2024, "team": "ZZZ"},
    )
    player_week = normalize_player_week(
        players, create_df(spark, WEEKLY_STATS_SCHEMA, RB_STAT_LINE, WR_STAT_LINE)
    )
    assert player_week.columns == PLAYER_WEEK_SCHEMA.names
    assert records(player_week, "name", "team", "fantasy_points") == [
        ("Catcher", "BBB", 21.5),
        ("Runner", "AAA", 19.0),
    ]


def test_casts_types_and_preserves_extra_columns(spark):
    weekly_stats = create_df(
        spark,
        WEEKLY_STATS_SCHEMA,
        RB_STAT_LINE,
        {**WR_STAT_LINE, "rec_yds": float("nan")},
    )
    uncast_stats = weekly_stats.withColumns(
        {
            "player_id": col("player_id").cast("int"),
            "week": lit(1.0),
            "my note": lit("x"),
        }
    )
    player_week = normalize_player_week(
        create_df(spark, PLAYERS_SCHEMA, RB_PLAYER, WR_PLAYER), uncast_stats
    )
    assert records(player_week, "player_id", "week", "rec_yds", "my note") == [
        ("1", 1, 20, "x"),
        ("2", 1, None, "x"),
    ]


@pytest.mark.parametrize(
    ("players", "lines", "problem"),
    [
        ([RB_PLAYER, WR_PLAYER, WR_PLAYER], [RB_STAT_LINE], "players repeats keys"),
        ([RB_PLAYER], [RB_STAT_LINE, RB_STAT_LINE], "weekly_stats repeats keys"),
        (
            [RB_PLAYER],
            [RB_STAT_LINE, WR_STAT_LINE],
            "no named player.*'player_id': '2'",
        ),
        ([{**RB_PLAYER, "name": None}], [RB_STAT_LINE], "no named player"),
        ([{**RB_PLAYER, "bye_week": None}], [RB_STAT_LINE], "players has nulls"),
        ([RB_PLAYER], [{**RB_STAT_LINE, "week": None}], "weekly_stats has nulls"),
    ],
)
def test_invalid_inputs_raise_data_quality_error(spark, players, lines, problem):
    with pytest.raises(DataQualityError, match=problem):
        normalize_player_week(
            create_df(spark, PLAYERS_SCHEMA, *players),
            create_df(spark, WEEKLY_STATS_SCHEMA, *lines),
        )


def test_errors_list_missing_and_conflicting_columns(spark):
    players = create_df(spark, PLAYERS_SCHEMA, RB_PLAYER)
    weekly_stats = create_df(spark, WEEKLY_STATS_SCHEMA, RB_STAT_LINE)
    with pytest.raises(
        DataQualityError, match="players lacks the columns bye_week, team"
    ):
        normalize_player_week(players.drop("team", "bye_week"), weekly_stats)
    with pytest.raises(DataQualityError, match="both have the columns team"):
        normalize_player_week(players, weekly_stats.withColumn("team", lit("AAA")))


def test_build_fails_when_raw_table_is_missing_schema_columns(spark, tmp_path):
    path = raw_path(write_tables(tmp_path, {}), "raw_stats")
    pq.write_table(pq.read_table(path).drop_columns(["week", "receptions"]), path)
    with pytest.raises(
        DataQualityError, match="raw_stats lacks the columns receptions, week"
    ):
        ingest.player_week_build(spark, str(tmp_path))


def test_reads_partitioned_raw_tables_with_different_numeric_types(
    spark, small_dir, tmp_path
):
    raw_stats = spark.read.parquet(raw_path(small_dir, "raw_stats")).withColumn(
        "receptions", expr("double(receptions)")
    )
    raw_stats.write.partitionBy("season").parquet(raw_path(tmp_path, "raw_stats"))
    loaded_dfs = [
        ingest.weekly_stats_load(spark, str(input_dir), seasons=[2020])
        for input_dir in (tmp_path, small_dir)
    ]
    assert_same_table(*loaded_dfs)


def test_bye_weeks_exclude_playoffs_and_canceled_games(spark):
    games = [
        (15, "REG", "BUF", "CIN"),
        (16, "REG", "AAA", "BBB"),
        (17, "REG", "BBB", "AAA"),
        (19, "WC", "BUF", "AAA"),
    ]
    schema = "week bigint, game_type string, home_team string, away_team string"
    schedule = create_inline_table(spark, games, schema).withColumn("season", lit(2022))
    expected_byes = [("AAA", 15), ("BBB", 15), ("BUF", 16), ("CIN", 16)]
    assert records(bye_weeks(schedule), "team", "bye_week") == expected_byes
    assert records(bye_weeks(schedule, []), "team", "bye_week") == sorted(
        [*expected_byes, ("BUF", 17), ("CIN", 17)]
    )


def test_every_stat_line_is_written_or_quarantined_and_files_are_sorted(
    spark, awkward_dir, output_dir
):
    player_week = ingest.player_week_build(
        spark, awkward_dir, output_dir, weights={"receptions": 2.0}
    )
    orphans = spark.read.parquet(f"{output_dir}/quarantine/player_week")
    assert records(orphans.select("reason").distinct()) == [("orphan",)]
    assert (
        player_week.count() + orphans.count()
        == ingest.weekly_stats_load(spark, awkward_dir).count()
    )
    assert player_week.filter("NOT fantasy_points <=> 2 * receptions").isEmpty()

    files = sorted(Path(output_dir, "player_week", "season=2023").glob("*.parquet"))
    sort_keys = [
        (row["week"], row["player_id"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_rejected_players_are_quarantined_with_a_reason(spark, awkward_dir, output_dir):
    ingest.players_load(spark, awkward_dir, output_dir)
    quarantined = spark.read.parquet(f"{output_dir}/quarantine/players")
    assert records(quarantined.select("reason").distinct()) == [
        ("no_bye",),
        ("several_byes",),
    ]
    assert records(
        ingest.bye_week_violations(spark, awkward_dir).agg(F.sum("players"))
    ) == [(quarantined.count(),)]


@pytest.mark.parametrize("job", [ingest.players_load, ingest.player_week_build])
def test_strict_mode_fails_before_writing_output(spark, awkward_dir, output_dir, job):
    with pytest.raises(DataQualityError):
        job(spark, awkward_dir, output_dir, strict=True)
    assert not Path(output_dir).exists()


def test_does_not_overwrite_directory_not_written_by_a_job(spark, small_dir, tmp_path):
    user_file = tmp_path / "weekly_stats" / "notes.txt"
    user_file.parent.mkdir()
    user_file.write_text("mine")
    with pytest.raises(FileExistsError):
        ingest.weekly_stats_load(spark, small_dir, str(tmp_path))
    assert user_file.read_text() == "mine"


def test_rerun_overwrites_requested_season_partitions_even_with_no_new_rows(
    spark, awkward_dir, output_dir, tmp_path
):
    initial_df = ingest.player_week_build(spark, awkward_dir, output_dir)
    expected = initial_df.filter("season != 2023").toArrow()
    tables = generate_edge_case_tables()
    tables["raw_stats"] = [row for row in tables["raw_stats"] if row["season"] != 2023]

    rerun_df = ingest.player_week_build(
        spark, write_tables(tmp_path, tables), output_dir, seasons=[2023, 2024]
    )
    assert records(rerun_df.select("season").distinct()) == [(2024,)]
    stored_df = spark.read.schema(PLAYER_WEEK_SCHEMA).parquet(
        f"{output_dir}/player_week"
    )
    assert_same_table(stored_df.select(initial_df.columns), expected)
