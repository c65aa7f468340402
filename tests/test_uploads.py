"""Tests for CSV and league JSON ingestion. The malformed inputs are synthetic."""

import json

import pytest

from scrimmage.operators.quality import DataQualityError
from scrimmage.plans import leagues, uploads
from scrimmage.rules import LEAGUE_SIZE_FIELDS
from scrimmage.sources.league_json import validate_exports
from scrimmage.sources.raw import create_inline_table
from tests.support import records

HEADER = "player_id,name,position,team,bye_week,season"
SETTINGS = json.dumps(
    {
        **dict.fromkeys(LEAGUE_SIZE_FIELDS, 8),
        "roster_slots": {"QB": 1},
        "scoring": {"pass_td": 4},
    }
)


def write_csv_files(tmp_path, **files: str) -> str:
    csv_dir = tmp_path / "csv files"
    csv_dir.mkdir()
    for name, text in files.items():
        (csv_dir / f"{name}.csv").write_bytes(text.encode())
    return str(csv_dir)


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    csv_dir = write_csv_files(
        tmp_path,
        plain=f'﻿{HEADER}\r\n007,"Doe, ""J""",QB,NA,7.0,2017\r\n',
        shuffled="\nseason,bye_week,note,team,position,name,player_id\n2018,-5.9,hurt,B,K, Roe\rRoe ,8",
    )
    players = uploads.csv_folder_load(spark, csv_dir, kind="players", strict=True).drop(
        "file"
    )
    assert records(players) == [
        ("007", 'Doe, "J"', "QB", None, 7, 2017, {}),
        ("8", " Roe\rRoe ", "K", "B", -5, 2018, {"note": "hurt"}),
    ]


def test_rejected_files_and_records_are_reported(spark, tmp_path, output_dir):
    expected_reasons = {
        '1,"open,QB,A,1,2017': "broken_quoting",
        "2,short,QB,A,1": "wrong_field_count",
        "NULL,nobody,QB,A,1,2017": "missing_player_id",
        "4,no bye,QB,A,,2017": "missing_bye_week",
        "5,words,QB,A,1,last year": "season_not_a_number",
        f"6,too large,QB,A,{10**19},2017": "bye_week_not_a_number",
    }
    missing_columns_csv = "player_id,name,position,Season\n1,a,K,2\n"
    csv_dir = write_csv_files(
        tmp_path,
        dirty="\n".join([HEADER, *expected_reasons]),
        narrow=missing_columns_csv,
    )

    assert uploads.csv_folder_load(spark, csv_dir, output_dir, kind="players").isEmpty()
    assert (
        dict(
            records(
                spark.read.parquet(f"{output_dir}/quarantine/csv_players"),
                "line",
                "reason",
            )
        )
        == expected_reasons
    )
    ((file, missing_columns),) = records(
        spark.read.parquet(f"{output_dir}/refused_files/players")
    )
    assert file.endswith("narrow.csv") and missing_columns == [
        "bye_week",
        "season",
        "team",
    ]
    with pytest.raises(DataQualityError, match="narrow.csv"):
        uploads.csv_folder_load(spark, csv_dir, kind="players", strict=True)


def test_header_applies_to_all_input_splits_of_a_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    csv_dir = write_csv_files(
        tmp_path,
        long="\n".join(
            [HEADER, *(f"{number},a,QB,A,1,2017" for number in range(2000))]
        ),
    )
    players = uploads.csv_folder_load(session, csv_dir, kind="players", strict=True)
    assert sorted(
        int(player_id) for (player_id,) in records(players, "player_id")
    ) == list(range(2000))


def test_duplicate_keys_and_orphans_are_quarantined(spark, awkward_dir, output_dir):
    uploads.csv_player_week_build(spark, awkward_dir, output_dir)

    def read_quarantine(table: str) -> list[tuple]:
        return records(
            spark.read.parquet(f"{output_dir}/quarantine/{table}"),
            "player_id",
            "reason",
        )

    assert read_quarantine("repeated_players") == [("12", "repeated_key")] * 2
    assert read_quarantine("repeated_weekly_stats") == [("7", "repeated_key")] * 2
    assert read_quarantine("player_week") == [("12", "orphan"), ("9", "orphan")]
    with pytest.raises(DataQualityError):
        uploads.csv_player_week_build(spark, awkward_dir, strict=True)


def test_invalid_exports_have_a_rejection_reason(spark):
    expected_reasons = {
        f"\n {SETTINGS} ": None,
        None: "no_text",
        SETTINGS[:-1]: "not_a_json_object",
        f"{SETTINGS} and more": "not_a_json_object",
        f"{SETTINGS},{SETTINGS}": "not_a_json_object",
        f"[{SETTINGS}]": "not_a_json_object",
        SETTINGS.replace('"QB": 1', '"QB": 1.5'): "invalid_member",
        SETTINGS.replace("bench_size", "Bench_size"): "missing_bench_size",
        SETTINGS.replace("4", "null"): "null_in_scoring",
    }
    validated_df = validate_exports(
        create_inline_table(
            spark, [(text,) for text in expected_reasons], "settings_json string"
        )
    )
    assert dict(records(validated_df, "settings_json", "reason")) == expected_reasons


def test_duplicate_json_key_keeps_last_value(spark):
    settings_json = SETTINGS.replace('"QB": 1', '"QB": 1, "K": 1, "QB": 2')
    export = validate_exports(
        create_inline_table(spark, [(settings_json,)], "settings_json string")
    ).first()
    assert export.roster_slots == {"QB": 2, "K": 1}


def test_invalid_exports_are_quarantined(spark, awkward_dir, output_dir):
    leagues.league_rules_load(spark, awkward_dir, output_dir)
    assert (
        spark.read.parquet(f"{output_dir}/quarantine/league_exports")
        .filter("reason IS NOT NULL")
        .count()
        == 15
    )
