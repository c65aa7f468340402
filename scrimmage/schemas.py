"""Schemas and keys of the raw tables and the core tables derived from them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from scrimmage.rules import DEFENSE_WEIGHTS, KICKER_WEIGHTS, OFFENSE_STATS

PLAYER_SEASON_KEY = ("player_id", "season")
GAME_KEY = ("player_id", "season", "week")
LEAGUE_SEASON_KEY = ("league_id", "season")
ROSTER_KEY = ("roster_id", "season")
PICK_KEY = ("draft_id", "pick")

# Maps each offense stat to its source columns in the provider's data.
PROVIDER_STAT_MAPPING = {
    "pass_yds": ("passing_yards",),
    "pass_td": ("passing_tds",),
    "pass_int": ("passing_interceptions",),
    "rush_yds": ("rushing_yards",),
    "rush_td": ("rushing_tds",),
    "receptions": ("receptions",),
    "rec_yds": ("receiving_yards",),
    "rec_td": ("receiving_tds",),
    "special_teams_td": ("special_teams_tds",),
    "fumbles_lost": (
        "sack_fumbles_lost",
        "rushing_fumbles_lost",
        "receiving_fumbles_lost",
    ),
    "two_pt_conversions": (
        "passing_2pt_conversions",
        "rushing_2pt_conversions",
        "receiving_2pt_conversions",
    ),
}
RAW_STAT_COLUMNS = tuple(
    column for columns in PROVIDER_STAT_MAPPING.values() for column in columns
)


def _build_schema(*field_groups: tuple[DataType, *tuple[str, ...]]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, *names in field_groups
            for name in names
        ]
    )


_GAME_FIELDS = ((StringType(), "player_id"), (LongType(), "season", "week"))

RAW_TABLE_SCHEMAS = {
    "raw_rosters": _build_schema(
        (LongType(), "src_order"),
        (StringType(), "gsis_id", "full_name", "position", "team"),
        (LongType(), "season"),
        (DateType(), "birth_date"),
    ),
    "raw_schedules": _build_schema(
        (StringType(), "game_id"),
        (LongType(), "season", "week"),
        (StringType(), "game_type", "home_team", "away_team"),
        (TimestampType(), "kickoff_at"),
    ),
    "raw_stats": _build_schema(
        *_GAME_FIELDS,
        (StringType(), "position", "opponent_team"),
        (IntegerType(), *RAW_STAT_COLUMNS),
        (TimestampType(), "published_at"),
    ),
    "stat_corrections": _build_schema(
        (LongType(), "correction_id"),
        *_GAME_FIELDS,
        (BooleanType(), "voided"),
        (StringType(), "position"),
        (IntegerType(), *RAW_STAT_COLUMNS),
        (TimestampType(), "issued_at"),
    ),
    "kicker_stats": _build_schema(*_GAME_FIELDS, (DoubleType(), *KICKER_WEIGHTS)),
    "team_stats": _build_schema(
        (StringType(), "team"),
        (LongType(), "season", "week"),
        (DoubleType(), *DEFENSE_WEIGHTS),
        (LongType(), "points_allowed", "total_yards_allowed"),
    ),
    "csv_exports": _build_schema(
        (LongType(), "file_id"), (StringType(), "kind", "csv_text")
    ),
    "league_exports": _build_schema(
        (LongType(), "export_id", "league_id", "season"),
        (TimestampType(), "exported_at"),
        (StringType(), "settings_json"),
    ),
    "draft_picks": _build_schema(
        (
            LongType(),
            "draft_id",
            "pick",
            "league_id",
            "season",
            "roster_id",
            "manager_id",
        ),
        (StringType(), "player_id"),
        (BooleanType(), "auto_pick"),
        (TimestampType(), "picked_at"),
    ),
    "matchups": _build_schema(
        (LongType(), "matchup_id", "league_id", "season", "week"),
        (BooleanType(), "is_playoff"),
        (LongType(), "home_roster_id", "away_roster_id"),
        (DoubleType(), "home_score", "away_score"),
    ),
}

PLAYERS_SCHEMA = _build_schema(
    (StringType(), "player_id", "name", "position", "team"),
    (LongType(), "bye_week", "season"),
)
WEEKLY_STATS_SCHEMA = _build_schema(*_GAME_FIELDS, (DoubleType(), *OFFENSE_STATS))
PLAYER_WEEK_SCHEMA = _build_schema(
    *_GAME_FIELDS,
    (DoubleType(), *OFFENSE_STATS),
    (StringType(), "name", "position", "team"),
    (LongType(), "bye_week"),
    (DoubleType(), "fantasy_points"),
)


def get_required_columns(schema: StructType) -> list[str]:
    """Return the required columns of ``PLAYERS_SCHEMA`` or ``WEEKLY_STATS_SCHEMA``: ``player_id`` and all long columns."""
    return [
        field.name
        for field in schema
        if field.name == "player_id" or field.dataType == LongType()
    ]
