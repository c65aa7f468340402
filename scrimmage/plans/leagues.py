"""Jobs that process fantasy league settings and actual results."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scrimmage.operators import leagues
from scrimmage.operators.quality import accepted, filter_rejected
from scrimmage.plans.tables import Tables
from scrimmage.rules import DEFAULT_LEAGUE, League
from scrimmage.sources.league_json import validate_exports
from scrimmage.sources.output import Output
from scrimmage.sources.raw import read_raw
from scrimmage.workspace import materialize


def league_rules_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``league_rules``: sizes, roster slots and scoring weights from each league-season's latest valid export.

    Invalid exports go to ``quarantine/league_exports`` with their rejection reason.
    """
    output = Output(spark, output_dir)
    exports_df = read_raw(spark, input_dir, "league_exports")
    validated_df = materialize(validate_exports(exports_df))
    output.write(
        "quarantine/league_exports",
        filter_rejected(validated_df).select(*exports_df.columns, "reason"),
    )
    return output.write(
        "league_rules",
        leagues.league_rules(leagues.get_latest_settings(accepted(validated_df))),
    )


def load_league(
    spark: SparkSession, input_dir: str, *, league_id: int, season: int
) -> League:
    """Return the latest valid settings of a league-season, for use as any job's ``league`` argument."""
    settings_df = Tables(spark, input_dir, seasons=[season]).league_settings
    settings_row = settings_df.filter(col("league_id") == league_id).first()
    if settings_row is None:
        raise LookupError(f"league {league_id} has no valid export for {season}")
    return League(**{field.name: settings_row[field.name] for field in fields(League)})


def league_rule_differences(
    spark: SparkSession, input_dir: str, *, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Return the rules in which each league-season differs from the reference ``league``."""
    return leagues.rule_differences(Tables(spark, input_dir).league_settings, league)


def league_player_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every drafted player's regular season using the weights of the league that drafted them."""
    tables = Tables(spark, input_dir)
    return leagues.league_player_totals(
        tables.picks, tables.league_settings, tables.player_week
    )


def league_standings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's regular-season record, standing and playoff qualification from actual matchups."""
    tables = Tables(spark, input_dir)
    return leagues.compute_standings(tables.raw("matchups"), tables.league_settings)
