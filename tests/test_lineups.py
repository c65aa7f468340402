from collections import Counter

import pytest
from pyspark.sql.functions import col
from scrimmage.plans import backtests, leagues
from scrimmage.rules import FLEX_POSITIONS, League
from tests.support import assert_same_table, records


def is_valid_lineup(starters: tuple, slots: dict[str, int]) -> bool:
    surplus = Counter(position for position, _ in starters) - Counter(slots)
    return set(surplus) <= set(FLEX_POSITIONS) and surplus.total() <= slots.get(
        "FLEX", 0
    )


def test_backtest_applies_league_rules_and_is_idempotent(spark, small_dir, output_dir):
    league = League(
        roster_slots={"QB": 1}, scoring={"pass_td": 1.0}, reg_season_weeks=2
    )
    first_run = backtests.backtest_totals(
        spark, small_dir, output_dir, league=league
    ).toArrow()
    assert_same_table(
        backtests.backtest_totals(spark, small_dir, output_dir, league=league),
        first_run,
    )

    totals = first_run.to_pandas()
    starters = spark.read.parquet(f"{output_dir}/lineups").toPandas()
    assert set(totals.week) == {1, 2} and set(starters.slot) == {"QB"}
    assert (starters.points % 1 == 0).all()
    assert totals[totals.week == 2].running_points.sum() == pytest.approx(
        starters.points.sum()
    )


def test_single_league_backtest_matches_all_leagues_backtest(spark, small_dir):
    all_leagues_df = backtests.league_backtest(spark, small_dir)
    custom_scoring_df = leagues.league_rule_differences(spark, small_dir).where(
        "section = 'scoring' AND difference != 'extra'"
    )
    league_id, season = records(
        custom_scoring_df.join(all_leagues_df, ["league_id", "season"]),
        "league_id",
        "season",
    )[0]
    expected_df = all_leagues_df.where(
        (col("league_id") == league_id) & (col("season") == season)
    ).drop("league_id")

    league = leagues.load_league(spark, small_dir, league_id=league_id, season=season)
    single_league_df = backtests.backtest_totals(spark, small_dir, league=league)
    assert_same_table(
        single_league_df.join(expected_df, ["roster_id", "season"], "left_semi"),
        expected_df,
    )
    with pytest.raises(LookupError):
        leagues.load_league(spark, small_dir, league_id=league_id, season=1900)


def test_leagues_without_rules_are_reported(spark, awkward_dir, output_dir):
    backtest_df = backtests.league_backtest(spark, awkward_dir, output_dir)
    excluded_df = spark.read.parquet(f"{output_dir}/leagues_without_rules")
    assert (3, 2024) in records(excluded_df)
    assert backtest_df.join(excluded_df, ["league_id", "season"]).isEmpty()
