"""Jobs that backtest drafted rosters against the seasons they were drafted for."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrimmage.operators import backtest
from scrimmage.operators.drafts import with_position
from scrimmage.operators.leagues import extract_league_rules
from scrimmage.operators.lineups import Rosters, best_lineups
from scrimmage.plans.tables import Tables
from scrimmage.rules import DEFAULT_LEAGUE, League
from scrimmage.schemas import LEAGUE_SEASON_KEY
from scrimmage.sources.output import Output
from scrimmage.workspace import materialize, staged


def best_lineup(
    spark: SparkSession,
    input_dir: str,
    *,
    league: League = DEFAULT_LEAGUE,
    history: Sequence[str] = (),
) -> DataFrame:
    """Select the optimal legal lineup for each drafted roster and regular-season week, using actual scores."""
    tables = Tables(spark, input_dir, weights=league.scoring, history=history)
    return best_lineups(Rosters(tables.valid_picks), tables.scores, league)


def backtest_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    league: League = DEFAULT_LEAGUE,
    history: Sequence[str] = (),
) -> DataFrame:
    """Write optimal lineups to ``lineups`` and each roster's weekly and cumulative scores to ``backtest_totals``.

    ``league`` defines the roster slots, scoring weights and season length.
    """
    tables = Tables(spark, input_dir, weights=league.scoring, history=history)
    output = Output(spark, output_dir)
    rosters = Rosters(tables.valid_picks)
    starters = output.write("lineups", best_lineups(rosters, tables.scores, league))
    return output.write(
        "backtest_totals", rosters.calendar_totals(starters, league.reg_season_weeks)
    )


def league_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    history: Sequence[str] = (),
) -> DataFrame:
    """Write ``league_backtest``: each roster's weekly totals using its league's slots, weights and season length.

    League-seasons that have drafts but no valid settings are written to ``leagues_without_rules``.
    """
    tables = Tables(spark, input_dir, history=history)
    output = Output(spark, output_dir)
    rules = materialize(extract_league_rules(tables.league_settings))
    picks = staged(
        tables.valid_picks.select("draft_id", *backtest.LEAGUE_ROSTER, "player_id")
    )
    league_seasons = picks.select(*LEAGUE_SEASON_KEY).distinct()
    output.write(
        "leagues_without_rules",
        league_seasons.join(rules, list(LEAGUE_SEASON_KEY), "left_anti"),
    )
    return output.write(
        "league_backtest", backtest.league_backtest(picks, tables.lineup_scores, rules)
    )


def backtest_vs_actual(
    spark: SparkSession, input_dir: str, *, history: Sequence[str] = ()
) -> DataFrame:
    """Compare each backtested weekly score with the team's actual score, as a sanity check."""
    tables = Tables(spark, input_dir, history=history)
    rules = materialize(extract_league_rules(tables.league_settings))
    totals = backtest.league_backtest(tables.valid_picks, tables.lineup_scores, rules)
    return backtest.against_actual(totals, tables.raw("matchups"))


def projected_lineup_backtest(
    spark: SparkSession,
    input_dir: str,
    *,
    league: League = DEFAULT_LEAGUE,
    history: Sequence[str] = (),
) -> DataFrame:
    """Select lineups by pre-game trailing average, and report projected, actual and optimal weekly scores."""
    tables = Tables(spark, input_dir, weights=league.scoring, history=history)
    return backtest.form_lineup_backtest(
        Rosters(tables.valid_picks), tables.scores, league
    )


def draft_head_to_head(
    spark: SparkSession,
    input_dir: str,
    *,
    league: League = DEFAULT_LEAGUE,
    history: Sequence[str] = (),
) -> DataFrame:
    """Compare the rosters in each draft by season score and all-play record (against every opponent, every week)."""
    tables = Tables(spark, input_dir, weights=league.scoring, history=history)
    totals = backtest.weekly_backtest(
        Rosters(tables.valid_picks), tables.scores, league
    )
    return backtest.head_to_head(tables.valid_picks, totals)


def draft_strategy_returns(
    spark: SparkSession,
    input_dir: str,
    *,
    league: League = DEFAULT_LEAGUE,
    history: Sequence[str] = (),
) -> DataFrame:
    """Compare backtested season scores by the positions drafted with a roster's first three picks."""
    tables = Tables(spark, input_dir, weights=league.scoring, history=history)
    totals = backtest.season_points(Rosters(tables.valid_picks), tables.scores, league)
    return backtest.strategy_returns(
        with_position(tables.valid_picks, tables.players), totals
    )


def roster_bye_gaps(
    spark: SparkSession, input_dir: str, *, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Find the weeks in which byes leave a drafted roster unable to fill its starting slots."""
    tables = Tables(spark, input_dir)
    return backtest.bye_gaps(tables.valid_picks, tables.players, tables.byes, league)
