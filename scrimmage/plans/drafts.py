"""Jobs that analyze recorded drafts: the pick log, average draft position, the value board and manager tendencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrimmage.models.pick_preferences import fit_preference_weights
from scrimmage.operators import draft_market, drafts, value_board
from scrimmage.plans.tables import Tables
from scrimmage.rules import DEFAULT_LEAGUE, League
from scrimmage.sources.output import Output
from scrimmage.workspace import materialize


def draft_history_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pick_log``: deduplicated picks with their draft round, player position and status."""
    tables = Tables(spark, input_dir)
    return Output(spark, output_dir).write_seasons(
        "pick_log", drafts.pick_log(tables.picks, tables.players)
    )


def draft_state(
    spark: SparkSession, input_dir: str, *, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Return the roster slot each valid pick fills and the number of starting slots still open."""
    tables = Tables(spark, input_dir)
    return drafts.draft_state(tables.picks, tables.players, league)


def draft_order_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each draft for snake order, missing picks, skipped turns and players drafted twice."""
    return drafts.audit_draft_order(Tables(spark, input_dir).picks)


def draft_adp(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``draft_adp``: each player's average draft position per season and its rank within the position."""
    tables = Tables(spark, input_dir)
    return Output(spark, output_dir).write(
        "draft_adp", draft_market.draft_adp(tables.picks, tables.players)
    )


def adp_by_format(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report average draft position by season and league scoring format."""
    tables = Tables(spark, input_dir)
    return draft_market.adp_by_format(tables.picks, tables.league_settings)


def adp_vs_finish(
    spark: SparkSession, input_dir: str, *, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Compare each player's draft rank with their end-of-season rank to identify steals and busts."""
    tables = Tables(spark, input_dir, weights=league.scoring)
    return draft_market.adp_vs_finish(
        draft_market.draft_adp(tables.picks, tables.players), tables.scores, league
    )


def manager_draft_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile opponents by how far ahead of average draft position they pick."""
    return draft_market.manager_reach(Tables(spark, input_dir).picks)


def pick_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often each player is available at the start of each round, to help decide when to draft them."""
    return draft_market.pick_availability(Tables(spark, input_dir).picks)


def approx_pick_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the pick range in which each player is typically drafted."""
    return draft_market.approx_pick_ranges(Tables(spark, input_dir).picks)


def approx_manager_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many distinct managers and leagues drafted each player, per season and overall."""
    return draft_market.approx_manager_counts(Tables(spark, input_dir).picks)


def draft_preference_weights(
    spark: SparkSession, input_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Fit each player's preference weight (relative likelihood of being picked next) from recorded pick orders."""
    return fit_preference_weights(Tables(spark, input_dir).picks, iterations)


def draft_value_board(
    spark: SparkSession,
    input_dir: str,
    *,
    league: League = DEFAULT_LEAGUE,
    history: Sequence[str] = ()
) -> DataFrame:
    """Build preseason rankings by prior-season points over replacement (the best non-starter at each position)."""
    tables = Tables(spark, input_dir, weights=league.scoring, history=history)
    return value_board.build_value_board(tables.last_season_projections, league)


def best_available(
    spark: SparkSession, input_dir: str, *, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Return the highest-value available player at each recorded pick, and the value passed up."""
    board = materialize(draft_value_board(spark, input_dir, league=league))
    return value_board.find_best_available(Tables(spark, input_dir).picks, board)
