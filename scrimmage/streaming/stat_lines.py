"""Streaming tables that are updated incrementally as the provider publishes stat lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat_ws,
    floor,
    inline,
    isnotnull,
    pmod,
    struct,
    when,
)

from scrimmage.functions.numeric import round_points
from scrimmage.operators.corrections import (
    compute_corrected_totals,
    build_game_versions,
)
from scrimmage.operators.features import current_form
from scrimmage.operators.joins import filter_to_batch_keys, join_player_season
from scrimmage.operators.lineups import BEST_POINTS, Rosters, packed_seasons
from scrimmage.operators.player_week import (
    join_players,
    score_stat_lines,
    validate_games,
)
from scrimmage.operators.quality import accepted, filter_rejected
from scrimmage.operators.splits import modeled
from scrimmage.rules import DEFAULT_LEAGUE, FULL_PPR, League, Weights
from scrimmage.schemas import GAME_KEY, PLAYER_SEASON_KEY, ROSTER_KEY
from scrimmage.sources.batches import BatchLog, KeyedTable
from scrimmage.sources.output import Output
from scrimmage.streaming.groups import upsert_groups
from scrimmage.streaming.runner import run_available_now, read_input_stream
from scrimmage.workspace import materialize

# Exceeds the number of weeks in a season, including playoffs.
WEEKS_PER_PAGE = 24


def update_player_week(
    output: Output, stats_dir: str, players_df: DataFrame, weights: Weights = FULL_PPR
) -> DataFrame:
    """Deduplicate new stat lines and append them to ``live_player_week``.

    Lines with no matching player go to ``quarantine/live_player_week``. The streaming state holds the keys seen so far.
    """
    table, quarantine = (
        BatchLog(
            output.spark,
            output.path(table_name),
            sort_by=["season", "week", "player_id"],
        )
        for table_name in ("live_player_week", "quarantine/live_player_week")
    )

    def process_batch(games_df: DataFrame, batch_id: int) -> None:
        games_df = materialize(games_df)
        validated_df = materialize(
            validate_games(
                games_df, filter_to_batch_keys(players_df, games_df, PLAYER_SEASON_KEY)
            )
        )
        quarantine.write(batch_id, filter_rejected(validated_df))
        table.write(batch_id, accepted(validated_df))

    scored_df = score_stat_lines(
        read_input_stream(output.spark, stats_dir, "raw_stats"), weights
    )
    run_available_now(
        scored_df.dropDuplicates(list(GAME_KEY)),
        output.path("_checkpoints/live_player_week"),
        process_batch,
    )
    return table.read().drop("batch")


def update_season_totals(
    output: Output, stats_dir: str, corrections_dir: str, players_df: DataFrame
) -> DataFrame:
    """Update ``live_season_totals`` from stat lines and their corrections, which may arrive in any order.

    The streaming state holds the latest version of each game in a player-season, including retractions, so a
    late original or an older correction never overwrites it. Only totals affected by a micro-batch are recomputed.
    """

    def compute_totals(versions_df: DataFrame) -> DataFrame:
        return _filter_to_named_players(
            compute_corrected_totals(versions_df),
            filter_to_batch_keys(players_df, versions_df, PLAYER_SEASON_KEY),
        )

    stats_df = read_input_stream(output.spark, stats_dir, "raw_stats")
    corrections_df = read_input_stream(
        output.spark, corrections_dir, "stat_corrections"
    )
    page = floor(col("week") / WEEKS_PER_PAGE).alias("page")
    page_offset = pmod("week", WEEKS_PER_PAGE)
    latest_versions = [
        F.max(when(page_offset == offset, struct("week", "version")))
        for offset in range(WEEKS_PER_PAGE)
    ]
    grouped_versions = build_game_versions(stats_df, corrections_df).groupBy(
        *PLAYER_SEASON_KEY, page
    )
    pages_df = grouped_versions.agg(
        array_compact(array(*latest_versions)).alias("rows")
    )
    return upsert_groups(
        output, "live_season_totals", pages_df, PLAYER_SEASON_KEY, compute_totals
    )


def update_player_form(
    output: Output, stats_dir: str, players_df: DataFrame
) -> DataFrame:
    """Upsert each player's latest form features into ``live_player_form`` for use in the next projection.

    The streaming state holds the set of each player's scores, one per week played. The set removes
    duplicates, and late-arriving games are ordered by season and week.
    """
    table = KeyedTable(output.spark, output.path("live_player_form"), ["player_id"])

    def process_batch(changed_careers_df: DataFrame, batch_id: int) -> None:
        games_df = materialize(changed_careers_df).select("player_id", inline("games"))
        matched_df = _filter_to_named_players(
            games_df, filter_to_batch_keys(players_df, games_df, PLAYER_SEASON_KEY)
        )
        table.upsert(current_form(matched_df), batch_id=batch_id)

    scored_df = score_stat_lines(
        read_input_stream(output.spark, stats_dir, "raw_stats")
    )
    careers_df = scored_df.groupBy("player_id").agg(
        collect_set(struct("season", "week", "fantasy_points")).alias("games")
    )
    run_available_now(
        careers_df,
        output.path("_checkpoints/live_player_form"),
        process_batch,
        "update",
    )
    return table.read()


def update_roster_scores(
    output: Output,
    stats_dir: str,
    players_df: DataFrame,
    rosters: Rosters,
    league: League = DEFAULT_LEAGUE,
) -> DataFrame:
    """Upsert the weekly score of each roster's optimal offensive lineup into ``live_roster_scores``.

    A micro-batch recomputes only the lineups that gain a candidate player. Received scores are partitioned by week,
    so it reads back only its own weeks. With ``Rosters.by_season``, it also reads only its own seasons.
    """
    score_log = BatchLog(
        output.spark, output.path("_received/live_roster_scores"), partition_by="period"
    )
    table = KeyedTable(
        output.spark, output.path("live_roster_scores"), [*ROSTER_KEY, "week"]
    )

    def process_batch(games_df: DataFrame, batch_id: int) -> None:
        games_df = materialize(games_df)
        scores_df = modeled(
            join_players(
                games_df, filter_to_batch_keys(players_df, games_df, PLAYER_SEASON_KEY)
            )
        )
        period = concat_ws("-", "season", "week").alias("period")
        new_scores_df = score_log.write(
            batch_id, scores_df.select(*GAME_KEY, "position", "fantasy_points", period)
        )
        week_scores_df = score_log.read(
            {
                period
                for (period,) in new_scores_df.select("period").distinct().collect()
            }
        )
        seasons_df = packed_seasons(
            week_scores_df.selectExpr(
                *GAME_KEY, "position", "fantasy_points AS points", "batch"
            )
        )
        totals_df = rosters.holding(new_scores_df).lineup_sums(
            seasons_df, league.roster_slots, {"points": BEST_POINTS}, ["batch"]
        )
        lineups_df = totals_df.withColumn(
            "offense_points", round_points("points")
        ).drop("points")
        table.upsert(
            lineups_df.filter(col("batch") == batch_id).drop("batch"), batch_id=batch_id
        )

    scored_df = score_stat_lines(
        read_input_stream(output.spark, stats_dir, "raw_stats"), league.scoring
    )
    regular_season_df = scored_df.filter(
        col("week").between(1, league.reg_season_weeks) & isnotnull("fantasy_points")
    )
    run_available_now(
        regular_season_df.dropDuplicates(list(GAME_KEY)),
        output.path("_checkpoints/live_roster_scores"),
        process_batch,
    )
    return table.read()


def _filter_to_named_players(df: DataFrame, players_df: DataFrame) -> DataFrame:
    return join_player_season(df, players_df.filter("name IS NOT NULL"), "left_semi")
