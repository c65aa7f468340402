"""Value-based drafting: value each player by projected points over the best non-starter at their position."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sequence,
    when,
)

from scrimmage.functions.numeric import round_points
from scrimmage.operators.drafts import ROOM_KEYS, valid_picks
from scrimmage.operators.joins import lookup_join
from scrimmage.operators.ordering import Ordering, compute_group_sizes, with_row_number
from scrimmage.operators.partitions import repartition_by_keys
from scrimmage.operators.splits import modeled
from scrimmage.rules import DEFAULT_LEAGUE, MODELED_POSITIONS, League
from scrimmage.schemas import PICK_KEY, PLAYER_SEASON_KEY
from scrimmage.workspace import materialize


def last_season_projections(players: DataFrame, season_totals: DataFrame) -> DataFrame:
    """Use each modeled player's prior-season total as a naive preseason ``projection``."""
    prior_totals = season_totals.filter("games_played > 0").selectExpr(
        "player_id", "season + 1 AS season", "total_fantasy_points AS projection"
    )
    return (
        modeled(players)
        .join(prior_totals, list(PLAYER_SEASON_KEY))
        .select("season", "player_id", "position", "projection")
    )


def build_value_board(
    projections: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Rank each season's players by projection within their position, and overall by value over replacement."""
    position_keys = ["season", "position"]
    ranked = with_row_number(
        projections, position_keys, [-col("projection"), "player_id"], "position_rank"
    )
    starter_counts = [
        league.team_count * league.roster_slots.get(position, 0)
        for position in MODELED_POSITIONS
    ]
    replacement_rank = (
        map_from_arrays(lit(list(MODELED_POSITIONS)), lit(starter_counts))[
            col("position")
        ]
        + 1
    )
    replacements = ranked.filter(col("position_rank") == replacement_rank).selectExpr(
        *position_keys, "projection AS replacement"
    )
    player_values = (
        lookup_join(ranked, replacements, position_keys, "left")
        .fillna({"replacement": 0.0})
        .select(
            *ranked.columns,
            "replacement",
            round_points(expr("projection - replacement")).alias("draft_value"),
        )
    )
    return with_row_number(
        player_values, ["season"], [-col("draft_value"), "player_id"], "board_rank"
    )


def find_best_available(picks: DataFrame, board: DataFrame) -> DataFrame:
    """For each pick, return the best available player and their value over the player actually drafted.

    Avoids joining each pick to the full board. The prefix of ranks 1 to r is exhausted once all of
    them are drafted, so a running maximum of the pick number in rank order gives the pick that exhausts
    each prefix. A second running maximum in pick order gives the longest prefix exhausted before each pick.
    """
    by_rank = Ordering(ROOM_KEYS, ["board_rank"])
    by_pick = Ordering(ROOM_KEYS, ["pick", "is_moment"])
    draft_sizes = compute_group_sizes(picks, ["draft_id"])

    # A drafted player is unavailable for the whole draft, even if the feed splits that draft across two seasons.
    first_picks = valid_picks(picks.select(*PICK_KEY, "player_id"), draft_sizes)
    room_picks = lookup_join(
        first_picks, picks.select(*ROOM_KEYS).distinct(), ["draft_id"]
    )
    drafted = lookup_join(
        room_picks,
        board.select(*PLAYER_SEASON_KEY, "board_rank", "draft_value"),
        PLAYER_SEASON_KEY,
    )
    drafted = (
        by_rank.split(drafted)
        if draft_sizes.oversized
        else repartition_by_keys(drafted, ROOM_KEYS, draft_sizes)
    )
    cumulative = by_rank.running(
        drafted, sums={"ranks_gone": lit(1)}, maxima={"gone_at": col("pick")}
    )
    prefix_events = cumulative.filter("ranks_gone = board_rank").selectExpr(
        *ROOM_KEYS, "gone_at AS pick", "true AS is_moment", "ranks_gone"
    )

    partitioned_picks = repartition_by_keys(
        picks.select(*ROOM_KEYS, "pick", "player_id"), [*ROOM_KEYS, "pick"], draft_sizes
    )
    pick_events = partitioned_picks.distinct().withColumn("is_moment", lit(False))
    picks_with_value = pick_events.join(
        drafted.select(*ROOM_KEYS, "pick", "draft_value"), [*ROOM_KEYS, "pick"], "left"
    )
    events = picks_with_value.unionByName(prefix_events, allowMissingColumns=True)
    events = (
        by_pick.split(events)
        if draft_sizes.oversized
        else repartition_by_keys(events, ROOM_KEYS, draft_sizes)
    )
    events_with_prefix = by_pick.running(events, maxima={"cleared": col("ranks_gone")})
    picks_with_best_rank = events_with_prefix.filter("NOT is_moment").withColumn(
        "best_rank", expr("coalesce(cleared, 0) + 1")
    )

    # The best available rank is bounded by the draft's pick count, so the lookup is small and many picks share each join key.
    reachable_board = materialize(
        board.filter(col("board_rank") <= draft_sizes.largest + 1)
    )
    rank_lookup = reachable_board.selectExpr(
        "season",
        "board_rank AS best_rank",
        "player_id AS best_player_id",
        "draft_value AS best_value",
    )
    return lookup_join(
        picks_with_best_rank,
        rank_lookup,
        ["season", "best_rank"],
        "left",
        reachable_board.count(),
    ).select(
        *PICK_KEY,
        "player_id",
        "best_player_id",
        when(isnotnull("best_player_id"), col("best_rank")).alias("best_rank"),
        "best_value",
        round_points(col("best_value") - col("draft_value")).alias("value_passed"),
    )


def build_shortlists(picks: DataFrame, board: DataFrame, length: int = 3) -> DataFrame:
    """Return the top ``length`` undrafted players per draft room and position.

    Each of them is at most ``length`` ranks below a drafted player or the top of the ranking,
    so only those ranks are generated as candidates.
    """
    group_keys = [*ROOM_KEYS, "position"]
    ranks = board.select(*PLAYER_SEASON_KEY, "position", "position_rank")
    drafted_players = picks.select(*ROOM_KEYS, "player_id").distinct()
    drafted_ranks = lookup_join(drafted_players, ranks, PLAYER_SEASON_KEY).select(
        *group_keys, "position_rank"
    )
    room_positions = (
        picks.select(*ROOM_KEYS)
        .distinct()
        .withColumn("position", explode(lit(list(MODELED_POSITIONS))))
    )
    candidate_ranks = drafted_ranks.unionByName(
        room_positions.withColumn("position_rank", lit(0))
    ).select(
        *group_keys,
        posexplode(sequence("position_rank", col("position_rank") + length)).alias(
            "gap", "position_rank"
        ),
    )
    available_ranks = (
        candidate_ranks.groupBy(*group_keys, "position_rank")
        .agg(F.min("gap").alias("gap"))
        .filter("gap > 0")
    )
    choice_no = row_number().over(
        Window.partitionBy(*group_keys).orderBy("position_rank")
    )
    top_ranks = available_ranks.withColumn("choice_no", choice_no).filter(
        col("choice_no") <= length
    )
    return lookup_join(
        top_ranks, board, ["season", "position", "position_rank"]
    ).select(*group_keys, col("choice_no").cast("long"), "player_id", "draft_value")
