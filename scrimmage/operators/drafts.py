"""Recorded drafts: the deduplicated pick log, roster state, and pick order validation.

Functions that take ``picks`` expect the raw feed, including duplicates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline_outer,
    isnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from scrimmage.functions.slots import (
    POSITION_COUNT_COLUMNS,
    filled_slots,
    latest_player_slot,
    open_slots,
    position_flags,
)
from scrimmage.operators.joins import lookup_join, salted_join
from scrimmage.operators.ordering import (
    SLICE_COLUMN,
    GroupSizes,
    Ordering,
    compute_group_sizes,
    has_large_group,
)
from scrimmage.operators.partitions import repartition_by_keys
from scrimmage.operators.quality import drop_exact_duplicates
from scrimmage.rules import DEFAULT_LEAGUE, DEFENSE_PREFIX, League
from scrimmage.schemas import PICK_KEY, PLAYER_SEASON_KEY

ROOM_KEYS = ("draft_id", "season")
DRAFT_PLAYER_KEYS = ("draft_id", "player_id")
DRAFT_ROSTER_KEYS = ("draft_id", "roster_id")

# Several times the number of picks in a real draft.
PICKS_PER_BUCKET = 1024
HOT_KEY_SALTS = 1024

Join = Callable[..., DataFrame]


def pick_bucket() -> Column:
    """Assign picks to fixed-size buckets by pick number. A normal-sized draft fits entirely in bucket 0."""
    return expr(f"pick div {PICKS_PER_BUCKET}")


def valid_picks(picks: DataFrame, sizes: GroupSizes | None = None) -> DataFrame:
    """Return each player's first pick per draft, dropping duplicates, repeat picks and skipped turns in one aggregation.

    Triggers one count job unless the draft ``sizes`` are provided.
    """
    value_columns = [
        column for column in picks.columns if column not in (*DRAFT_PLAYER_KEYS, "pick")
    ]
    return (
        repartition_by_keys(picks, ["draft_id"], sizes)
        .filter("player_id IS NOT NULL")
        .groupBy(*DRAFT_PLAYER_KEYS)
        .agg(
            F.min("pick").alias("pick"),
            *[expr(f"min_by({column}, pick) AS {column}") for column in value_columns],
        )
    )


def first_picks_by_room(picks: DataFrame) -> DataFrame:
    """Return each player's first ``pick`` per room (a draft within one season)."""
    return (
        picks.filter("player_id IS NOT NULL")
        .groupBy(*ROOM_KEYS, "player_id")
        .agg(F.min("pick").alias("pick"))
    )


def drafted_position() -> Column:
    """Return 'DST' if ``player_id`` identifies a defense, otherwise the row's ``position``."""
    return when(col("player_id").startswith(DEFENSE_PREFIX), "DST").otherwise(
        col("position")
    )


def with_position(
    picks: DataFrame, players: DataFrame, join_fn: Join = lookup_join
) -> DataFrame:
    """Add the picked player's ``position`` in that season: 'DST' for a defense, null for an unknown player."""
    joined = join_fn(
        picks, players.select(*PLAYER_SEASON_KEY, "position"), PLAYER_SEASON_KEY, "left"
    )
    return joined.withColumn("position", drafted_position())


def with_draft_round(
    df: DataFrame, picks: DataFrame, join_fn: Join = lookup_join
) -> DataFrame:
    """Add ``team_count``, the draft's number of distinct rosters in ``picks``, and ``draft_round``."""
    team_counts = picks.groupBy("draft_id").agg(
        count_distinct("roster_id").alias("team_count")
    )
    return join_fn(df, team_counts, ["draft_id"], "inner").withColumn(
        "draft_round", _draft_round()
    )


def _draft_round() -> Column:
    return expr("ceil(pick / team_count)")


def turns_with_status(picks: DataFrame, join_fn: Join = lookup_join) -> DataFrame:
    """Return one row per turn, with a ``status`` of 'skipped', 'taken' (by an earlier pick) or 'valid'."""
    repeated_players = (
        picks.filter("player_id IS NOT NULL")
        .groupBy(*DRAFT_PLAYER_KEYS)
        .agg(F.min("pick").alias("first_pick"), F.max("pick").alias("last_pick"))
        .filter("first_pick < last_pick")
        .drop("last_pick")
    )
    status = (
        when(isnull("player_id"), "skipped")
        .when(expr("pick > first_pick"), "taken")
        .otherwise("valid")
    )
    turns = join_fn(
        drop_exact_duplicates(picks, PICK_KEY),
        repeated_players,
        DRAFT_PLAYER_KEYS,
        "left",
    )
    return turns.withColumn("status", status).drop("first_pick")


def pick_log(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per turn with the player's position, the draft round and the status.

    Counts rows per draft and per drafted player first, and salts the joins if there is a hot key.
    """
    join_keys = picks.select(
        explode(array(xxhash64("draft_id"), xxhash64(*PLAYER_SEASON_KEY))).alias("key")
    )
    join_fn = lookup_join
    if has_large_group(join_keys, ["key"]):
        join_fn = partial(
            salted_join, salt=pmod(xxhash64("draft_id", pick_bucket()), HOT_KEY_SALTS)
        )
    enriched = with_draft_round(
        with_position(turns_with_status(picks, join_fn), players, join_fn),
        picks,
        join_fn,
    )
    return enriched.select(
        *PICK_KEY,
        *("league_id", "season", "roster_id", "manager_id", "player_id"),
        *("position", "team_count", "draft_round", "status"),
    )


def with_position_counts(
    positioned_picks: DataFrame, sizes: GroupSizes | None = None
) -> DataFrame:
    """Add ``roster_pick_no`` and the roster's running ``POSITION_COUNT_COLUMNS`` after each valid pick.

    The picks are materialized and counted first, unless ``sizes`` shows that no draft is oversized.
    """
    ordering = Ordering(DRAFT_ROSTER_KEYS, ["pick"])
    increments = {"roster_pick_no": lit(1), **position_flags()}
    df = (
        ordering.split_if_large(positioned_picks)
        if sizes is None or sizes.oversized
        else positioned_picks
    )
    return ordering.running(df, sums=increments).drop(SLICE_COLUMN)


def position_counts_before_pick() -> dict[str, Column]:
    """Return the position counts from ``with_position_counts``, excluding the current pick."""
    return {column: col(column) - flag for column, flag in position_flags().items()}


def draft_state(
    picks: DataFrame, players: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Assign each valid pick to a starting slot, 'BENCH', or 'OVER' once the bench is full."""
    columns = [*PICK_KEY, "roster_id", "player_id", "position"]
    position_counts = with_position_counts(
        with_position(valid_picks(picks), players).select(*columns)
    )
    bench_count = col("roster_pick_no") - filled_slots(league.roster_slots)
    reserve_slot = when(bench_count <= league.bench_size, "BENCH").otherwise("OVER")
    return position_counts.select(
        *columns,
        "roster_pick_no",
        coalesce(latest_player_slot(league.roster_slots)["slot"], reserve_slot).alias(
            "slot"
        ),
        open_slots(league.roster_slots).alias("open_starters"),
    )


def roster_needs(
    picks: DataFrame, players: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Summarize each draft roster's turns so far, player counts by position and open starting slots."""
    is_valid = col("status") == "valid"
    rosters = (
        with_position(turns_with_status(picks), players)
        .groupBy(*DRAFT_ROSTER_KEYS)
        .agg(
            count("*").alias("turns"),
            F.max("pick").alias("last_pick"),
            F.max("picked_at").alias("last_picked_at"),
            *[
                count_if(is_valid & (flag == 1)).alias(column)
                for column, flag in position_flags().items()
            ],
            count_if(is_valid).alias("players"),
        )
    )
    other_player_count = col("players") - sum(map(col, POSITION_COUNT_COLUMNS.values()))
    derived_columns = {
        "other_players": other_player_count,
        "open_starters": open_slots(league.roster_slots),
    }
    return rosters.withColumns(derived_columns).drop("players")


def audit_draft_order(picks: DataFrame) -> DataFrame:
    """Count the missing, skipped, repeated and out-of-turn picks in each draft.

    In a snake draft, seats pick in ascending order in odd rounds and descending order in even rounds.
    A seat's owner is the roster that used it in the first round.
    """
    feed = picks.filter("draft_id IS NOT NULL").select(
        *PICK_KEY, "roster_id", "player_id"
    )
    sizes = compute_group_sizes(feed, ["draft_id"])
    turns = repartition_by_keys(feed, ["draft_id"], sizes).distinct()
    turns_with_owners = (
        _with_seat_owners_by_join(turns, picks)
        if sizes.oversized
        else _with_seat_owners_by_window(turns)
    )
    audit = turns_with_owners.groupBy("draft_id", "team_count").agg(
        count("*").alias("picks"),
        F.max("pick").alias("last_pick"),
        (greatest(F.max("pick"), lit(0)) - count("seat")).alias("lost_picks"),
        count_if(isnull("player_id")).alias("skipped_picks"),
        (count("player_id") - count_distinct("player_id")).alias("repeated_players"),
        count_if(col("roster_id") != col("owner")).alias("out_of_turn"),
    )
    return audit.withColumn(
        "is_clean",
        expr("lost_picks + skipped_picks + repeated_players + out_of_turn = 0"),
    )


def _seat() -> Column:
    round_offset = (col("pick") - 1) % col("team_count")
    seat = when(col("draft_round") % 2 == 1, round_offset + 1).otherwise(
        col("team_count") - round_offset
    )
    return when(col("pick") >= 1, seat)


def _with_seat_owners_by_window(turns: DataFrame) -> DataFrame:
    """Add ``team_count``, ``seat`` and the seat's ``owner`` using windows. Each draft must fit in one task."""
    draft_window = Window.partitionBy("draft_id")
    with_team_count = turns.withColumn(
        "team_count", size(collect_set("roster_id").over(draft_window)).cast("long")
    )
    with_seat = with_team_count.withColumn("draft_round", _draft_round()).withColumn(
        "seat", _seat()
    )
    first_round_owner = when(
        expr("pick BETWEEN 1 AND team_count"), struct(col("roster_id").alias("owner"))
    )
    owners = collect_list(first_round_owner).over(
        Window.partitionBy("draft_id", "seat")
    )
    return with_seat.withColumn("owners", owners).select(
        *with_seat.columns, inline_outer("owners")
    )


def _with_seat_owners_by_join(turns: DataFrame, picks: DataFrame) -> DataFrame:
    """Add ``team_count``, ``seat`` and the seat's ``owner`` using joins, which scale to drafts of any size."""
    turns = with_draft_round(turns, picks)
    owners = turns.filter("pick BETWEEN 1 AND team_count").selectExpr(
        "draft_id", "pick AS seat", "roster_id AS owner"
    )
    return lookup_join(
        turns.withColumn("seat", _seat()), owners, ["draft_id", "seat"], "left"
    )
