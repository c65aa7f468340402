"""Simulate a value-based draft assistant picking for each recorded roster.

Each pick depends on earlier ones, which window functions cannot express. Instead, a single Python pass over a draft
room's picks simulates all of its rosters. Players are unique within a room, so the season's player count bounds its size.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from scrimmage.operators.drafts import ROOM_KEYS
from scrimmage.operators.joins import lookup_join
from scrimmage.operators.ordering import compute_group_sizes
from scrimmage.operators.partitions import repartition_by_keys
from scrimmage.rules import FLEX_POSITIONS, MODELED_POSITIONS, League
from scrimmage.schemas import PICK_KEY, PLAYER_SEASON_KEY, ROSTER_KEY
from scrimmage.workspace import distribute_package

# Target picks per UDF call. Whole rooms are batched because call overhead is about the cost of replaying one room.
BATCH_PICKS = 5_000

_TURN_COLUMNS = (*PICK_KEY, *ROSTER_KEY, "player_id")


def simulate_assistant_picks(
    picks: DataFrame, board: DataFrame, league: League
) -> DataFrame:
    """Return the ``assistant_player_id`` the assistant would have chosen for each valid pick. Requires ``position``.

    Candidates are the modeled players drafted in the room that neither the assistant nor an opponent has
    taken yet; opponents pick as recorded. The assistant takes the top-ranked player on the ``board`` who fills
    an open starting slot, or else the top-ranked overall. Unranked players sort last, and picks at
    unmodeled positions are unchanged.
    """
    distribute_package(picks.sparkSession)
    slots = dict(league.roster_slots)
    is_modeled = col("position").isin(*MODELED_POSITIONS).eqNullSafe(True)
    unchanged = picks.filter(~is_modeled).select(
        *_TURN_COLUMNS, col("player_id").alias("assistant_player_id")
    )

    def replay_rooms(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(_ascending_sort_keys(*ROOM_KEYS, "board_rank", "pick"))
        pick_order = pc.sort_indices(
            batch, _ascending_sort_keys(*ROOM_KEYS, "pick")
        ).to_numpy()
        room_sizes = (
            batch.group_by(ROOM_KEYS, use_threads=False)
            .aggregate([([], "count_all")])
            .sort_by(_ascending_sort_keys(*ROOM_KEYS))
        )
        roster_ids = batch["roster_id"].to_pylist()
        positions = batch["position"].to_pylist()
        chosen_indices = []
        for start, end in pairwise(
            accumulate(room_sizes["count_all"].to_pylist(), initial=0)
        ):
            recorded_picks = (pick_order[start:end] - start).tolist()
            chosen_indices += [
                start + player
                for player in replay_draft(
                    recorded_picks, roster_ids[start:end], positions[start:end], slots
                )
            ]
        return (
            batch.select(_TURN_COLUMNS)
            .take(pick_order)
            .append_column(
                "assistant_player_id", batch["player_id"].take(chosen_indices)
            )
        )

    sizes = compute_group_sizes(picks, ROOM_KEYS)
    ranked_picks = lookup_join(
        picks.filter(is_modeled),
        board.select(*PLAYER_SEASON_KEY, "board_rank"),
        PLAYER_SEASON_KEY,
        "left",
    )
    batches = ranked_picks.withColumn(
        "batch", pmod(xxhash64(*ROOM_KEYS), sizes.rows // BATCH_PICKS + 1)
    )
    replayed = (
        repartition_by_keys(batches, ["batch"], sizes)
        .groupBy("batch")
        .applyInArrow(replay_rooms, unchanged.schema)
    )
    return replayed.unionByName(unchanged)


def _ascending_sort_keys(*columns: str) -> list[tuple[str, str]]:
    return [(column, "ascending") for column in columns]


def replay_draft(
    recorded_picks: Sequence[int],
    roster_ids: Sequence[int],
    positions: Sequence[str],
    slots: Mapping[str, int],
) -> Iterator[int]:
    """Yield the assistant's choice at each turn. Players are indexed by rank; ``recorded_picks`` is in draft order."""
    pool = _AvailablePlayerPool(positions)
    rosters = defaultdict(_AssistantRoster)
    for player in recorded_picks:
        roster = rosters[roster_ids[player]]
        position = positions[player]
        # The recorded player becomes unavailable to other rosters but remains a candidate for this one.
        pool.remove(player)
        if player > roster.last_from_pool.get(position, -1):
            heapq.heappush(roster.passed_over[position], player)

        choice = min(
            roster.options(pool, roster.open_positions(slots))
            or roster.options(pool, pool.positions)
        )
        roster.take(choice, positions[choice])
        yield choice


class _AvailablePlayerPool:
    """Undrafted players, stored as one linked list per position with lazy deletion and path compression."""

    def __init__(self, positions: Sequence[str]):
        self.positions: dict[str, int] = {}
        self._next: list[int | None] = [None] * len(positions)
        self._gone = [False] * len(positions)
        for player in reversed(range(len(positions))):
            self._next[player], self.positions[positions[player]] = (
                self.positions.get(positions[player]),
                player,
            )

    def remove(self, player: int) -> None:
        self._gone[player] = True

    def best(self, position: str, after: int | None) -> int | None:
        player = self.positions[position] if after is None else self._next[after]
        skipped = []
        while player is not None and self._gone[player]:
            skipped.append(player)
            player = self._next[player]
        for removed_player in skipped:
            self._next[removed_player] = player
        return player


class _AssistantRoster:
    """The assistant's simulated state for one roster. Players at each position are taken in rank order."""

    def __init__(self) -> None:
        self.held: Counter[str] = Counter()
        self.last_from_pool: dict[str, int] = {}
        self.passed_over: dict[str, list[int]] = defaultdict(list)

    def open_positions(self, slots: Mapping[str, int]) -> set[str]:
        flex_count = sum(
            max(self.held[position] - slots.get(position, 0), 0)
            for position in FLEX_POSITIONS
        )
        unfilled = {
            position
            for position in MODELED_POSITIONS
            if self.held[position] < slots.get(position, 0)
        }
        return (
            unfilled.union(FLEX_POSITIONS)
            if flex_count < slots.get("FLEX", 0)
            else unfilled
        )

    def options(
        self, pool: _AvailablePlayerPool, positions: Collection[str]
    ) -> list[int]:
        """Return the top-ranked pool player and the top-ranked passed-over player at each of ``positions``."""
        candidates = [
            pool.best(position, self.last_from_pool.get(position))
            for position in positions
            if position in pool.positions
        ]
        candidates += [
            heap[0] for position in positions if (heap := self.passed_over[position])
        ]
        return [player for player in candidates if player is not None]

    def take(self, player: int, position: str) -> None:
        self.held[position] += 1
        if self.passed_over[position][:1] == [player]:
            heapq.heappop(self.passed_over[position])
        else:
            self.last_from_pool[position] = player
