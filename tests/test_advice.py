"""Test the draft assistant and weekly lineup advice against pure-Python reference implementations."""

from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrimmage.models.boosting import BoostingConfig
from scrimmage.operators.draft_assistant import replay_draft
from scrimmage.rules import FLEX_POSITIONS, MODELED_POSITIONS

FAST_BOOSTING = BoostingConfig(max_rounds=3, patience=2)


def assign_slots(positions, slots) -> list[str]:
    """Greedily assign each player to a lineup slot, in input order."""
    open_slots, assigned_slots = Counter(slots), []
    for position in positions:
        eligible_slots = (
            [position, "FLEX"] if position in FLEX_POSITIONS else [position]
        )
        assigned_slots.append(
            next((slot for slot in eligible_slots if open_slots[slot] > 0), "BENCH")
        )
        open_slots[assigned_slots[-1]] -= 1
    return assigned_slots


def reference_replay(
    picks: list[tuple], ranking: list, position_by_player, slots
) -> list:
    """Return the assistant's selection for each (roster, recorded player) pick, given a ``ranking`` of those players."""
    selections = []
    for index, (roster, _) in enumerate(picks):
        rostered = [
            selection
            for (pick_roster, _), selection in zip(picks, selections)
            if pick_roster == roster
        ]
        drafted_by_others = {
            player for pick_roster, player in picks[:index] if pick_roster != roster
        }
        candidates = [
            player
            for player in ranking
            if player not in drafted_by_others and player not in rostered
        ]
        starters = (
            p
            for p in candidates
            if assign_slots([position_by_player[q] for q in (*rostered, p)], slots)[-1]
            != "BENCH"
        )
        selections.append(next(starters, candidates[0]))
    return selections


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sampled_from(MODELED_POSITIONS)), max_size=30
    ),
    st.randoms(),
)
def test_single_pass_replay_matches_per_roster_reference(players, rng):
    rosters = [roster for roster, _ in players]
    positions = [position for _, position in players]
    pick_order = rng.sample(range(len(players)), len(players))
    slots = {slot: rng.randrange(3) for slot in (*MODELED_POSITIONS, "FLEX")}
    expected = reference_replay(
        [(rosters[player], player) for player in pick_order],
        sorted(pick_order),
        positions,
        slots,
    )
    assert list(replay_draft(pick_order, rosters, positions, slots)) == expected
