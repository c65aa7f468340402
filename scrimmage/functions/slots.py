"""Column expressions that allocate starting lineup slots from per-position player counts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from scrimmage.rules import FLEX_POSITIONS, LINEUP_POSITIONS, STARTING_SLOTS

# Slot counts are integers for a single league, or columns when league settings vary by row.
Slots = Mapping[str, int | Column]

# Maps each position to the column with the roster's player count at that position.
POSITION_COUNT_COLUMNS = {position: position.lower() for position in LINEUP_POSITIONS}


def position_flags() -> dict[str, Column]:
    """One-hot encode ``position`` as a 0/1 flag for each column in ``POSITION_COUNT_COLUMNS``."""
    return {
        column: expr(f"int(position <=> '{position}')")
        for position, column in POSITION_COUNT_COLUMNS.items()
    }


def flex_eligible_surplus(slots: Slots) -> Column:
    """Count the FLEX-eligible rostered players in excess of their own position's slots."""
    return sum(
        greatest(col(POSITION_COUNT_COLUMNS[position]) - slots.get(position, 0), lit(0))
        for position in FLEX_POSITIONS
    )


def filled_slots(slots: Slots) -> Column:
    """Count the starting slots filled by rostered players."""
    non_flex_filled = sum(
        least(col(column), lit(slots.get(position, 0)))
        for position, column in POSITION_COUNT_COLUMNS.items()
    )
    return non_flex_filled + least(
        flex_eligible_surplus(slots), lit(slots.get("FLEX", 0))
    )


def open_slots(slots: Slots) -> Column:
    """Count the starting slots not filled by rostered players."""
    return sum(slots.get(slot, 0) for slot in STARTING_SLOTS) - filled_slots(slots)


def latest_player_slot(slots: Slots) -> dict[str, Column]:
    """Return ``slot`` and ``slot_no`` for the last player counted in ``POSITION_COUNT_COLUMNS``; null if benched."""
    position = col("position")
    position_slot_no = coalesce(
        *[
            when((position == name) & (col(column) <= slots.get(name, 0)), col(column))
            for name, column in POSITION_COUNT_COLUMNS.items()
        ]
    )
    flex_surplus = flex_eligible_surplus(slots)
    fits_flex = position.isin(*FLEX_POSITIONS) & (flex_surplus <= slots.get("FLEX", 0))
    return {
        "slot": when(position_slot_no.isNotNull(), position).when(fits_flex, "FLEX"),
        "slot_no": coalesce(position_slot_no, when(fits_flex, flex_surplus)),
    }
