"""Fantasy football rules: positions, scoring weights, scoring tiers and league settings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

Weights = Mapping[str, float]
ScoringTiers = Sequence[tuple[int, int]]

# Kickers are loaded but not modeled: stat lines have no kicking stats, so their near-zero scores reflect missing data.
MODELED_POSITIONS = ("QB", "RB", "WR", "TE")
LOADED_POSITIONS = (*MODELED_POSITIONS, "K")
LINEUP_POSITIONS = (*LOADED_POSITIONS, "DST")
FLEX_POSITIONS = ("RB", "WR", "TE")
STARTING_SLOTS = (*LINEUP_POSITIONS, "FLEX")

# A team defense's player ID is this prefix followed by the team code.
DEFENSE_PREFIX = "DST-"

# (season, team, week) gaps in the schedule that are canceled games rather than byes.
CANCELED_GAME_BYES = ((2022, "BUF", 17), (2022, "CIN", 17))

# Points per unit of each offense stat, with a full point per reception (PPR).
FULL_PPR: Weights = {
    "pass_yds": 0.04,
    "pass_td": 4.0,
    "pass_int": -2.0,
    "rush_yds": 0.1,
    "rush_td": 6.0,
    "receptions": 1.0,
    "rec_yds": 0.1,
    "rec_td": 6.0,
    "special_teams_td": 6.0,
    "fumbles_lost": -2.0,
    "two_pt_conversions": 2.0,
}
OFFENSE_STATS = tuple(FULL_PPR)

# The common formats differ only in points per reception.
SCORING_FORMATS: Mapping[str, Weights] = {
    "full_ppr": FULL_PPR,
    "half_ppr": {**FULL_PPR, "receptions": 0.5},
    "standard": {**FULL_PPR, "receptions": 0.0},
}

# Points per extra point, and per field goal by distance in yards.
KICKER_WEIGHTS: Weights = {
    "pat_made": 1.0,
    "pat_missed": 0.0,
    "fg_made_0_39": 3.0,
    "fg_made_40_49": 4.0,
    "fg_made_50_59": 5.0,
    "fg_made_60_plus": 6.0,
    "fg_missed": -1.0,
}

# Points per defense and special-teams event.
DEFENSE_WEIGHTS: Weights = {
    "sack": 1.0,
    "interception": 2.0,
    "fumble_recovery": 2.0,
    "safety": 2.0,
    "blocked_kick": 2.0,
    "interception_return_td": 6.0,
    "fumble_return_td": 6.0,
    "kickoff_return_td": 6.0,
    "punt_return_td": 6.0,
    "blocked_kick_return_td": 6.0,
    "two_pt_return": 2.0,
}

# Defense scoring tiers as (inclusive lower bound, points). Each tier ends at the next tier's lower bound.
POINTS_ALLOWED_TIERS: ScoringTiers = (
    (0, 5),
    (1, 4),
    (7, 3),
    (14, 1),
    (18, 0),
    (28, -1),
    (35, -3),
    (46, -5),
)
YARDS_ALLOWED_TIERS: ScoringTiers = (
    (0, 5),
    (100, 3),
    (200, 2),
    (300, 0),
    (350, -1),
    (400, -3),
    (450, -5),
    (500, -6),
    (550, -7),
)

# Roster slots of the default league. Injured reserve (IR) is not a starting slot.
DEFAULT_SLOTS: Mapping[str, int] = {
    "QB": 1,
    "RB": 2,
    "WR": 2,
    "TE": 1,
    "FLEX": 1,
    "K": 1,
    "DST": 1,
    "IR": 1,
}

LEAGUE_SIZE_FIELDS = (
    "team_count",
    "bench_size",
    "reg_season_weeks",
    "playoff_team_count",
)


@dataclass(frozen=True)
class League:
    """Fantasy league settings. Defaults to a twelve-team Full PPR league."""

    team_count: int = 12
    bench_size: int = 7
    reg_season_weeks: int = 14
    playoff_team_count: int = 8
    roster_slots: Mapping[str, int] = field(default_factory=lambda: DEFAULT_SLOTS)
    scoring: Weights = field(default_factory=lambda: FULL_PPR)


DEFAULT_LEAGUE = League()


def get_nonzero_weights(weights: Weights) -> dict[str, float]:
    """Return the nonzero weights as floats, so that equivalent scoring settings compare equal."""
    return {stat: float(weight) for stat, weight in weights.items() if weight}
