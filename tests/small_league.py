"""Builders for synthetic raw rows, for tests whose expected results can be calculated by hand."""

import json
from datetime import UTC, date, datetime
from itertools import count

from scrimmage.schemas import RAW_STAT_COLUMNS

_id_counter = count(1)


def make_timestamp(day: int) -> datetime:
    return datetime(2024, 10, day, tzinfo=UTC)


def make_schedule(*seasons: int) -> list[dict]:
    """Build five weeks per season, with week n kicking off on day 5n. Byes: AAA/BBB in week 2, CCC/DDD in week 3."""
    return [
        {
            "game_id": str(next(_id_counter)),
            "season": season,
            "week": week,
            "game_type": "REG",
            "home_team": home,
            "away_team": away,
            "kickoff_at": make_timestamp(5 * week).replace(year=season),
        }
        for season in seasons
        for week in range(1, 6)
        for home, away, bye in (("AAA", "BBB", 2), ("CCC", "DDD", 3))
        if week != bye
    ]


def make_roster_row(
    player_id: str, season: int = 2024, team: str = "AAA", born: int | None = None
) -> dict:
    """Build a roster row, using the first two characters of the player ID as the position."""
    player_fields = {
        "gsis_id": player_id,
        "full_name": player_id,
        "position": player_id[:2],
        "team": team,
    }
    return {
        "src_order": next(_id_counter),
        "season": season,
        "birth_date": born and date(born, 12, 31),
        **player_fields,
    }


def line(
    player_id: str,
    week: int,
    points: int | None,
    season: int = 2024,
    published: int | None = None,
) -> dict:
    """Build a stat line whose points all come from receptions, published the day after the game by default."""
    stats = dict.fromkeys(RAW_STAT_COLUMNS, 0) | {"receptions": points}
    published_at = make_timestamp(published or 5 * week + 1).replace(year=season)
    game_key = {"player_id": player_id, "season": season, "week": week}
    return {
        **game_key,
        "position": player_id[:2],
        "published_at": published_at,
        **stats,
    }


def correction(
    player_id: str, week: int, points: int | None, issued: int, season: int = 2024
) -> dict:
    """Build a correction that replaces a stat line, or voids it if ``points`` is None."""
    metadata = {
        "correction_id": next(_id_counter),
        "issued_at": make_timestamp(issued),
        "voided": points is None,
    }
    return line(player_id, week, points, season) | metadata


def make_draft_picks(
    draft_id: int, picks: dict[int, tuple[int, str | None]], league_id: int = 1
) -> list[dict]:
    """Build 2024 draft rows from a mapping of pick number to (roster ID, player ID), duplicating the first row."""
    draft_fields = {
        "draft_id": draft_id,
        "league_id": league_id,
        "season": 2024,
        "picked_at": make_timestamp(1),
    }
    rows = [
        {**draft_fields, "pick": pick, "roster_id": roster_id, "player_id": player_id}
        for pick, (roster_id, player_id) in picks.items()
    ]
    return [*rows, rows[0]]


def make_league_export(league_id: int, **overrides) -> dict:
    defaults = {
        "team_count": 4,
        "bench_size": 1,
        "reg_season_weeks": 5,
        "playoff_team_count": 2,
    }
    payload = json.dumps(
        {"roster_slots": {"WR": 1}, "scoring": {"receptions": 1}} | defaults | overrides
    )
    return {
        "export_id": next(_id_counter),
        "league_id": league_id,
        "season": 2024,
        "exported_at": make_timestamp(1),
        "settings_json": payload,
    }
