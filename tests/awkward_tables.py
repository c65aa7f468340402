"""Small raw tables that satisfy the feeds' data contracts while covering as many edge cases as possible.

All data is synthetic, including the malformed CSV and JSON. Stats are sampled from
a few small values, so ties are common.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scrimmage.rules import DEFAULT_SLOTS, DEFENSE_WEIGHTS, FULL_PPR, KICKER_WEIGHTS
from scrimmage.schemas import (
    PLAYERS_SCHEMA,
    RAW_STAT_COLUMNS,
    RAW_TABLE_SCHEMAS,
    WEEKLY_STATS_SCHEMA,
)
from scrimmage.sources.raw import raw_path

SEASONS = (2018, 2019, 2021, 2022, 2023, 2024, 2025)
WEEKS = (1, 2, 3, 4, 13, 14, 15, 17)
TEAMS = ("BUF", "CIN", "AAA", "BBB", "ÉÉÉ", "aaa")
POSITIONS = ("QB", "QB", "RB", "RB", "WR", "WR", "TE", "K")
PLAYER_IDS = (
    *(f"P{number}" for number in range(70)),
    "p1",
    "P1 ",
    "",
    "É",
    "～",
    "\U0001f3c8",
    "DST-AAA",
    "DST-",
)
NAN = float("nan")
EPOCH = datetime(2023, 3, 10, tzinfo=UTC)


def write_tables(data_dir: str, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write rows as raw Parquet tables. Omitted columns are null, and omitted tables are written empty."""
    for name, schema in RAW_TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            raw_path(data_dir, name),
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_rosters": _generate_rosters(rng),
        "raw_schedules": _generate_schedules(),
        "raw_stats": _add_duplicates(rng, _generate_stat_lines(rng)),
        "stat_corrections": _add_duplicates(rng, _generate_corrections(rng)),
        "kicker_stats": _add_duplicates(rng, _generate_kicker_stats(rng)),
        "team_stats": _add_duplicates(rng, _generate_defense_stats(rng)),
        "csv_exports": _generate_uploads(),
        "league_exports": _generate_exports(rng),
        "draft_picks": _add_duplicates(rng, _generate_picks(rng)),
        "matchups": _add_duplicates(rng, _generate_matchups(rng)),
    }


def _inject_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.06):
    return rng.choice(edge_cases) if rng.random() < share else default


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add random duplicates, skew the data by repeating one row until it is a third of the table, and shuffle."""
    rows = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[3]] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random, hours: int = 300) -> datetime:
    return EPOCH + timedelta(hours=rng.randrange(hours))


def _get_position(player_id: str) -> str:
    return POSITIONS[PLAYER_IDS.index(player_id) % len(POSITIONS)]


def _generate_rosters(rng: random.Random) -> list[dict]:
    rows = [
        {
            "gsis_id": _inject_edge_case(rng, player_id, None),
            "season": season,
            "full_name": _inject_edge_case(rng, f"Name {player_id}", None),
            "position": _inject_edge_case(
                rng,
                _get_position(player_id),
                None,
                "wr",
                "RB ",
                "LB",
                "DST",
                "FLEX",
                "WR",
                share=0.1,
            ),
            "team": _inject_edge_case(rng, rng.choice(TEAMS), None, "FA"),
            "birth_date": _inject_edge_case(
                rng, date(1995 + rng.randrange(3), 12, 31), None
            ),
        }
        for player_id, season in product(PLAYER_IDS, SEASONS)
        for _ in range(_inject_edge_case(rng, 1, 0, 2, 3, share=0.3))
    ]
    rng.shuffle(rows)
    return [
        {**row, "src_order": order}
        for order, row in zip(rng.sample(range(-500, 5000), len(rows)), rows)
    ]


def _generate_schedules() -> list[dict]:
    canceled = {(2022, 17, 0), (2021, 13, 1)}
    games = [
        (season, week, "REG", TEAMS[2 * pair], TEAMS[2 * pair + 1])
        for season, week, pair in product(SEASONS, WEEKS, range(3))
        if week != (2, 14, 15)[pair] and (season, week, pair) not in canceled
    ]
    games += [
        (2024, 19, "WC", "AAA", "BUF"),
        (2025, 4, "reg", "CIN", "AAA"),
        games[0],
        (2023, 1, "REG", "CIN", "BUF"),
    ]
    columns = ("season", "week", "game_type", "home_team", "away_team")
    return [
        {
            "game_id": f"G{999 - index}",
            "kickoff_at": _get_kickoff_time(index, *game[:2]),
            **dict(zip(columns, game)),
        }
        for index, game in enumerate(games)
    ]


def _get_kickoff_time(game_index: int, season: int, week: int) -> datetime | None:
    """Return a kickoff time interleaved with stat line and correction timestamps, not in week order. Null in week 13."""
    hours = (7 * season + 41 * week) % 300 if week % 3 else season % 6
    return (
        None
        if week == 13 or game_index % 5 == 0
        else EPOCH + timedelta(hours=hours + game_index % 2)
    )


def _generate_raw_stats(rng: random.Random) -> dict:
    return {
        stat: _inject_edge_case(
            rng, rng.choice((0, 0, 0, 0, 0, 1, -1)), None, share=0.01
        )
        for stat in RAW_STAT_COLUMNS
    }


def _generate_game_keys(
    rng: random.Random, player_ids: Sequence[str], share: float
) -> list[dict]:
    return [
        {"player_id": player_id, "season": season, "week": week}
        for player_id, season, week in product(player_ids, SEASONS, (0, *WEEKS, 22))
        if rng.random() < share and (season, week) < (2025, 4)
    ]


def _generate_stat_lines(rng: random.Random) -> list[dict]:
    unscored_seasons = {
        (player_id, rng.choice(SEASONS)) for player_id in PLAYER_IDS[::3]
    }
    return [
        {
            **game,
            **_generate_raw_stats(rng),
            **(
                {"receptions": None}
                if (game["player_id"], game["season"]) in unscored_seasons
                else {}
            ),
            "position": _inject_edge_case(
                rng, _get_position(game["player_id"]), None, "qb", "DB", "RB"
            ),
            "opponent_team": _inject_edge_case(rng, rng.choice(TEAMS), None),
            "published_at": _random_timestamp(rng),
        }
        for game in _generate_game_keys(rng, PLAYER_IDS, 0.6)
    ]


def _generate_corrections(rng: random.Random) -> list[dict]:
    games = [
        game
        for game in _generate_game_keys(rng, PLAYER_IDS[::2], 0.1)
        for _ in range(rng.randint(1, 3))
    ]
    rows = [
        {
            **game,
            **_generate_raw_stats(rng),
            "voided": rng.random() < 0.3,
            "position": _inject_edge_case(rng, "WR", None, "DB", share=0.2),
            "issued_at": _random_timestamp(rng, hours=4),
        }
        for game in games
    ]
    rows += [
        {**game, "voided": True, "issued_at": EPOCH + timedelta(hours=5)}
        for game in _generate_game_keys(rng, ["P3"], 1.0)
    ]
    return [
        {**row, "correction_id": correction_id}
        for correction_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _generate_stat_counts(rng: random.Random, stat_names: Sequence[str]) -> dict:
    return {
        name: _inject_edge_case(rng, float(rng.random() < 0.2), None, NAN, share=0.01)
        for name in stat_names
    }


def _generate_kicker_stats(rng: random.Random) -> list[dict]:
    kickers = [*PLAYER_IDS[7 :: len(POSITIONS)], "P0", "DST-AAA", "nobody"]
    return [
        {**game, **_generate_stat_counts(rng, KICKER_WEIGHTS)}
        for game in _generate_game_keys(rng, kickers, 0.7)
    ]


def _generate_defense_stats(rng: random.Random) -> list[dict]:
    return [
        {
            "team": team,
            "season": season,
            "week": week,
            **_generate_stat_counts(rng, DEFENSE_WEIGHTS),
            "points_allowed": _inject_edge_case(rng, rng.randrange(-1, 50), None),
            "total_yards_allowed": _inject_edge_case(
                rng, 50 * rng.randrange(13) - rng.randrange(2), None
            ),
        }
        for team, season, week in product(TEAMS, SEASONS, WEEKS)
    ]


def _generate_uploads() -> list[dict]:
    players_header = ",".join(PLAYERS_SCHEMA.names)
    weekly_header = ",".join(WEEKLY_STATS_SCHEMA.names)
    zeros = ",0" * 10
    files = {
        "players": [
            None,
            "",
            "\n\r\n",
            "﻿",
            players_header,
            f'﻿\r\n\r\n{players_header}\r\n007,"Doe, ""J""",QB,AAA,7.9,2017.0\r\n\r\n7, padded ,,N/A,-1.5,2017',
            f'{players_header}\n1,"open,QB,A,1,2017\n2,"a"b,QB,A,1,2017\n3,a,QB,A,1\n4,a,QB,A,1,2017,\n \n{players_header}\n',
            f"{players_header}\nNA,a,QB,A,1,2017\n5,a,QB,A,,2017\n6,a,QB,A,1e1,2017\n8,a,QB,A, 1,2017\n9,null,QB,A,.5,2017\n",
            f'season,note,{players_header},note,"a,b",\n2017,x,10,Zoë,K,B,3,1999,y,z,\n2017,x,11,"",K,B,3,nonsense,y,z,\n',
            f"{players_header}\n12,twice,QB,A,1,2017\n12,twice,QB,A,1,2017\n",
            "Player_id,name, position,team,season\n1,a,QB,A,2017\n",
        ],
        "weekly_stats": [
            f"{weekly_header}\n007,2017,1.0,-25.5{zeros}\n007,2017,2,NaN{zeros}\n7,2017,1,1{zeros}\n9,2017,1,1{zeros}\n",
            f'{weekly_header},comment\n10,2017,1,5{zeros},"{"long, " * 20_000}"\n'
            f'10,2017,2,"1,5"{zeros},\n10,2017,3,-{zeros},\n',
            f"{weekly_header}\n10,2017,,1{zeros}\n10,2017,4,12 yds{zeros}\n10,2017,5,Infinity{zeros}\n12,2017,1,1{zeros}\n",
            f"{','.join(reversed(WEEKLY_STATS_SCHEMA.names))}\n1{zeros},1,2017,7\n2{zeros},6,2017,10\n",
            players_header,
        ],
        "notes": [players_header],
    }
    uploads = [(kind, text) for kind, texts in files.items() for text in texts]
    return [
        {"file_id": index - 6, "kind": kind, "csv_text": text}
        for index, (kind, text) in enumerate(uploads)
    ]


def _generate_exports(rng: random.Random) -> list[dict]:
    defaults = {
        "team_count": 12,
        "bench_size": 7,
        "reg_season_weeks": 14,
        "playoff_team_count": 2,
    }
    defaults |= {"roster_slots": DEFAULT_SLOTS, "scoring": FULL_PPR}
    valid = [
        defaults,
        {
            **defaults,
            "reg_season_weeks": 17,
            "scoring": {**FULL_PPR, "receptions": 0.5, "bonus": 0, "Pass_td": 9},
        },
        {
            **defaults,
            "reg_season_weeks": 3,
            "roster_slots": {"QB": 2, "FLEX": 3, "RB": -1, "OP": 1},
            "name": "\U0001f3c8",
        },
        {
            **defaults,
            "scoring": {"receptions": 0.25, "pass_td": -1},
            "extra": {"team_count": [None]},
        },
        {**defaults, "reg_season_weeks": 0},
        {**defaults, "roster_slots": {}, "scoring": {}},
    ]
    invalid = [
        {**defaults, "team_count": "12"},
        {**defaults, "team_count": 12.5},
        {**defaults, "bench_size": None},
        {**defaults, "roster_slots": {"QB": 1.5}},
        {**defaults, "scoring": {"pass_td": None}},
        {**defaults, "scoring": {"pass_td": "4"}},
        {**defaults, "scoring": []},
        {name.upper(): value for name, value in defaults.items()},
        [defaults],
    ]
    valid_json = json.dumps(defaults)
    payloads = [
        json.dumps(settings, indent=rng.choice((None, 1)))
        for settings in valid * 12 + invalid
    ]
    payloads += [
        None,
        "",
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
    ]
    keys = list(product(range(3), SEASONS))
    return [
        {
            "export_id": export_id,
            "league_id": league_id,
            "season": season,
            "exported_at": _random_timestamp(rng, hours=2),
            "settings_json": payload,
        }
        for export_id, (payload, (league_id, season)) in enumerate(
            zip(payloads, rng.choices(keys, k=len(payloads)))
        )
    ]


def _generate_picks(rng: random.Random) -> list[dict]:
    """Generate picks skewed toward draft 0. Roster IDs repeat across drafts, and some drafts span seasons and leagues."""
    player_pool = [
        *PLAYER_IDS,
        *(f"DST-{team}" for team in TEAMS),
        "DST-nowhere",
        "nobody",
    ]
    rows = []
    for draft_id in range(40):
        team_count = 9 if draft_id == 0 else rng.randint(1, 3)
        for pick in range(
            _inject_edge_case(rng, 1, -2, share=0.2),
            400 if draft_id == 0 else rng.choice((2, 30, 50)),
        ):
            round_index, pick_in_round = divmod(pick - 1, team_count)
            draft_slot = (
                team_count - 1 - pick_in_round if round_index % 2 else pick_in_round
            )
            row = {
                "draft_id": draft_id,
                "pick": pick,
                "league_id": _inject_edge_case(rng, draft_id % 4, 0, share=0.02),
                "season": _inject_edge_case(
                    rng, SEASONS[-2 - draft_id % 5], 2025, share=0.03 * (draft_id % 2)
                ),
                "roster_id": _inject_edge_case(
                    rng, draft_id * 10 + draft_slot, 0, share=0.1 * (draft_id % 3 == 0)
                ),
                "manager_id": _inject_edge_case(rng, draft_slot, None),
                "player_id": _inject_edge_case(rng, rng.choice(player_pool), None),
                "auto_pick": rng.choice((True, False, False, None)),
                "picked_at": _inject_edge_case(
                    rng,
                    _random_timestamp(rng),
                    datetime(1969, 12, 31, 23, tzinfo=UTC),
                    share=0.01,
                ),
            }
            rows += _inject_edge_case(rng, [row], [], share=0.03)
    return rows


def _generate_matchups(rng: random.Random) -> list[dict]:
    return [
        {
            "matchup_id": matchup_id,
            "league_id": draft_id % 4,
            "season": SEASONS[-2 - draft_id % 5],
            "week": rng.choice(WEEKS),
            "is_playoff": rng.random() < 0.1,
            "home_roster_id": draft_id * 10 + rng.randrange(4),
            "away_roster_id": _inject_edge_case(
                rng, draft_id * 10 + rng.randrange(4), None
            ),
            "home_score": _inject_edge_case(rng, rng.choice((90.1, 100.2)), None, NAN),
            "away_score": _inject_edge_case(rng, rng.choice((90.1, 100.2)), None, NAN),
        }
        for matchup_id, draft_id in enumerate(rng.choices(range(20), k=250))
    ]
