"""Generate a small random league that frequently hits every edge case the inputs allow.

All names are fictional, and malformed text is intentional. Values are sampled from short lists,
so ties, collisions and boundary values are common.
"""

from datetime import date, timedelta
from random import Random

from tests.made_up import NAN, noon, make_pitch

LARGE_ID_BASE = 2**40
BATTERS = [-7, -1, *range(1, 22), LARGE_ID_BASE + 1, LARGE_ID_BASE + 2]
PITCHERS = [1, 100, 101, 102, 103, LARGE_ID_BASE + 3]
PLACEHOLDER_ID = 999
TEAMS = ["OWL", "ELK", "owl", "FOX ", "", "YAK"]
SEASONS = [2018, 2019, 2020, 2021]
EVENTS = [
    *["strikeout"] * 4,
    *[
        "single",
        "double",
        "triple",
        "home_run",
        "walk",
        "field_out",
        "Strikeout",
        "single ",
        "",
    ],
    *[
        "strikeout_double_play",
        "sac_fly",
        "sacXfly",
        "caught_stealing_2b",
        "pickoff_1b",
    ],
    *["intent_walk", "hit_by_pitch", "catcher_interf"],
]
FIRST_NAMES = ["Ana", "ANA", "Éva", "Eva", "", None]
LAST_NAMES = ["Ruiz", "ruiz", "Ruiz ", "Núñez", "de Leon", "de", "", None]
LINES = [0.5, 3.0, 4.0, 4.5, 5.0, 6.0, 7.5, NAN, None]
PRICES = [-110, -100, 100, 135, -250, 99, 0, None]
BOOKMAKERS = ["northbook", "northbook", "northbook", "Northbook", "southbook", ""]


def odd_league(seed: int = 1) -> dict[str, list[dict]]:
    """Return rows for every input table, in random order."""
    rng = Random(seed)
    games = _generate_games(rng)
    pitches = [row for game in games for row in _generate_pitches(rng, game)]
    unplayed = [{**game, "game_pk": game["game_pk"] + 1} for game in games[::5]]
    tables_allowing_duplicates = {
        "pitches": pitches,
        "pitch_revisions": _generate_revisions(rng, pitches),
        "player_register": [
            _generate_register_record(rng, key) for key in _generate_register_keys(rng)
        ],
        "register_updates": _generate_releases(rng),
        "odds_quotes": _generate_quotes(rng, games + unplayed),
        "lineup_cards": [
            row for game in games[2:] + unplayed for row in _generate_cards(rng, game)
        ],
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 60
        for name, rows in tables_allowing_duplicates.items()
    }
    tables |= _generate_season_tables(rng)
    tables |= {
        "odds": _generate_odds(rng, games + unplayed),
        "player_requests": _generate_requests(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_games(rng: Random) -> list[dict]:
    start_dates = [date(2018, 12, 20), date(2019, 12, 20), date(2021, 2, 27)]
    days = [
        start + timedelta(offset)
        for start in start_dates
        for offset in (0, 1, 2, 7, 14, 28, 29, 57)
    ]
    ids = iter(
        rng.sample(range(LARGE_ID_BASE - 500, LARGE_ID_BASE + 500, 2), 3 * len(days))
    )
    games = []
    for day in days:
        for _ in range(rng.choice([1, 2, 3])):
            if not games or rng.random() < 0.6:
                home, away = rng.sample(TEAMS, 2)
            game_type = rng.choice("RRRRSr")
            game_fields = {"home_team": home, "away_team": away, "game_type": game_type}
            games.append({"game_pk": next(ids), "game_date": day, **game_fields})
    return games


def _random_measurement(rng: Random, *values: float) -> float | None:
    return rng.choice([NAN, None] if rng.random() < 0.2 else values)


def _generate_pitches(rng: Random, game: dict) -> list[dict]:
    rows, scores = [], {"Top": 0, "Bot": 0}
    for at_bat in sorted(rng.sample(range(1, 50), rng.choice([1, 12, 30, 44]))):
        half = "Top" if at_bat % 4 in (1, 2) else "Bot"
        batter = rng.choice(BATTERS)
        pitcher = rng.choice(
            [PLACEHOLDER_ID, PLACEHOLDER_ID, PLACEHOLDER_ID, *PITCHERS]
        )
        for pitch_number in sorted(rng.sample([1, 2, 63, 65], rng.choice([1, 2, 3]))):
            score_before = scores[half]
            runs = rng.choice([0] * 14 + [1, 2])
            scores[half] += runs
            delay_hours = rng.choice([0] * 12 + [35, 36, 900])
            publish_offset = timedelta(
                hours=delay_hours, minutes=5 * at_bat, microseconds=pitch_number % 2
            )
            state = {
                "inning": (at_bat + 3) // 4,
                "inning_topbot": half,
                "batter": rng.choice([batter] * 20 + BATTERS[:1]),
                "pitcher": rng.choice([pitcher] * 20 + PITCHERS[:1]),
                "bat_score": score_before,
                "post_bat_score": scores[half],
                "post_home_score": rng.choice([scores["Bot"]] * 9 + [0]),
                "post_away_score": scores["Top"],
                "published_at": noon(game["game_date"]) + publish_offset,
            }
            row = make_pitch(
                game["game_pk"],
                game["game_date"],
                at_bat,
                pitch_number,
                **_generate_pitch_values(rng),
            )
            rows.append(row | game | state)
    return rows


def _generate_pitch_values(rng: Random) -> dict:
    return {
        "xba": _random_measurement(
            rng, None, None, None, 0.0, 0.1, 0.3, 0.7, 1.0, 1.5, rng.random()
        ),
        "events": rng.choice([None, rng.choice(EVENTS)]),
        "type": rng.choice(["X", "X", "S", "B", "x", None]),
        "description": rng.choice(["ball", "Ball", "foul", "", None]),
        "pitch_type": rng.choice(["FF", "FF", "SL", "ff", "", None]),
        "stand": rng.choice(["L", "R", None]),
        "p_throws": rng.choice(["L", "R", "S", None]),
        "des": rng.choice(['Grounds out, "sharply".\nRunner holds.', None]),
        "outs_when_up": rng.choice([0, 1, 2, 3, None]),
        **{base: rng.choice([None, None, 5]) for base in ("on_1b", "on_2b", "on_3b")},
        "release_speed": _random_measurement(rng, 78.5, 88.0, 95.25),
        "release_spin": _random_measurement(rng, 1800.0, 2400.0),
        "release_extension": _random_measurement(rng, 5.5, 6.25),
        "pfx_x": _random_measurement(rng, -1.1, 0.4),
        "pfx_z": _random_measurement(rng, -0.0, 0.0, 1.25, -0.8, rng.random()),
        "launch_speed": _random_measurement(rng, -3.0, 60.0, 94.9, 95.0, 400.0),
        "launch_angle": _random_measurement(rng, -120.0, 7.9, 8.0, 32.0, 33.0),
        "launch_speed_angle": rng.choice([1, 6, None]),
        "estimated_woba_using_speedangle": _random_measurement(rng, None, 0.2, 1.4),
        "woba_value": _random_measurement(rng, 0.0, 0.7, 2.0),
        "woba_denom": _random_measurement(rng, 0.0, 1.0, 2.0, -1.0),
        "babip_value": _random_measurement(rng, 0.0, 1.0),
        "iso_value": _random_measurement(rng, 0.0, 3.0),
    }


def _generate_revisions(rng: Random, pitches: list[dict]) -> list[dict]:
    targets = rng.sample(pitches, 120)
    return [
        target
        | {
            "revision_id": revision_id,
            "revised_at": noon("2022-01-01") + timedelta(hours=rng.randrange(3)),
            "withdrawn": rng.random() < 0.35,
            "pitch_number": rng.choice([target["pitch_number"]] * 5 + [9]),
            "game_date": target["game_date"]
            + timedelta(rng.choice([0] * 8 + [1, 400])),
            "batter": rng.choice([target["batter"], rng.choice(BATTERS)]),
            "estimated_ba_using_speedangle": _random_measurement(rng, 0.1, 0.55),
        }
        for revision_id, target in enumerate(rng.choices(targets, k=250), start=-20)
    ]


def _generate_register_keys(rng: Random) -> list[int | None]:
    known_ids = [*BATTERS[:-1], *PITCHERS, PLACEHOLDER_ID]
    return [*known_ids, *rng.sample(known_ids, 4), None, None, None, None, -1, -1]


def _generate_register_record(rng: Random, key: int | None) -> dict:
    return {
        "name_first": rng.choice(FIRST_NAMES),
        "name_last": rng.choice(LAST_NAMES),
        "key_mlbam": key,
        "key_retro": rng.choice([None, "", "-1", *map(str, range(60))]),
        "key_bbref": rng.choice([None, None, None, "", *map(str, range(40))]),
        "key_fangraphs": rng.choice([None, None, -1, -1, *range(40)]),
        "mlb_played_first": _random_measurement(rng, 2010.0),
        "mlb_played_last": _random_measurement(rng, 2021.0),
    }


def _generate_releases(rng: Random) -> list[dict]:
    return [
        _generate_register_record(Random(rng.randrange(2)), key)
        | {
            "released_on": date(2022, month, 1),
            "mlb_played_last": rng.choice([NAN, None]),
        }
        for month in (2, 4, 6)
        for key in rng.choices([*range(15, 30), None, -1], k=16)
    ]


def _generate_season_tables(rng: Random) -> dict[str, list[dict]]:
    def make_season_row(idfg: int, season: int) -> dict:
        name_parts = [rng.choice(FIRST_NAMES), rng.choice(LAST_NAMES)]
        name = " ".join(part for part in name_parts if part is not None) or rng.choice(
            ["", None]
        )
        return {
            "idfg": idfg,
            "season": season,
            "name": name,
            "team": rng.choice([*TEAMS[:3], "- - -", None]),
            **{
                column: rng.choice([None, 0, 4, 5, 249, 250, 600])
                for column in ("pa", "tbf")
            },
            **{column: rng.choice([None, 0, 12]) for column in ("g", "gs", "so", "er")},
            "war": _random_measurement(rng, 1.5),
            "ip": _random_measurement(rng, 0.0, 10.1, 33.2),
        }

    stints = [
        {
            "playerid": str(key),
            "yearid": season,
            "stint": stint,
            "teamid": rng.choice(TEAMS),
        }
        for key in ["", *range(40)]
        for season in rng.sample([2016, *SEASONS], 3)
        for stint in rng.sample([1, 2, 10], rng.choice([1, 1, 2, 3]))
    ]
    teams = [
        {
            "teamid": team,
            "yearid": season,
            "lgid": "North",
            "division": rng.choice(["E", None]),
        }
        for season in SEASONS
        for team in rng.sample(TEAMS, 4)
    ]
    leaderboards = {
        name: [
            make_season_row(idfg, season)
            for idfg in range(-1, 40)
            for season in rng.sample(SEASONS, 3)
        ]
        for name in ("season_batting", "season_pitching")
    }
    return {"batting_stints": stints, "teams": teams, **leaderboards}


def _generate_odds(rng: Random, games: list[dict]) -> list[dict]:
    source_files = [
        "a/odds_2019.csv",
        "b.2020.x/odds",
        "odds_12021.csv",
        "2019",
        "2019.csv.gz",
        "2018.",
    ]
    return [
        {
            "odds_id": odds_id,
            "source_file": rng.choice(source_files),
            "game_pk": rng.choice([game["game_pk"]] * 4 + [None]),
            "game_date": rng.choice([game["game_date"]] * 6 + [date(2019, 1, 3), None]),
            "home_team": rng.choice(
                [game["home_team"], f" {game['home_team'].lower()} "]
            ),
            "away_team": rng.choice(
                [game["away_team"]] * 6 + [f"\t{game['away_team']}", None]
            ),
            **{
                column: rng.choice(LINES)
                for column in ("openou", "closeou", "open_ou", "close_ou")
            },
            **{column: rng.choice(PRICES) for column in ("over_price", "under_price")},
        }
        for odds_id, game in enumerate(rng.choices(games, k=150), start=-3)
    ]


def _generate_quotes(rng: Random, games: list[dict]) -> list[dict]:
    def sample_timestamp(game: dict) -> timedelta:
        offset = timedelta(
            minutes=5 * rng.randrange(-20, 40), microseconds=rng.randrange(3)
        )
        return (
            noon(game["game_date"])
            + offset
            + timedelta(hours=rng.choice([0] * 9 + [36]))
        )

    return [
        {
            "quote_id": quote_id,
            "game_pk": game["game_pk"],
            "bookmaker": rng.choice(BOOKMAKERS),
            "starts_at": noon(game["game_date"])
            + timedelta(minutes=rng.choice([0, 0, 30])),
            "quoted_at": sample_timestamp(game),
            "received_at": sample_timestamp(game),
            "total_line": rng.choice(LINES[3:]),
            **{column: rng.choice(PRICES) for column in ("over_price", "under_price")},
        }
        for quote_id, game in enumerate(
            rng.choices(games + games[3:4] * 25, k=900), start=-9
        )
    ]


def _generate_cards(rng: Random, game: dict) -> list[dict]:
    return [
        {
            "game_pk": game["game_pk"],
            "game_date": game["game_date"] + timedelta(rng.choice([0] * 30 + [1, -3])),
            "side": side,
            "posted_at": noon(game["game_date"]) - timedelta(hours=hours),
            "slot": slot,
            "player": rng.choice([None, *(PITCHERS if slot == 0 else BATTERS)]),
        }
        for side in rng.choice([["home", "away"]] * 4 + [["home"]])
        for hours in range(rng.choice([1, 1, 2, 3]))
        for slot in rng.choice([[12], *[rng.sample(range(-1, 12), 11)] * 6])
    ]


def _generate_requests(rng: Random) -> list[dict]:
    malformed_dates = [
        "2019-2-30",
        "2019-1",
        "2019-1-1 ",
        "2019-01-01\n",
        "19-1-1",
        "today",
        "",
        None,
    ]
    return [
        {
            "request_id": request_id,
            "player_role": rng.choice(
                ["pitcher", "pitcher", "batter", "Pitcher", None]
            ),
            "name_first": rng.choice([*FIRST_NAMES, "ÉVA", "ana"]),
            "name_last": rng.choice([*LAST_NAMES, "NÚÑEZ", "Nobody"]),
            "start_dt": rng.choice(
                ["2018-12-21", "2019-1-3", "2021-03-01"] * 9 + malformed_dates
            ),
            "end_dt": rng.choice(["2020-1-17", "2021-12-31"] * 12 + malformed_dates),
        }
        for request_id in range(250)
    ]
