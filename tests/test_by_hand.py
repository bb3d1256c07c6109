"""Test jobs on small inputs with hand-computed expected values, independent of our own SQL."""

from datetime import date, timedelta

import pytest

from chalkline.functions.pitch import XWOBA
from chalkline.plans import (
    bookmakers,
    feed,
    form,
    games,
    hitting,
    labels,
    matchups,
    pitching,
    starters,
    teams,
)
from tests.comparing import rows
from tests.made_up import NAN, append_input_files, noon, make_pitch, make_player

MAY_1, MAY_6 = date(2019, 5, 1), date(2019, 5, 6)


def close(*expected: tuple) -> list:
    return [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def two_games(tmp_path_factory):
    """ELK wins 2-0 at OWL on a single and a home run. Five days later they tie 1-1 at ELK."""
    completed_pa = {"woba_denom": 1.0}
    in_play = {"woba_denom": 1.0, "type": "X", "description": "hit"}
    single = {
        "events": "single",
        "woba_value": 0.9,
        "babip_value": 1.0,
        XWOBA: 0.5,
        "xba": 0.4,
    }
    home_run = {
        "events": "home_run",
        "woba_value": 2.0,
        "iso_value": 3.0,
        "xba": NAN,
        "on_1b": 1,
    }
    two_runs = {"post_away_score": 2, "post_bat_score": 2}
    barrel = {"launch_speed": 105.0, "launch_angle": 32.0, "launch_speed_angle": 6}
    weak_contact = {"launch_speed": 85.0, "launch_angle": 7.0}
    fastball = {"pitch_type": "FF", "release_speed": 94.0, "pfx_z": 1.0}
    late_arrival = {"published_at": noon(MAY_1 + timedelta(2))}
    at_elk = {
        "home_team": "ELK",
        "away_team": "OWL",
        "post_home_score": 1,
        "post_away_score": 1,
    }
    pitches = [
        make_pitch(
            1, MAY_1, 1, 1, type="S", description="foul", launch_speed=120.0, **fastball
        ),
        make_pitch(1, MAY_1, 1, 3, **in_play, **single, **weak_contact, **fastball),
        make_pitch(1, MAY_1, 2, batter=2, **in_play, **home_run, **barrel, **two_runs),
        make_pitch(
            1,
            MAY_1,
            4,
            events="strikeout",
            bat_score=2,
            **completed_pa,
            **two_runs,
            **late_arrival
        ),
        make_pitch(1, MAY_1, 5, batter=2, pitcher=101, inning=9, xba=0.2, **two_runs),
        make_pitch(
            2,
            MAY_6,
            1,
            inning_topbot="Bot",
            events="walk",
            woba_value=0.7,
            **completed_pa,
            **at_elk
        ),
    ]
    return append_input_files(
        tmp_path_factory.mktemp("two_games"),
        pitches=[{**row, "outs_when_up": 0} for row in [*pitches, pitches[1]]],
        odds=[
            {
                "odds_id": n,
                "source_file": "a.csv",
                "game_pk": n,
                "openou": 2.0,
                "closeou": line,
            }
            for n, line in [(1, 1.5), (2, 2.0)]
        ],
        player_register=[make_player(100, key_fangraphs=7)],
        season_pitching=[{"idfg": 7, "season": 2019, "er": 2, "ip": 5.1}],
    )


def test_game_results(spark, two_games):
    actual = rows(
        games.game_results(spark, two_games),
        "game_pk",
        "total_runs",
        "innings",
        "winner",
    )
    assert actual == [(1, 2, 9, "ELK"), (2, 2, 1, None)]


def test_starters_and_batters(spark, two_games):
    starter_rows = rows(
        games.starting_pitchers(spark, two_games), "game_pk", "side", "pitcher"
    )
    assert starter_rows == [(1, "home", 100), (2, "away", 100)]
    batter_rows = rows(
        games.game_batters(spark, two_games), "game_pk", "side", "batter"
    )
    assert batter_rows == [(1, "away", 1), (1, "away", 2), (2, "home", 1)]


def test_pitch_feed_audit(spark, two_games):
    first_game, _ = rows(feed.pitch_feed_audit(spark, two_games))
    assert first_game == (1, MAY_1, 5, 1, 1, 1, 1, 1, 1, False)


def test_latest_pitches(spark, two_games):
    latest_df = feed.latest_pitches(spark, two_games).filter("pitcher = 100")
    ranked_rows = rows(latest_df, "place", "game_pk", "at_bat_number", "pitch_number")
    assert ranked_rows == [(1, 2, 1, 1), (2, 1, 4, 1), (3, 1, 2, 1), (4, 1, 1, 3)]


def test_strikeout_rate(spark, two_games):
    assert rows(matchups.strikeout_rate(spark, two_games)) == [
        (2019, 100, 1, 4, 3 * 3 + 1, 0.25, 0.1, "0.250", "0.100"),
        (2019, 101, 0, 1, 0, 0.0, None, "0.000", None),
    ]


def test_matchup_event_rates(spark, two_games):
    first_batter_rows = [
        (100, 1, event, 1, 3, 1 / 3) for event in ("single", "strikeout", "walk")
    ]
    assert rows(matchups.matchup_event_rates(spark, two_games)) == [
        *first_batter_rows,
        (100, 2, "home_run", 1, 1, 1.0),
    ]


def test_pitch_splits(spark, two_games):
    splits = pitching.pitch_splits(spark, two_games).drop("pitcher")
    assert rows(splits.filter("split IN ('month', 'pitch_type', 'stand')")) == [
        ("month", "5", "foul", 1, 1 / 3),
        ("month", "5", "hit", 2, 2 / 3),
        ("pitch_type", "FF", "foul", 1, 0.5),
        ("pitch_type", "FF", "hit", 1, 0.5),
    ]


def test_contact_quality_excludes_fouls(spark, two_games):
    pitcher_contact_df = hitting.contact_quality(spark, two_games).filter(
        "role = 'pitcher'"
    )
    assert rows(pitcher_contact_df) == [
        (2019, "pitcher", 100, 2, 95.0, 105.0, 1.0, 0.5, 0.5)
    ]


def test_batter_rate_stats(spark, two_games):
    assert rows(hitting.batter_rate_stats(spark, two_games)) == close(
        (2019, 1, 3, 2, (0.9 + 0.7) / 3, (0.5 + 0.7) / 3, 1.0, 0.0),
        (2019, 2, 2, 1, 2.0, 2.0, None, 3.0),
    )


def test_run_expectancy(spark, two_games):
    expected = close((2019, 0, 0, 3, 2 / 3, 1 / 3), (2019, 0, 1, 1, 2.0, 1.0))
    assert rows(hitting.run_expectancy(spark, two_games)) == expected


def test_xba_calibration(spark, two_games):
    assert rows(hitting.xba_calibration(spark, two_games)) == close(
        (2019, 4, 1, 1, 0.4, 1.0, 0.36)
    )


def test_expected_era_equals_league_era_for_single_pitcher(spark, two_games):
    era = 9 * 2 / (5 + 1 / 3)
    actual = rows(
        pitching.expected_era(spark, two_games), "pitcher", "xwoba", "xera", "era"
    )
    assert actual == close((100, (0.5 + 2.0 + 0.7) / 4, era, era))


def test_park_run_factors(spark, two_games):
    actual = rows(teams.park_run_factors(spark, two_games))
    assert actual == [(2019, team, 1, 1, 2.0, 2.0, 1.0) for team in ("ELK", "OWL")]


def test_team_totals_records_and_line_move_outcomes(spark, two_games):
    records = labels.team_totals_records(spark, two_games).filter("team = 'OWL'")
    assert rows(records, "overs", "unders", "over_rate", "mean_margin") == [
        (1, 0, 1.0, 0.25)
    ]
    moves = rows(
        labels.line_move_outcomes(spark, two_games),
        "direction",
        "close_error",
        "z_score",
    )
    assert moves == [("down", 0.5, 1.0), ("none", 0.0, None)]


def test_batter_form_bullpen_form_and_starter_rest(spark, two_games):
    batter_form_df = form.batter_form(spark, two_games).filter(
        "batter = 1 AND day(as_of) IN (1, 6, 29, 30)"
    )
    assert rows(batter_form_df, "as_of", "window_pa", "xba") == [
        (MAY_6, 2, 0.4),
        (date(2019, 5, 29), 3, 0.4),
        (date(2019, 5, 30), 1, None),
        (date(2019, 6, 1), 1, None),
    ]
    bullpen_df = form.bullpen_form(spark, two_games).filter(
        "game_pk = 2 AND team = 'OWL'"
    )
    assert rows(bullpen_df, "relief_pitches", "relievers", "xba") == [(1, 1, 0.2)]
    rest_df = starters.starter_rest(spark, two_games).filter("game_pk = 2")
    assert rows(rest_df, "days_since_outing", "last_pitches", "last_speed") == [
        (5, 4, 94.0)
    ]


def test_times_through_order_counts_only_batter_outcomes_against_opposing_starter(
    spark, inbox
):
    bottom_half_single = {"inning_topbot": "Bot", "batter": 2, "events": "single"}
    plays = [
        make_pitch(1, MAY_1, 1, events="caught_stealing_2b"),
        make_pitch(1, MAY_1, 2, pitcher=200, **bottom_half_single),
        make_pitch(1, MAY_1, 3, inning=2, events="strikeout"),
        make_pitch(1, MAY_1, 4, inning=2, pitcher=100, **bottom_half_single),
        make_pitch(1, MAY_1, 5, inning=3, events="walk"),
    ]
    result_df = starters.times_through_order(
        spark, append_input_files(inbox, pitches=plays)
    )
    actual = rows(result_df, "pitcher", "turn", "pa", "k_rate")
    assert actual == [(100, 1, 1, 1.0), (100, 2, 1, 0.0), (200, 1, 1, 0.0)]


def test_suspended_bookmaker_is_excluded_from_offers_but_keeps_closing_line(
    spark, inbox
):
    start = noon(MAY_1)
    lines = [
        ("north", -9, 7.0),
        ("south", -8, 8.0),
        ("north", -5, None),
        ("north", 5, 6.0),
    ]
    quotes = [
        {
            "quote_id": n,
            "game_pk": 1,
            "bookmaker": bookmaker,
            "total_line": line,
            "starts_at": start,
        }
        | {
            "quoted_at": start + timedelta(minutes=minute),
            "over_price": -150,
            "under_price": 100,
        }
        for n, (bookmaker, minute, line) in enumerate(lines)
    ]
    append_input_files(
        inbox, odds_quotes=quotes, pitches=[make_pitch(1, MAY_1, post_home_score=9)]
    )
    assert rows(bookmakers.best_closing_offers(spark, inbox)) == [
        (1, "south", 8.0, -150, "south", 8.0, 100, 0.0)
    ]
    suspensions = bookmakers.market_suspensions(spark, inbox)
    assert rows(suspensions, "quote_id", "line_before", "line_after") == [(2, 7.0, 6.0)]
    scorecard = rows(
        bookmakers.bookmaker_scorecard(spark, inbox), "bookmaker", "margin", "line_bias"
    )
    assert scorecard == close(("north", 0.1, -2.0), ("south", 0.1, -1.0))
