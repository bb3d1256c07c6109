"""Tests for parameterized reports and their tables of rejected or unmatched records."""

import pytest

from chalkline.definitions import render_definition
from chalkline.jobs import JOBS
from chalkline.plans.leaderboards import team_batter_pitches
from chalkline.plans.reports import pitcher_matchup_report
from chalkline.sources.warehouse import Warehouse
from tests.comparing import assert_same_table, connect, rows
from tests.made_up import append_input_files, make_pitch, make_player


@pytest.fixture
def one_matchup(inbox):
    outcomes = enumerate(["strikeout", "single", "walk"], 1)
    pitches = [
        make_pitch(1, "2021-06-04", at_bat, events=event) for at_bat, event in outcomes
    ]
    register = [
        make_player(100, "Ana Ruiz"),
        make_player(1, "Eva Cole"),
        make_player(2, "Ida de Leon"),
    ]
    return append_input_files(
        inbox, pitches=[*pitches, make_pitch(2, "2021-06-05")], player_register=register
    )


def test_single_pitcher_report_does_not_require_requests_table(spark, one_matchup):
    name_args = {"name_last": "RUIZ", "name_first": "ana"}
    date_range = {"first_day": "2021-6-4", "last_day": "2021-06-04"}
    report_df = pitcher_matchup_report(spark, one_matchup, **name_args, **date_range)
    assert rows(report_df, "events", "pct", "k_rate", "k_rate_legacy") == [
        (event, 1 / 3, 1 / 3, 1 / 9) for event in ("single", "strikeout", "walk")
    ]
    with pytest.raises(ValueError, match="One report needs"):
        pitcher_matchup_report(spark, one_matchup, **name_args)


def test_rejected_requests_are_recorded_with_reason(spark, one_matchup, warehouse):
    valid_request = {
        "player_role": "pitcher",
        "start_dt": "2021-1-1",
        "end_dt": "2021-9-9",
        **make_player(None),
    }
    overrides = [
        {},
        {"name_last": "Nobody"},
        {"end_dt": "2021-02-30"},
        {"end_dt": "2020-1-1"},
    ]
    requests = [
        {**valid_request, **override, "request_id": i}
        for i, override in enumerate(overrides)
    ]
    append_input_files(one_matchup, player_requests=requests)
    report_df = pitcher_matchup_report(spark, one_matchup, warehouse=warehouse)
    assert set(rows(report_df, "request_id")) == {(0,)}
    rejected_df = Warehouse(spark, warehouse).read("rejected_pitcher_requests")
    assert rows(rejected_df, "request_id", "problem") == [
        (1, "unknown_name"),
        (2, "invalid_date"),
        (3, "reversed_range"),
    ]


def test_team_batter_pitches_filters_by_team_and_date(spark, one_matchup, warehouse):
    batters = [("Eva Cole", "ELK"), ("Ida de Leon", "ELK"), ("Eva Cole", "YAK")]
    leaderboard = [
        {"idfg": idfg, "season": 2021, "name": name, "team": team, "pa": 10}
        for idfg, (name, team) in enumerate(batters)
    ]
    data_dir = append_input_files(one_matchup, season_batting=leaderboard)
    filters = {"team": "ELK", "day": "2021-6-5", "min_pa": 5}
    pitches_df = team_batter_pitches(spark, data_dir, warehouse=warehouse, **filters)
    assert rows(pitches_df, "team", "game_pk") == [("ELK", 2)]
    assert rows(Warehouse(spark, warehouse).read("unmatched_batters"), "name") == [
        ("Ida de Leon",)
    ]


@pytest.mark.parametrize(
    ("name", "arguments", "condition"),
    [
        (
            "schedule_and_record",
            {"season": 2019, "team": "OWL"},
            "season = 2019 AND team = 'OWL'",
        ),
        ("standings", {"season": 2021}, "season = 2021"),
        ("team_game_logs", {"team": "owl"}, "team = 'owl'"),
        (
            "qualified_batters",
            {"season": 2020, "min_pa": 300},
            "season = 2020 AND pa >= 300",
        ),
        (
            "season_pitching_staffs",
            {"first_season": 2019, "last_season": 2020, "team": "ELK"},
            "season IN (2019, 2020) AND team = 'ELK'",
        ),
    ],
)
def test_job_arguments_match_equivalent_sql_filter(
    spark, odd_data, name, arguments, condition
):
    expected = (
        connect(odd_data)
        .sql(render_definition(name))
        .filter(condition)
        .to_arrow_table()
    )
    assert expected.num_rows
    assert_same_table(JOBS[name](spark, odd_data, **arguments).toArrow(), expected)
