"""Tests of lookups by player, name or game, and of the feed scans in their query plans."""

import re

import pytest

from chalkline.plans.features import game_features
from chalkline.plans.feed import scan_pitches
from chalkline.plans.form import batter_lookback, pitcher_lookback
from chalkline.plans.labels import label_totals
from chalkline.plans.leaderboards import team_batter_pitches
from chalkline.plans.pitch_store import pitch_store_upsert
from chalkline.plans.players import lookup_player_ids
from chalkline.plans.register import register_upsert
from chalkline.plans.reports import pitcher_matchup_report, scan_batter, scan_pitcher
from tests.comparing import get_executed_plan, rows
from tests.made_up import append_input_files, make_pitch, make_player


@pytest.fixture
def data(inbox):
    bottom_half = {"inning_topbot": "Bot", "batter": 2, "pitcher": 200}
    game_dates = {1: "2019-05-01", 2: "2019-05-10", 3: "2021-06-01"}
    pitches = [make_pitch(game_pk, day, 1) for game_pk, day in game_dates.items()]
    pitches += [
        make_pitch(game_pk, day, 2, **bottom_half)
        for game_pk, day in game_dates.items()
    ]
    unrelated_pitch = make_pitch(
        4, "2019-05-10", home_team="YAK", away_team="GNU", batter=3, pitcher=300
    )
    base_request = {"start_dt": "2019-5-2", "end_dt": "2019-5-20", **make_player(None)}
    return append_input_files(
        inbox,
        pitches=[*pitches, pitches[1], unrelated_pitch],
        player_register=[
            make_player(100, key_bbref="ruiz01"),
            make_player(1),
            make_player(2, "Eva Cole"),
        ],
        player_requests=[
            {**base_request, "request_id": request_id, "player_role": role}
            for request_id, role in enumerate(["pitcher", "batter"])
        ],
    )


def find_feed_scans(plans: list[str]) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "/pitches.parquet" in line
    ]


def test_omitted_date_bound_leaves_range_open_ended(spark, data):
    assert scan_pitches(spark, data).count() == 7
    assert scan_pitches(spark, data, first_day="2019-05-02").count() == 5
    assert scan_pitches(spark, data, last_day="2019-05-02").count() == 2


def test_looks_up_player_by_id_or_name(spark, data):
    pitcher_df = scan_pitcher(spark, data, player_id=100, first_day="2019-5-2")
    assert rows(pitcher_df, "game_pk", "at_bat_number") == [(2, 1), (3, 1)]
    batter_df = scan_batter(
        spark, data, player_id=2, first_day="2019-5-1", last_day="2019-5-1"
    )
    assert rows(batter_df, "game_pk", "at_bat_number") == [(1, 2)]
    assert "EqualTo(batter,2)" in get_executed_plan(batter_df)
    matches_df = lookup_player_ids(spark, data, name_last="RUIZ", name_first="ana")
    assert rows(matches_df, "matches", "key_mlbam", "key_bbref") == [
        (2, 1, None),
        (2, 100, "ruiz01"),
    ]


def test_lookback_returns_single_game_history_by_side(spark, data):
    game_filter = {"team": "ELK", "game_day": "2019-05-10"}
    assert rows(pitcher_lookback(spark, data, **game_filter), "pitcher", "game_pk") == [
        (100, 1),
        (200, 1),
    ]
    both_sides_df = batter_lookback(spark, data, **game_filter)
    assert rows(both_sides_df, "side", "batter", "days_before") == [
        ("away", 1, 9),
        ("home", 2, 9),
    ]
    assert all(
        "In(game_date" in scan
        for scan in find_feed_scans([get_executed_plan(both_sides_df)])
    )
    assert rows(batter_lookback(spark, data, side="home", **game_filter), "batter") == [
        (2,)
    ]


@pytest.mark.parametrize("job", [scan_pitcher, scan_batter, pitcher_matchup_report])
def test_date_filters_are_pushed_down_to_scan(spark, data, stored_plans, job):
    result_df = job(spark, data)
    (scan,) = find_feed_scans([*stored_plans, get_executed_plan(result_df)])
    assert "GreaterThanOrEqual(game_date,2019-05-02)" in scan
    assert "LessThanOrEqual(game_date,2019-05-20)" in scan


def test_qualified_batters_are_selected_before_deduplication(spark, odd_data):
    plan = get_executed_plan(team_batter_pitches(spark, odd_data))
    distinct_above_semi_join = (
        r"HashAggregate\(keys=\[[^\n]*pitch_number.*LeftSemi.*/pitches"
    )
    assert re.search(distinct_above_semi_join, plan, re.DOTALL)


@pytest.mark.parametrize(
    ("job", "hot_rows"), [(label_totals, 10**6), (game_features, 40)]
)
def test_features_scan_feed_once(
    spark, odd_data, stored_plans, hot_above, job, hot_rows
):
    hot_above(hot_rows)
    job(spark, odd_data)
    assert len(find_feed_scans(stored_plans)) == 1


def test_reruns_skip_processed_inputs(spark, odd_data, warehouse, stored_plans):
    for _ in range(2):
        stored_plans.clear()
        register_upsert(spark, odd_data, warehouse=warehouse)
        register_writes = len(stored_plans)
        pitch_store_upsert(spark, odd_data, warehouse=warehouse)
    assert (register_writes, find_feed_scans(stored_plans)) == (0, [])
