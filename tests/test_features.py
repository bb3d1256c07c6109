"""Tests of player form and game features on cases small enough to verify by hand."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chalkline.functions.pitch import XBA, is_late_arriving
from chalkline.plans.features import (
    build_features,
    feature_names,
    feature_table,
    game_features,
    game_features_refresh,
    lineup_rank,
    mark_top_batters,
    rebuild_affected_features,
    top_batters,
)
from chalkline.plans.form import pitcher_form
from chalkline.plans.pregame import pregame_features
from chalkline.session import local_table
from chalkline.sources.readers import read_pitches
from chalkline.sources.tables import KeyedTable
from chalkline.sources.warehouse import Warehouse
from tests.comparing import assert_matches_definition, rows
from tests.made_up import NAN, append_input_files, noon, make_pitch

GAME_DAY = "2018-05-13"


def test_form_aggregates_28_days_before_game(spark, inbox):
    history = [
        make_pitch(1, "2018-04-14", xba=0.99),
        *[
            make_pitch(2, "2018-04-15", at_bat, xba=xba)
            for at_bat, xba in enumerate([0.1, 0.2, 0.3], 1)
        ],
        make_pitch(3, "2018-05-12", 1, xba=0.9),
        make_pitch(3, "2018-05-12", 1, xba=0.9),
        make_pitch(3, "2018-05-12", 2, xba=NAN),
        make_pitch(4, GAME_DAY, xba=0.99),
    ]
    early_relief_game = [
        make_pitch(5, GAME_DAY, 2, pitcher=101),
        make_pitch(5, GAME_DAY, 1),
    ]
    form_df = pitcher_form(
        spark, append_input_files(inbox, pitches=history + early_relief_game)
    )
    actual = rows(
        form_df.filter("game_pk = 5"), "pitcher", "history_pitches", "xba_count", "xba"
    )
    assert actual == [(100, 5, 4, 0.25)]


def test_ties_at_cutoff_use_average_rank(spark):
    top_eight_pa = list(range(20, 12, -1))
    lineups = {
        "two tied for ninth": [*top_eight_pa, 5, 5, 1],
        "three tied for ninth": [*top_eight_pa, 5, 5, 5],
        "eighteen equal": [4] * 18,
        "nineteen equal": [4] * 19,
        "one with history": [4, 0, 0],
    }
    batters = [(name, pa) for name, counts in lineups.items() for pa in counts]
    form_df = local_table(spark, batters, "lineup string, window_pa long")
    marked_df = mark_top_batters(form_df, "lineup")
    assert dict(marked_df.groupBy("lineup").agg(F.count_if("is_top")).collect()) == {
        "two tied for ninth": 10,
        "three tied for ninth": 8,
        "eighteen equal": 18,
        "nineteen equal": 0,
        "one with history": 1,
    }


def test_top_batter_without_xba_leaves_slot_unfilled(spark, inbox):
    xba_by_batter = {1: None, **dict.fromkeys(range(2, 10), 0.3), 10: 0.9}
    history = [
        make_pitch(1, "2018-05-01", 20 * batter + pa_index, batter=batter, xba=xba)
        for batter, xba in xba_by_batter.items()
        for pa_index in range(11 - batter)
    ]
    game_pitches = [
        make_pitch(2, GAME_DAY, batter, batter=batter) for batter in xba_by_batter
    ]
    ranked_df = lineup_rank(
        spark, append_input_files(inbox, pitches=history + game_pitches)
    ).filter("game_pk = 2")
    slots = [slot for _, slot in rows(ranked_df, "batter", "slot")]
    assert slots == [None, *[f"away{rank}" for rank in range(1, 9)], None]


def test_features_do_not_leak_data_from_game_day_or_later(spark, odd_data):
    pitches_df = read_pitches(spark, odd_data)
    cutoff = F.lit("2020-01-03").cast("date")
    altered_xba = F.when(F.col("game_date") >= cutoff, 0.999).otherwise(F.col(XBA))
    original, altered = (
        rows(build_features(df).filter(F.col("game_date") <= cutoff))
        for df in (pitches_df, pitches_df.withColumn(XBA, altered_xba).repartition(5))
    )
    assert original == altered


def test_team_and_date_filters_apply_to_games_but_not_history(
    spark, odd_data, warehouse
):
    all_rows = rows(game_features(spark, odd_data))
    _, day, team, *_ = max(
        all_rows, key=lambda row: sum(value is not None for value in row)
    )
    day_df = game_features(spark, odd_data, warehouse=warehouse, game_day=day)
    assert rows(day_df) == [row for row in all_rows if row[1] == day]
    team_df = game_features(spark, odd_data, warehouse=warehouse, team=team)
    assert rows(team_df) == [row for row in all_rows if team in row[2:4]]
    assert game_features(
        spark, odd_data, warehouse=warehouse, game_day="2020-07-01"
    ).isEmpty()
    stored_rows = rows(
        feature_table(Warehouse(spark, warehouse)).read().drop("pitches")
    )
    assert stored_rows == [row for row in all_rows if row[1] == day or team in row[2:4]]


def test_require_history_excludes_games_without_form(spark, inbox):
    def make_game(game_pk: int, day: str) -> list[dict]:
        bottom_half = {"inning_topbot": "Bot", "batter": 2, "pitcher": 200}
        return [
            make_pitch(game_pk, day, 1, xba=0.2),
            make_pitch(game_pk, day, 2, xba=0.4, **bottom_half),
        ]

    append_input_files(
        inbox,
        pitches=[
            *make_game(1, "2018-05-01"),
            *make_game(2, GAME_DAY),
            make_pitch(3, GAME_DAY),
        ],
    )
    features_df = game_features(spark, inbox, require_history=True)
    assert rows(features_df, "game_pk", *feature_names(slots=1)) == [
        (2, 0.2, 0.4, 0.4, 0.2)
    ]


def test_custom_lookback_writes_to_separate_table(spark, inbox, warehouse):
    history = [
        make_pitch(1, "2018-05-05", xba=0.9),
        make_pitch(2, "2018-05-06", xba=0.1),
    ]
    append_input_files(inbox, pitches=[*history, make_pitch(3, GAME_DAY)])
    features_df = game_features(spark, inbox, warehouse=warehouse, lookback_days=7)
    assert features_df.filter("game_pk = 3").first().homep_xba_4weeks == 0.1
    assert not feature_table(Warehouse(spark, warehouse)).exists()


def test_refresh_rewrites_only_affected_games_and_is_idempotent(
    spark, inbox, warehouse, stopped_at
):
    unrelated_players = {"batter": 2, "pitcher": 200}
    append_input_files(
        inbox,
        pitches=[
            make_pitch(1, "2018-04-30"),
            make_pitch(2, "2018-05-01", xba=0.4, published_at=noon("2018-05-03")),
            make_pitch(3, "2018-05-02", **unrelated_players),
            make_pitch(4, "2018-05-29"),
            make_pitch(5, "2018-05-30"),
        ],
    )
    with stopped_at(KeyedTable, "merge"):
        game_features_refresh(spark, inbox, warehouse=warehouse)
    for _ in range(2):
        refreshed_df = game_features_refresh(spark, inbox, warehouse=warehouse)
        assert rows(refreshed_df, "game_pk", "homep_xba_4weeks", "change") == [
            (1, None, "same"),
            (2, None, "inserted"),
            (3, None, "same"),
            (4, 0.4, "updated"),
            (5, None, "same"),
        ]
    pitches_df = read_pitches(spark, inbox)
    rebuilt_df = rebuild_affected_features(
        pitches_df, pitches_df.filter(is_late_arriving()), pitches_df
    )
    assert rows(rebuilt_df, "game_pk") == [(2,), (4,)]


def test_refresh_includes_on_time_pitches_for_stored_game(spark, inbox, warehouse):
    append_input_files(
        inbox, pitches=[make_pitch(1, "2018-05-01"), make_pitch(2, "2018-05-03")]
    )
    game_features(spark, inbox, warehouse=warehouse)
    append_input_files(inbox, pitches=[make_pitch(1, "2018-05-01", 2, xba=0.4)])
    refreshed_df = game_features_refresh(spark, inbox, warehouse=warehouse)
    assert rows(refreshed_df, "game_pk", "homep_xba_4weeks") == [(1, None), (2, 0.4)]


def test_ties_can_be_broken_by_lowest_batter_id(spark, inbox):
    days = {1: "2018-05-01", 2: GAME_DAY}
    append_input_files(
        inbox,
        pitches=[
            make_pitch(g, days[g], n, batter=n) for g in days for n in range(1, 12)
        ],
    )
    assert top_batters(spark, inbox).count() == 11
    assert rows(top_batters(spark, inbox, ties="first"), "batter") == [
        (n,) for n in range(1, 10)
    ]


@pytest.mark.parametrize(
    ("options", "changes"),
    [
        ({}, ["same", "updated", "updated", "same"]),
        (
            {"published_since": "2018-05-04"},
            ["same", "updated", "inserted", "inserted"],
        ),
    ],
)
def test_refresh_includes_newly_arrived_pitches(
    spark, inbox, warehouse, options, changes
):
    append_input_files(
        inbox, pitches=[make_pitch(1, "2018-05-01"), make_pitch(2, "2018-05-03")]
    )
    game_features(spark, inbox, warehouse=warehouse)
    late_pitch = make_pitch(
        1, "2018-05-01", 2, xba=0.4, published_at=noon("2018-05-04").replace(hour=0)
    )
    append_input_files(
        inbox,
        pitches=[late_pitch, make_pitch(3, "2018-05-04"), make_pitch(4, "2018-09-01")],
    )
    refreshed_df = game_features_refresh(spark, inbox, warehouse=warehouse, **options)
    assert_matches_definition(refreshed_df.drop("change"), "game_features", inbox)
    assert [change for _, change in rows(refreshed_df, "game_pk", "change")] == changes


def test_new_lineup_card_replaces_pregame_row(spark, inbox, warehouse):
    def run_pregame_features() -> list[tuple]:
        features_df = pregame_features(spark, inbox, warehouse=warehouse)
        return rows(features_df, "homep_xba_4weeks", "home1", "away1")

    base_card = {"game_pk": 9, "game_date": noon(GAME_DAY).date(), "side": "home"}
    first_card = {**base_card, "posted_at": noon(GAME_DAY), "slot": 0, "player": 100}
    append_input_files(
        inbox, pitches=[make_pitch(1, "2018-05-01", xba=0.4)], lineup_cards=[first_card]
    )
    assert run_pregame_features() == [(0.4, None, None)]
    second_card = {
        **base_card,
        "posted_at": noon(GAME_DAY) + timedelta(hours=1),
        "slot": 4,
        "player": 1,
    }
    append_input_files(inbox, lineup_cards=[second_card])
    assert run_pregame_features() == [(None, 0.4, None)]
