"""Tests of point-in-time form, closing line reconciliation and live pricing."""

from datetime import timedelta

import numpy as np
import pytest

from chalkline.models.live_totals import price_live_totals
from chalkline.plans.closing_lines import reconcile_closing_lines
from chalkline.plans.hindsight import point_in_time_form
from chalkline.sources.schemas import SchemaError
from chalkline.sources.warehouse import Warehouse
from tests.comparing import assert_matches_definition, rows
from tests.made_up import append_input_files, noon, make_pitch

MAY_1, MAY_9, MAY_10, MAY_11 = (f"2019-05-{day:02d}" for day in (1, 9, 10, 11))


def test_late_pitches_and_revisions_affect_only_final_form(spark, inbox, warehouse):
    def make_revision(revision_id, row, day, withdrawn=False):
        return {
            **row,
            "revision_id": revision_id,
            "revised_at": noon(day),
            "withdrawn": withdrawn,
        }

    base_card = {
        "game_pk": 9,
        "game_date": noon(MAY_10).date(),
        "posted_at": noon(MAY_10),
    }
    append_input_files(
        inbox,
        pitches=[
            make_pitch(1, MAY_1, xba=0.1),
            make_pitch(1, MAY_1, 2, xba=0.9, published_at=noon(MAY_11)),
        ],
        pitch_revisions=[
            make_revision(1, make_pitch(1, MAY_1, xba=0.3), MAY_10),
            make_revision(2, make_pitch(1, MAY_1), MAY_11, withdrawn=True),
            make_revision(3, make_pitch(1, MAY_1, xba=0.2), MAY_9),
        ],
        lineup_cards=[
            {**base_card, "side": "home", "team": "OWL", "slot": 0, "player": 100},
            {**base_card, "side": "away", "team": "ELK", "slot": 4, "player": 7},
            {
                **base_card,
                "side": "away",
                "team": "YAK",
                "slot": 4,
                "player": 1,
                "game_pk": 8,
            },
        ],
    )
    form_df = point_in_time_form(
        spark, inbox, warehouse=warehouse, team="OWL", game_day=MAY_10
    )
    assert rows(
        form_df, "player", "known_count", "known_xba", "final_count", "final_xba"
    ) == [
        (7, 0, None, 0, None),
        (100, 1, 0.3, 1, 0.9),
    ]
    lookback_df = Warehouse(spark, warehouse).read("known_lookback")
    assert rows(lookback_df, "card_game", "side", "xba") == [(9, "home", 0.3)]


def test_lineup_cards_are_not_broadcast_or_range_joined(spark, odd_data, stored_plans):
    assert_matches_definition(
        point_in_time_form(spark, odd_data), "point_in_time_form", odd_data
    )
    plan_lines = [line for plan in stored_plans for line in plan.splitlines()]
    assert [
        line
        for line in plan_lines
        if "BroadcastHashJoin" in line and "LeftSemi" not in line
    ] == []
    assert [line for line in plan_lines if "Join" in line and "since#" in line] == []


def test_csv_exports_are_reconciled_with_market_quotes(
    spark, inbox, tmp_path, warehouse
):
    timestamps = {
        "starts_at": noon(MAY_1),
        "quoted_at": noon(MAY_1) - timedelta(hours=1),
    }
    quote = {
        "quote_id": 1,
        "game_pk": 1,
        "bookmaker": "north",
        "total_line": 8.5,
        **timestamps,
    }
    append_input_files(
        inbox, pitches=[make_pitch(1, MAY_1), make_pitch(2, MAY_9)], odds_quotes=[quote]
    )
    csv_path = tmp_path / "sheets" / "odds_2019.csv"
    csv_path.parent.mkdir()
    csv_rows = [f"{MAY_1}, owl,ELK,9", f"{MAY_1},OWL,ELK,8", f"{MAY_11},OWL,ELK,7"]
    csv_path.write_text(
        "\n".join(["game_date,home_team,away_team,Close OU", *csv_rows])
    )
    reconciled_df = reconcile_closing_lines(
        spark, inbox, warehouse=warehouse, sheets=str(csv_path.parent)
    )
    assert rows(reconciled_df, "game_pk", "close_line", "status") == [
        (1, 8.0, "conflict"),
        (2, None, "missing"),
    ]
    flagged_df = Warehouse(spark, warehouse).read("doubtful_closing_lines")
    assert rows(flagged_df, "problem", "line") == [
        ("conflict", 8),
        ("conflict", 9),
        ("no_game", 7),
    ]
    csv_path.write_text("game_date,home_team,away_team,OpenOU\n")
    with pytest.raises(SchemaError):
        reconcile_closing_lines(spark, inbox, sheets=str(csv_path.parent))


def test_live_prices_beat_constant_baseline_on_holdout_season(
    spark, data_root, warehouse
):
    priced_df = price_live_totals(spark, f"{data_root}/sf0.1", warehouse=warehouse)
    line, known_runs, final_runs, predicted, p_over = np.array(
        priced_df.drop("quote_id", "game_pk").collect()
    ).T
    mean = Warehouse(spark, warehouse).load_document("models/runs_to_come")["mean"]
    assert (
        len(line) > 500
        and (predicted >= known_runs).all()
        and (p_over[known_runs > line] == 1).all()
    )
    assert np.mean((p_over - (final_runs > line)) ** 2) < 0.2
    assert np.mean((predicted - final_runs) ** 2) < 0.85 * np.mean(
        (known_runs + mean - final_runs) ** 2
    )


def test_live_prices_are_empty_without_training_season(spark, inbox):
    assert price_live_totals(
        spark, append_input_files(inbox, pitches=[make_pitch(1, MAY_1)])
    ).isEmpty()
