"""Tests for incremental updates to the batter tables and the pitch store."""

from datetime import timedelta
from itertools import permutations

import pytest

from chalkline.plans.batters import batter_days_refresh, batter_game_table, batter_table
from chalkline.plans.pitch_store import pitch_store_load, pitch_store_upsert
from chalkline.sources import files
from chalkline.sources.readers import read_pitches
from chalkline.sources.tables import KeyedTable
from chalkline.sources.warehouse import Warehouse
from tests.comparing import assert_same_table, rows
from tests.made_up import append_input_files, noon, make_pitch, make_player

MAY_1 = noon("2019-05-01").date()
MAY_2 = noon("2019-05-02").date()


def make_revision(revision_id: int, row: dict, withdrawn: bool = False) -> dict:
    revised_at = noon("2020-01-01") + timedelta(hours=revision_id)
    return {
        **row,
        "revision_id": revision_id,
        "revised_at": revised_at,
        "withdrawn": withdrawn,
    }


def test_rerun_overwrites_date_range_and_traded_batter_has_row_per_stint(
    spark, tmp_path, warehouse
):
    stints = [(2018, 1, "YAK"), (2019, 1, "OWL"), (2019, 2, "ELK")]
    lookup_tables = {
        "player_register": [make_player(1, key_bbref="ruiz")],
        "batting_stints": [
            {"playerid": "ruiz", "yearid": year, "stint": stint, "teamid": team}
            for year, stint, team in stints
        ],
    }
    initial_dir = append_input_files(
        tmp_path / "a",
        pitches=[make_pitch(1, MAY_1, xba=0.2), make_pitch(2, MAY_2)],
        **lookup_tables
    )
    assert batter_table(spark, initial_dir, warehouse=warehouse).count() == 4

    corrected = [make_pitch(1, MAY_1, xba=0.9), make_pitch(2, MAY_2, batter=77)]
    rerun_dir = append_input_files(tmp_path / "b", pitches=corrected, **lookup_tables)
    assert batter_table(
        spark, rerun_dir, warehouse=warehouse, first_day=MAY_2
    ).isEmpty()
    stored_df = Warehouse(spark, warehouse).read("batter_table")
    assert rows(stored_df) == [
        (MAY_1, 1, 1, "OWL", 1, 0.2),
        (MAY_1, 1, 2, "ELK", 1, 0.2),
    ]


def test_single_season_rerun_preserves_other_seasons(spark, tmp_path, warehouse):
    initial_dir = append_input_files(
        tmp_path / "a",
        pitches=[make_pitch(1, "2018-12-31"), make_pitch(2, "2019-01-01")],
    )
    batter_game_table(spark, initial_dir, warehouse=warehouse)
    rerun_dir = append_input_files(
        tmp_path / "b",
        pitches=[make_pitch(8, "2018-06-01"), make_pitch(3, "2019-12-31")],
    )
    rebuilt_df = batter_game_table(spark, rerun_dir, warehouse=warehouse, season=2019)
    assert rows(rebuilt_df, "game_pk", "team") == [(3, "ELK")]
    assert rows(Warehouse(spark, warehouse).read("batter_games"), "game_pk") == [
        (1,),
        (3,),
    ]


def test_refresh_reassigns_pitch_to_revised_batter(spark, inbox, warehouse, stopped_at):
    append_input_files(
        inbox,
        pitches=[make_pitch(1, MAY_1, xba=0.2), make_pitch(2, MAY_2, xba=0.3)],
        pitch_revisions=[make_revision(1, make_pitch(1, MAY_1, batter=2, xba=0.5))],
    )
    with stopped_at(KeyedTable, "replace_part"):
        batter_days_refresh(spark, inbox, warehouse=warehouse)
    for _ in range(2):
        assert rows(batter_days_refresh(spark, inbox, warehouse=warehouse)) == [
            (MAY_1, 1, 1, 0.2, None, None, "deleted"),
            (MAY_1, 2, None, None, 1, 0.5, "inserted"),
            (MAY_2, 1, 1, 0.3, 1, 0.3, "same"),
        ]
    stored_df = Warehouse(spark, warehouse).read("batter_days")
    assert rows(stored_df) == [(MAY_1, 2, 1, 0.5), (MAY_2, 1, 1, 0.3)]


@pytest.mark.parametrize("options", [{}, {"published_since": "2020-01-02"}])
def test_refresh_ingests_late_arriving_data(spark, inbox, warehouse, options):
    def make_reassignment(batter: int, hours: int) -> list[dict]:
        return [make_revision(hours, make_pitch(1, MAY_1, batter=batter, xba=0.5))]

    append_input_files(
        inbox,
        pitches=[make_pitch(1, MAY_1), make_pitch(2, MAY_2)],
        pitch_revisions=make_reassignment(2, 1),
    )
    batter_days_refresh(spark, inbox, warehouse=warehouse)
    late_pitch = make_pitch(2, MAY_2, 2, xba=0.3, published_at=noon("2020-01-02"))
    append_input_files(
        inbox, pitches=[late_pitch], pitch_revisions=make_reassignment(3, 24)
    )
    batter_days_refresh(spark, inbox, warehouse=warehouse, **options)
    stored_df = Warehouse(spark, warehouse).read("batter_days")
    assert rows(stored_df) == [(MAY_1, 3, 1, 0.5), (MAY_2, 1, 2, 0.3)]


def test_upsert_handles_out_of_order_revisions(spark, tmp_path, warehouse):
    """Each game gets the same three revisions in a different order; the latest is a withdrawal."""
    orders = dict(enumerate(permutations([1, 2, 3])))
    pitches = [make_pitch(game, MAY_1) for game in [*orders, 99]]
    for batch_id in range(3):
        batch = [
            make_revision(
                10 * order[batch_id] + game,
                make_pitch(game, MAY_1),
                withdrawn=order[batch_id] == 3,
            )
            for game, order in orders.items()
        ]
        data_dir = append_input_files(
            tmp_path / str(batch_id), pitches=pitches, pitch_revisions=batch
        )
        stored_df = pitch_store_upsert(spark, data_dir, warehouse=warehouse)
    assert rows(stored_df, "game_pk", "revision_id") == [(99, None)]


def test_upsert_logs_change_counts_and_is_idempotent(
    spark, inbox, warehouse, job_log, stopped_at
):
    revisions = [
        make_revision(1, make_pitch(1, MAY_1, xba=0.5)),
        make_revision(2, make_pitch(2, MAY_1), withdrawn=True),
        make_revision(3, make_pitch(3, MAY_1)),
        make_revision(4, make_pitch(4, MAY_1)),
        make_revision(5, make_pitch(5, MAY_1), withdrawn=True),
    ]
    append_input_files(
        inbox,
        pitches=[make_pitch(1, MAY_1), make_pitch(2, MAY_1)],
        pitch_revisions=revisions,
    )
    with stopped_at(
        files, "write_text", lambda _, path, text: path.endswith("00000002.json")
    ):
        pitch_store_upsert(spark, inbox, warehouse=warehouse)
    for _ in range(2):
        stored_df = pitch_store_upsert(spark, inbox, warehouse=warehouse)
        assert rows(stored_df, "game_pk", "revision_id") == [(1, 1), (3, 3), (4, 4)]
    assert job_log.messages == [
        "Revisions inserted 2 pitches, updated 1 and deleted 1",
        "Revisions inserted 0 pitches, updated 0 and deleted 0",
    ]


def test_overlapping_loads_store_complete_rows_without_duplicates(
    spark, odd_data, warehouse
):
    pitch_store_load(spark, odd_data, warehouse=warehouse, last_day="2020-01-03")
    stored_df = pitch_store_load(spark, odd_data, warehouse=warehouse)
    assert_same_table(
        stored_df.toArrow(), read_pitches(spark, odd_data).distinct().toArrow()
    )
