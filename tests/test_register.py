"""Tests for the initial player register load and incremental releases."""

from datetime import date

import pytest

from chalkline.plans import register
from chalkline.plans.register import register_append, register_load, register_upsert
from chalkline.sources.warehouse import Warehouse
from tests.comparing import rows
from tests.made_up import NAN, append_input_files, make_player

FEBRUARY = date(2022, 2, 1)
APRIL = date(2022, 4, 1)


@pytest.fixture
def data(inbox):
    initial_players = [
        make_player(1, key_fangraphs=10, mlb_played_first=NAN),
        make_player(1, key_fangraphs=10),
        make_player(2),
        make_player(3, "Eva Cole"),
        make_player(3, "Eva Cole "),
        make_player(4, key_fangraphs=-1),
        make_player(-1),
        make_player(None),
    ]
    releases = {
        FEBRUARY: [
            make_player(1, "Ana Soto"),
            make_player(2),
            make_player(3, "Eva Cole"),
            make_player(5, "Ida A"),
        ],
        APRIL: [
            make_player(1, "Ana Vega"),
            make_player(6, "Ivy A"),
            make_player(6, "Ivy B"),
        ],
    }
    updates = [
        {**row, "released_on": day}
        for day, release in releases.items()
        for row in release
    ]
    return append_input_files(
        inbox, player_register=initial_players, register_updates=updates
    )


def test_load_quarantines_conflicting_keys_and_is_idempotent(
    spark, data, warehouse, job_log
):
    for _ in range(2):
        register_load(spark, data, warehouse=warehouse, table="league_office.players")
        assert rows(spark.table("league_office.players"), "key_mlbam") == [(1,), (2,)]
    quarantine_df = Warehouse(spark, warehouse).read("register_quarantine")
    assert rows(quarantine_df, "key_mlbam", "name_last") == [(3, "Cole"), (3, "Cole ")]
    assert "league_office.players holds 2 players" in job_log.text


def test_load_recovers_rows_after_catalog_entry_is_dropped(
    spark, data, tmp_path, warehouse
):
    register_load(spark, data, warehouse=warehouse, table="forgetful.players")
    spark.sql("DROP TABLE forgetful.players")
    new_data_dir = append_input_files(
        tmp_path / "later",
        player_register=[make_player(2, "Ida Other"), make_player(7)],
    )
    reloaded_df = register_load(
        spark, new_data_dir, warehouse=warehouse, table="forgetful.players"
    )
    assert rows(reloaded_df, "key_mlbam", "name_last") == [
        (1, "Ruiz"),
        (2, "Ruiz"),
        (7, "Ruiz"),
    ]


def test_append_preserves_existing_target_rows_regardless_of_column_order(
    spark, data, tmp_path
):
    spark.sql("CREATE NAMESPACE earlier")
    existing_df = register.scan_register(
        spark, append_input_files(tmp_path, player_register=[make_player(2, "Ida Old")])
    )
    existing_df.select(*reversed(existing_df.columns)).write.saveAsTable(
        "earlier.players"
    )
    stored_df = register_append(spark, data, table="earlier.players")
    assert stored_df.columns == [*existing_df.columns, "added_on"]
    names = rows(spark.table("earlier.players"), "key_mlbam", "name_last")
    assert names == [(1, "Ruiz"), (2, "Old"), (3, "Cole"), (5, "A")]


def test_named_table_uses_persistent_storage(spark, data):
    stored_df = register_load(spark, data, table="lasting.players")
    assert all("/lasting.db/players/" in path for path in stored_df.inputFiles())


def test_append_does_not_update_existing_players(
    spark, data, warehouse, stopped_at, job_log
):
    with stopped_at(
        register, "append_release", lambda _, release: release.released_on == APRIL
    ):
        register_append(spark, data, warehouse=warehouse)
    stored_df = register_append(spark, data, warehouse=warehouse)
    assert rows(stored_df, "key_mlbam", "name_last", "added_on") == [
        (1, "Ruiz", None),
        (2, "Ruiz", None),
        (3, "Cole", FEBRUARY),
        (5, "A", FEBRUARY),
    ]
    assert "2022-02-01: 2 added, 2 skipped, 0 rejected" in job_log.text
    assert "2022-04-01: 0 added, 1 skipped, 2 rejected" in job_log.text


def test_upsert_resumes_between_releases_and_is_idempotent(
    spark, data, warehouse, stopped_at
):
    columns = ["key_mlbam", "name_last", "key_fangraphs", "versions", "changed_on"]
    other_players = [
        (2, "Ruiz", None, 1, None),
        (3, "Cole", None, 1, FEBRUARY),
        (5, "A", None, 1, FEBRUARY),
    ]
    with stopped_at(
        register, "merge_release", lambda _, release: release.released_on == APRIL
    ):
        register_upsert(spark, data, warehouse=warehouse)
    partial_df = Warehouse(spark, warehouse).read("register")
    assert rows(partial_df, *columns) == [
        (1, "Soto", None, 2, FEBRUARY),
        *other_players,
    ]
    for _ in range(2):
        final_df = register_upsert(spark, data, warehouse=warehouse)
        assert rows(final_df, *columns) == [(1, "Vega", None, 3, APRIL), *other_players]
