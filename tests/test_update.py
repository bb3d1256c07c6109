"""Tests for propagating register releases and pitch corrections to downstream tables."""

from datetime import date

import pytest

from chalkline.models.totals import total_runs_model
from chalkline.plans import update
from chalkline.plans.batters import batter_table
from chalkline.plans.features import game_features
from chalkline.plans.labels import label_totals
from chalkline.plans.register import register_append
from chalkline.plans.update import update_all_tables
from chalkline.sources.warehouse import Warehouse
from tests.comparing import assert_matches_definition, rows
from tests.made_up import append_input_files, noon, make_pitch, make_player

MAY_1, MAY_2, MAY_29, MAY_30, JULY_1 = (
    f"2018-{day}" for day in ("05-01", "05-02", "05-29", "05-30", "07-01")
)


def make_revision(revision_id: int, row: dict, withdrawn: bool = False) -> dict:
    return {
        **row,
        "revision_id": revision_id,
        "revised_at": noon(JULY_1),
        "withdrawn": withdrawn,
    }


@pytest.fixture
def data(inbox):
    """Write inputs where batter 2 registers late, game 1's xBA changes and game 4 is withdrawn."""
    unregistered_players = {"batter": 2, "pitcher": 200}
    stint = {"yearid": 2018, "stint": 1, "teamid": "ELK"}
    return append_input_files(
        inbox,
        player_register=[make_player(1, key_bbref="one")],
        register_updates=[
            {**make_player(2, key_bbref="two"), "released_on": date(2022, 2, 1)}
        ],
        batting_stints=[
            {"playerid": player_id, **stint} for player_id in ("one", "two")
        ],
        odds=[{"odds_id": 1, "source_file": "a.csv", "game_pk": 2, "closeou": 8.5}],
        pitches=[
            make_pitch(1, MAY_1, xba=0.1),
            make_pitch(2, MAY_29),
            make_pitch(3, MAY_30),
            make_pitch(4, JULY_1),
            make_pitch(5, "2018-09-01", **unregistered_players),
        ],
        pitch_revisions=[
            make_revision(1, make_pitch(1, MAY_1, xba=0.7)),
            make_revision(2, make_pitch(4, JULY_1), withdrawn=True),
        ],
    )


def test_update_propagates_to_all_tables_after_interruption(
    spark, data, warehouse, stopped_at
):
    with stopped_at(update, "list_unlined_games"):
        update_all_tables(spark, data, warehouse=warehouse)
    for _ in range(2):
        assert rows(update_all_tables(spark, data, warehouse=warehouse)) == [
            ("batter_table", 4, 1, 1, 1),
            ("game_features", 4, 0, 1, 1),
            ("label_totals", 4, 0, 1, 1),
            ("pitch_store_load", 4, 0, 1, 1),
            ("register_load", 2, 1, 0, 0),
        ]
    store = Warehouse(spark, warehouse)
    labelled_df = spark.table(f"{store.namespace}.labelled_games").filter(
        "away1 IS NOT NULL"
    )
    assert rows(labelled_df, "game_pk", "away1", "label") == [(2, 0.7, "under")]

    # Move one pitch to the next day and insert another missing from the feed. Neither adds a game.
    september_paths = update.feature_table(store).folders(["2018-09-01"])
    moved_pitch = make_pitch(1, MAY_2, xba=0.7)
    new_pitch = make_pitch(9, MAY_2, xba=0.3)
    append_input_files(
        data,
        pitch_revisions=[make_revision(3, moved_pitch), make_revision(4, new_pitch)],
    )
    update_all_tables(spark, data, warehouse=warehouse)
    features_df = store.read("game_features").filter("game_pk < 5")
    assert [
        (str(day), xba) for day, xba in sorted(rows(features_df, "game_date", "away1"))
    ] == [
        (MAY_1, None),
        (MAY_29, 0.5),
        (MAY_30, 0.5),
    ]
    assert update.feature_table(store).folders(["2018-09-01"]) == september_paths != []


def test_incremental_update_matches_corrected_full_rebuild(spark, odd_data, warehouse):
    counts_df = update_all_tables(spark, odd_data, warehouse=warehouse)
    assert_matches_definition(counts_df, "update_all_tables", odd_data)
    updated_df = Warehouse(spark, warehouse).read("labelled_games")
    assert rows(updated_df) == rows(label_totals(spark, odd_data, corrected=True))


def test_features_apply_corrections_only_when_enabled(spark, data):
    for corrected, expected_xba in [(False, 0.1), (True, 0.7)]:
        features_df = game_features(spark, data, game_day=MAY_29, corrected=corrected)
        assert rows(features_df, "away1") == [(expected_xba,)]


def test_training_excludes_withdrawn_game_when_corrections_are_enabled(spark, inbox):
    scores = [{"post_home_score": runs, "post_away_score": 0} for runs in (2, 4, 18)]
    training_pitches = [
        make_pitch(game_pk, MAY_1, **score) for game_pk, score in enumerate(scores, 1)
    ]
    data_dir = append_input_files(
        inbox,
        pitches=[*training_pitches, make_pitch(4, "2019-05-01", **scores[0])],
        pitch_revisions=[make_revision(1, training_pitches[-1], withdrawn=True)],
        odds=[{"odds_id": 1, "source_file": "a.csv", "game_pk": 4, "closeou": 8.5}],
    )
    for corrected, mean in [(False, 8.0), (True, 3.0)]:
        assert rows(
            total_runs_model(spark, data_dir, corrected=corrected), "baseline"
        ) == [(mean,)]


def test_batter_table_includes_player_from_later_release(spark, data, warehouse):
    assert (2,) not in rows(batter_table(spark, data, warehouse=warehouse), "batter")
    register_append(spark, data, warehouse=warehouse)
    assert (2,) in rows(batter_table(spark, data, warehouse=warehouse), "batter")
