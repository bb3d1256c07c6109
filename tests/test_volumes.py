"""Tests that loads and merges shuffle only the necessary rows, not the whole feed."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from chalkline import session
from chalkline.functions.pitch import PITCH_KEY
from chalkline.operators import membership
from chalkline.plans.build import INPUTS, build_all_tables
from chalkline.plans.pitch_store import pitch_store_load, pitch_store_upsert
from chalkline.plans.update import (
    count_changes,
    count_sparse_changes,
    update_all_tables,
)
from chalkline.session import SPLIT_SETTING, local_table
from chalkline.sources import tables
from chalkline.sources.readers import read_pitches
from chalkline.sources.tables import AppendTable, KeyedTable
from chalkline.streaming.pitches import stream_pitch_ingest
from tests.comparing import assert_matches_definition, assert_same_table, rows
from tests.made_up import append_input_files, incompressible_text, noon, make_pitch

PITCHES, TEXT_BYTES = 1_000, 4_000
FEED_BYTES = PITCHES * TEXT_BYTES


def make_large_feed(column: str, start: int = 0) -> list[dict]:
    """Generate pitches with long incompressible text in ``column``, duplicating 1% of them."""
    feed = [
        make_pitch(
            index // 100,
            "2019-05-01",
            index % 100,
            **{column: incompressible_text(index, TEXT_BYTES)},
        )
        for index in range(start, start + PITCHES)
    ]
    return feed + feed[::100]


def test_load_shuffles_only_duplicate_and_existing_pitches(
    spark, tmp_path, shuffled_bytes
):
    original_split_size = spark.conf.get(SPLIT_SETTING)
    warehouse = str(tmp_path / "warehouse")
    for start in (0, PITCHES - 10):
        input_dir = append_input_files(
            tmp_path / str(start), pitches=make_large_feed("des", start)
        )
        cumulative_dir = append_input_files(
            tmp_path / "all", pitches=make_large_feed("des", start)
        )
        stored_df, shuffle_size = shuffled_bytes(
            pitch_store_load, spark, input_dir, warehouse=warehouse
        )
        assert_same_table(
            stored_df.toArrow(),
            read_pitches(spark, cumulative_dir).distinct().toArrow(),
        )
        assert 0 < shuffle_size < FEED_BYTES / 5
    assert spark.conf.get(SPLIT_SETTING) == original_split_size


@pytest.mark.parametrize("words", [1, 1_000])
def test_load_is_exact_with_null_keys_and_saturated_filter(
    spark, inbox, monkeypatch, words
):
    monkeypatch.setattr(membership, "MOST_WORDS", words)
    feed = [make_pitch(game, "2019-05-01") for game in [None, *range(400)]]
    stored_df = pitch_store_load(
        spark, append_input_files(inbox, pitches=feed + feed[::2])
    )
    assert_same_table(
        stored_df.toArrow(), read_pitches(spark, inbox).distinct().toArrow()
    )


def test_stream_reads_small_splits_and_shuffles_only_duplicates(
    spark, inbox, shuffled_bytes, monkeypatch
):
    partition_counts = []
    original_append = AppendTable.append_new

    def record_partition_count(table, batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        original_append(table, batch_df)

    monkeypatch.setattr(AppendTable, "append_new", record_partition_count)
    monkeypatch.setattr(session, "SMALL_SPLIT_BYTES", FEED_BYTES // 4)
    input_dir = append_input_files(inbox, pitches=make_large_feed("des"))
    stored_df, shuffle_size = shuffled_bytes(stream_pitch_ingest, spark, input_dir)
    assert_matches_definition(stored_df, "stream_pitch_ingest", input_dir)
    assert 0 < shuffle_size < FEED_BYTES / 5
    assert min(partition_counts) >= 4


def test_build_shuffles_full_rows_only_for_duplicates(spark, inbox, shuffled_bytes):
    input_dir = append_input_files(
        inbox, **{**dict.fromkeys(INPUTS, []), "pitches": make_large_feed("des")}
    )
    counts_df, shuffle_size = shuffled_bytes(build_all_tables, spark, input_dir)
    assert_matches_definition(counts_df, "build_all_tables", input_dir)
    assert 0 < shuffle_size < FEED_BYTES / 5


@pytest.fixture
def many_keys(spark, monkeypatch):
    """Force the large-table code paths by disabling key broadcasts and file compaction."""
    monkeypatch.setattr(tables, "FEWEST_ROWS_PER_FILE", 0)
    monkeypatch.setattr(membership, "FEW_KEYS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("words", [1, 1_000])
def test_semi_join_matches_native_semi_join(spark, many_keys, monkeypatch, words):
    monkeypatch.setattr(membership, "MOST_WORDS", words)
    df = local_table(
        spark, [("a", key) for key in [None, *range(300)] * 2], "note string, id long"
    )
    keys_df = local_table(
        spark, [(key,) for key in [None, 3, *range(0, 400, 3)]], "id int"
    )
    assert rows(membership.semi_join(df, keys_df)) == rows(
        df.join(keys_df, "id", "semi"), "note", "id"
    )


@pytest.mark.parametrize("partition_by", [None, "id"])
def test_replace_part_replaces_matching_rows_and_preserves_others(
    spark, warehouse, many_keys, partition_by
):
    def make_notes_df(note, ids):
        return local_table(spark, [(note, key) for key in ids], "note string, id int")

    table = KeyedTable(spark, warehouse, ["id"], partition_by)
    table.merge(
        make_notes_df(None, [None, 1, 2]).union(make_notes_df("old", [3, 4])),
        from_scan=True,
    )
    table.replace_part(
        make_notes_df("new", [2, 3]), make_notes_df("old", [0]).select("note")
    )
    assert set(rows(table.read())) == {(None, None), (None, 1), ("new", 2), ("new", 3)}
    table.replace_part(make_notes_df("newer", [3]), F.col("note") == "new")
    assert rows(table.read()) == [(None, None), (None, 1), ("newer", 3)]


def test_merge_shuffles_only_duplicate_and_revised_pitches(
    spark, inbox, many_keys, shuffled_bytes
):
    revision_fields = {"revised_at": noon("2019-05-02"), "withdrawn": False}
    revisions = [
        make_pitch(game, "2019-05-01", revision_id=game, **revision_fields)
        for game in (1, 2, 99)
    ]
    input_dir = append_input_files(
        inbox, pitches=make_large_feed("events"), pitch_revisions=revisions
    )
    stored_df, shuffle_size = shuffled_bytes(pitch_store_upsert, spark, input_dir)
    assert_matches_definition(stored_df, "pitch_store_upsert", input_dir)
    assert 0 < shuffle_size < FEED_BYTES / 5


def test_update_joins_only_pitches_in_changed_groups(
    spark, inbox, many_keys, shuffled_bytes
):
    revision = make_pitch(
        1, "2019-05-01", revision_id=1, revised_at=noon("2019-05-02"), withdrawn=False
    )
    empty_inputs = dict.fromkeys(
        ["player_register", "register_updates", "batting_stints", "odds"], []
    )
    input_dir = append_input_files(
        inbox,
        pitches=make_large_feed("events"),
        pitch_revisions=[revision],
        **empty_inputs,
    )
    counts, shuffle_size = shuffled_bytes(
        lambda: rows(update_all_tables(spark, input_dir))
    )
    assert ("pitch_store_load", PITCHES, 0, 1, 0) in counts
    assert 0 < shuffle_size < FEED_BYTES / 5


def make_interleaved_feed(column: str) -> list[dict]:
    """Generate a feed like :func:`make_large_feed`, with rows interleaved across five months."""
    feed = [
        make_pitch(
            game,
            f"2019-0{4 + game % 5}-01",
            at_bat,
            **{column: incompressible_text(index, TEXT_BYTES)},
        )
        for index, (at_bat, game) in enumerate(product(range(PITCHES // 10), range(10)))
    ]
    return feed + feed[::100]


@pytest.mark.parametrize("job", [build_all_tables, stream_pitch_ingest])
def test_write_exceeding_sort_buffer_does_not_spill_pitches(
    spark, inbox, spilled_bytes, job
):
    input_dir = append_input_files(
        inbox, **{**dict.fromkeys(INPUTS, []), "pitches": make_interleaved_feed("des")}
    )
    result_df, spill_size = spilled_bytes(job, spark, input_dir)
    assert_matches_definition(result_df, job.__name__, input_dir)
    assert spill_size < FEED_BYTES / 5


def test_merge_does_not_spill_copied_pitches(spark, inbox, many_keys, spilled_bytes):
    revision_fields = {"revised_at": noon("2019-09-01"), "withdrawn": False}
    revisions = [
        make_pitch(n, f"2019-0{4 + n}-01", revision_id=n, **revision_fields)
        for n in range(5)
    ]
    input_dir = append_input_files(
        inbox, pitches=make_interleaved_feed("events"), pitch_revisions=revisions
    )
    stored_df, spill_size = spilled_bytes(pitch_store_upsert, spark, input_dir)
    assert_matches_definition(stored_df, "pitch_store_upsert", input_dir)
    assert spill_size < FEED_BYTES / 5


@pytest.mark.parametrize("open_files", [2, 10])
def test_append_partitions_by_month_regardless_of_open_file_limit(
    spark, inbox, warehouse, monkeypatch, open_files
):
    monkeypatch.setattr(session, "MOST_OPEN_FILES", open_files)
    feed_df = read_pitches(
        spark, append_input_files(inbox, pitches=make_interleaved_feed("des"))
    )
    table = AppendTable(spark, warehouse, PITCH_KEY, "game_date")
    table.append_new(feed_df)
    assert_same_table(table.read().toArrow(), feed_df.distinct().toArrow())
    may_partition_df = table.read(table.folders(["2019-05-01"]))
    expected_df = feed_df.filter("month(game_date) = 5")
    assert set(rows(may_partition_df, *PITCH_KEY)) == set(rows(expected_df, *PITCH_KEY))
    assert spark.conf.get(session.OPEN_FILES_SETTING) == "0"


def test_checksum_diff_detects_all_changes(spark):
    def make_snapshot(*changed_rows):
        unchanged_rows = [(game, 1, "x", "y", 0.5) for game in range(10, 200)]
        schema = "g int, n int, a string, b string, x double"
        return local_table(spark, [*unchanged_rows, *changed_rows], schema)

    before_df = make_snapshot(
        (1, 1, "x", None, 0.5),
        (2, 1, "x", "y", 0.1),
        (2, 2, "x", "y", 0.2),
        (3, 1, "x", "y", 0.5),
        (4, 1, "x", "y", 0.5),
    )
    after_df = make_snapshot(
        (1, 1, None, "x", 0.5),
        (2, 1, "x", "y", 0.2),
        (2, 2, "x", "y", 0.1),
        (3, 1, "x", "y", 0.5 + 1e-12),
        (4, 2, "x", "y", 0.5),
    )
    counts_df = count_sparse_changes(before_df, after_df, ["g", "n"], ["g"])
    assert (
        rows(counts_df)
        == rows(count_changes(before_df, after_df, ["g", "n"]))
        == [(195, 1, 3, 1)]
    )
