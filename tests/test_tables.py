"""Tests for warehouse tables: upserts, idempotent appends and interrupted writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chalkline.session import local_table
from chalkline.sources import files
from chalkline.sources.tables import KeyViolation, check_key
from chalkline.sources.warehouse import Warehouse
from tests.comparing import rows

MAY = date(2019, 5, 1)
JUNE = date(2019, 6, 1)
NEXT_MAY = date(2020, 5, 1)


@pytest.fixture
def store(spark, warehouse):
    return Warehouse(spark, warehouse)


@pytest.fixture
def table(store):
    return store.keyed_table("notes", ["id"], "game_date")


@pytest.fixture
def notes(spark):
    return lambda *records: local_table(
        spark, records, "id int, game_date date, note string"
    )


def test_merge_keeps_latest_row_per_key_across_seasons(table, notes):
    table.merge(notes((1, MAY, "a"), (2, MAY, "b")))
    table.merge(notes((1, JUNE, "c"), (3, JUNE, "d")))
    table.merge(notes((1, NEXT_MAY, None)).select("note", "game_date", "id"))
    assert rows(table.read()) == [(1, NEXT_MAY, None), (2, MAY, "b"), (3, JUNE, "d")]
    assert rows(table.matching(notes((0, MAY, "")).select("game_date"))) == [
        (2, MAY, "b")
    ]


def test_replace_part_overwrites_matching_rows_and_preserves_other_partitions(
    table, notes
):
    table.replace(notes((1, MAY, "a"), (2, MAY, None), (3, MAY, "c"), (4, JUNE, "d")))
    june_paths = table.folders([str(JUNE)])
    table.replace_part(notes((2, MAY, None), (3, MAY, "x")), F.col("game_date") == MAY)
    assert rows(table.read()) == [(2, MAY, None), (3, MAY, "x"), (4, JUNE, "d")]
    assert table.folders([str(JUNE)]) == june_paths != []
    table.merge(notes((1, MAY, "back")))
    assert table.read().count() == 4


def test_reads_have_snapshot_isolation(table, notes):
    snapshot_df = table.replace(notes((1, MAY, "a")))
    table.replace(notes())
    assert rows(snapshot_df) == [(1, MAY, "a")]
    assert table.read().isEmpty() and table.read().columns == snapshot_df.columns


@pytest.mark.parametrize("write", ["replace", "merge"])
def test_interrupted_write_is_not_committed(table, notes, stopped_at, write):
    table.replace(notes((1, MAY, "a")))
    with stopped_at(files, "write_text"):
        getattr(table, write)(notes((1, MAY, "lost")))
    table.merge(notes((2, MAY, "b")))
    assert rows(table.read()) == [(1, MAY, "a"), (2, MAY, "b")]


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_failed_key_validation_preserves_existing_table(table, notes, ids):
    table.replace(notes((9, MAY, "a")))
    with pytest.raises(KeyViolation):
        table.replace(
            notes(*[(i, MAY, "") for i in ids]), lambda df: check_key(df, ["id"])
        )
    assert rows(table.read(), "id") == [(9,)]


def test_append_table_skips_existing_keys_and_writes_plain_parquet(spark, store, notes):
    table = store.append_table("log", ["id"], "game_date")
    table.append_new(notes())
    table.append_new(notes((1, MAY, "a")))
    table.append_new(
        notes((1, MAY, "a"), (2, NEXT_MAY, "b")).select("note", "id", "game_date")
    )
    assert rows(table.read()) == [(1, MAY, "a"), (2, NEXT_MAY, "b")]
    assert rows(spark.read.parquet(*table.folders())) == rows(table.read())


@pytest.mark.parametrize("partition_by", [None, "id", "game_date"])
def test_catalog_reflects_writes_with_special_chars_in_path(
    spark, tmp_path, notes, partition_by
):
    table = Warehouse(spark, str(tmp_path / "it's here")).keyed_table(
        "t", ["id"], partition_by
    )
    table.replace(notes())
    assert rows(spark.table(table.name), "id", "game_date", "note") == []
    table.merge(notes((1, MAY, "a"), (2, MAY, "b")))
    assert spark.table(table.name).count() == 2
    table.merge(notes((2, JUNE, "c"), (3, None, "d")).select("note", "id", "game_date"))
    assert rows(spark.table(table.name)) == [
        (1, MAY, "a"),
        (2, JUNE, "c"),
        (3, None, "d"),
    ]
    assert list(Path(tmp_path, "it's here", "t").rglob("*.parquet"))


def test_lookup_and_merge_prune_partitions(store, notes):
    table = store.keyed_table("notes", ["id"], "id")
    table.replace(notes(*[(note_id, MAY, "a") for note_id in range(500)]))
    assert len(table.folders()) == 16
    assert len(table.near(notes((7, MAY, ""))).inputFiles()) == 1
    original_paths = set(table.folders())
    table.merge(notes((7, MAY, "b")))
    assert len(original_paths - set(table.folders())) == 1


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError, match="No table"):
        store.read("absent")


def test_documents_are_versioned(store):
    with pytest.raises(FileNotFoundError):
        store.load_document("models/m")
    store.save_document("models/m", {"weight": 1})
    store.save_document("models/m", {"weight": 0.1 + 0.2, "name": "Núñez"})
    assert store.load_document("models/m") == {"weight": 0.1 + 0.2, "name": "Núñez"}
