"""Tests that a job killed mid-write, after some tasks have committed, recovers on restart."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from chalkline.jobs import JOBS
from chalkline.sources.readers import read_pitches
from tests.comparing import assert_matches_definition, assert_same_table

# Job name -> (table it appends to, 1-based index of the write to that table that should fail).
INTERRUPTED_WRITE_CASES = {
    "register_load": ("register", 1),
    "register_append": ("register", 2),
    "pitch_store_load": ("pitches", 1),
    "build_all_tables": ("pitches", 1),
    "stream_pitch_ingest": ("pitches", 1),
    "stream_odds_windows": ("live_odds_hours_log", 1),
    "stream_score_reactions": ("live_score_reactions", 1),
}


@pytest.mark.parametrize("name", INTERRUPTED_WRITE_CASES)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd_data, warehouse, monkeypatch, name
):
    (table, fail_on_write), original_write, output_paths = (
        INTERRUPTED_WRITE_CASES[name],
        DataFrameWriter.parquet,
        [],
    )

    def write_and_fail(writer, path):
        """Fail the selected write, leaving each file in both the task and final directories."""
        original_write(writer, path)
        if f"/{table}/" in f"{path}/":
            output_paths.append(Path(urlparse(path).path))
            if len(output_paths) == fail_on_write:
                task_dir = (
                    output_paths[-1]
                    / "_temporary/0/task_202001010000000000_0001_m_000000"
                )
                shutil.copytree(
                    output_paths[-1], task_dir, ignore=shutil.ignore_patterns("_*")
                )
                (output_paths[-1] / "_SUCCESS").unlink()
                raise RuntimeError("killed by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="killed by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        JOBS[name](spark, odd_data, warehouse=warehouse)
    result_df = JOBS[name](spark, odd_data, warehouse=warehouse)
    if name == "pitch_store_load":
        assert_same_table(
            result_df.toArrow(), read_pitches(spark, odd_data).distinct().toArrow()
        )
    else:
        assert_matches_definition(result_df, name, odd_data)
