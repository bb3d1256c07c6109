"""Test that streaming results are independent of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from chalkline.jobs import JOBS
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.pitches import stream_batter_days, stream_game_totals
from chalkline.streaming.quotes import stream_latest_odds, stream_line_moves
from tests.comparing import assert_matches_definition, rows
from tests.made_up import append_input_files, noon, make_pitch
from tests.odd_league import odd_league

STREAM_INPUTS = {
    "stream_pitch_ingest": ["pitches"],
    "stream_batter_days": ["pitches"],
    "stream_game_totals": ["pitches"],
    "stream_latest_odds": ["odds_quotes"],
    "stream_line_moves": ["odds_quotes"],
    "stream_odds_windows": ["odds_quotes"],
    "stream_score_reactions": ["pitches", "odds_quotes"],
    "stream_lineup_form": ["lineup_cards"],
}


def make_quote(minute: int, line: float) -> dict:
    timestamp = noon("2019-05-01").replace(minute=minute)
    times = dict.fromkeys(["starts_at", "quoted_at", "received_at"], timestamp)
    return {
        "quote_id": minute,
        "game_pk": 1,
        "bookmaker": "northbook",
        "total_line": line,
        **times,
    }


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a job runner that applies the first micro-batch but fails before Spark commits it."""

    def run(job, *args, **kwargs):
        original_maintain = job.__globals__["maintain"]

        def maintain_with_failure(table, stream, apply_batch, *extra_args):
            def apply_and_fail(batch):
                apply_batch(batch)
                raise RuntimeError("stopped by the test")

            return original_maintain(table, stream, apply_and_fail, *extra_args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setitem(job.__globals__, "maintain", maintain_with_failure)
            job(*args, **kwargs)

    return run


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_handles_out_of_order_batches_and_replay(
    spark, inbox, warehouse, stop_before_commit, name
):
    job, tables = JOBS[name], odd_league()
    feeds = {feed: tables.pop(feed) for feed in STREAM_INPUTS[name]}
    batches = [
        {feed: records[offset::3] for feed, records in feeds.items()}
        for offset in range(3)
    ]

    job(spark, append_input_files(inbox, **tables, **batches[0]), warehouse=warehouse)
    stop_before_commit(
        job, spark, append_input_files(inbox, **batches[1]), warehouse=warehouse
    )
    result_df = job(
        spark,
        append_input_files(inbox, **batches[2]),
        warehouse=warehouse,
        files_per_batch=1,
    )
    assert_matches_definition(result_df, name, inbox)


def test_stream_reads_single_file_source(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_definition(
        stream_batter_days(spark, data_dir), "stream_batter_days", data_dir
    )


def test_line_move_is_reassigned_to_late_arriving_quote(spark, inbox, warehouse):
    def run_and_collect_moves() -> list[tuple]:
        return rows(
            stream_line_moves(spark, inbox, warehouse=warehouse), "quote_id", "move"
        )

    Path(inbox, "odds_quotes.parquet").mkdir(parents=True)
    assert run_and_collect_moves() == []
    append_input_files(inbox, odds_quotes=[make_quote(1, 8.0), make_quote(3, 9.0)])
    assert run_and_collect_moves() == [(3, 1.0)]
    append_input_files(inbox, odds_quotes=[make_quote(2, 9.0)])
    assert run_and_collect_moves() == [(2, 1.0)]


def test_corrected_line_applies_to_previously_ingested_pitches(spark, inbox, warehouse):
    def ingest_batch(odds_id: int, line: float, at_bats: list[int]) -> list[tuple]:
        odds_record = {
            "odds_id": odds_id,
            "source_file": "a.csv",
            "game_pk": 1,
            "closeou": line,
        }
        pitches = [
            make_pitch(1, "2019-05-01", at_bat, post_home_score=at_bat)
            for at_bat in at_bats
        ]
        append_input_files(inbox, odds=[odds_record], pitches=pitches)
        return rows(stream_game_totals(spark, inbox, warehouse=warehouse))

    assert ingest_batch(1, 8.5, [1, 2, 3, 4]) == [(1, 1, 4, 8.5, None, None)]
    assert ingest_batch(2, 2.0, [5]) == [(1, 1, 5, 2.0, 3, 1)]


def test_polling_ingests_files_until_query_is_stopped(spark, inbox, warehouse):
    def wait_for_line(line: float) -> None:
        odds_table = Warehouse(spark, warehouse).keyed_table(
            "live_odds_board", ["game_pk", "bookmaker"]
        )
        deadline = time.monotonic() + 90
        while not (
            odds_table.exists() and rows(odds_table.read(), "total_line") == [(line,)]
        ):
            assert time.monotonic() < deadline
            time.sleep(0.3)

    append_input_files(inbox, odds_quotes=[make_quote(1, 8.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_latest_odds, spark, inbox, warehouse=warehouse, poll_seconds=1
        )
        try:
            wait_for_line(8.0)
            append_input_files(inbox, odds_quotes=[make_quote(2, 8.5)])
            wait_for_line(8.5)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert rows(future.result(), "quote_id") == [(2,)]
