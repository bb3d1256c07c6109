"""End-to-end tests for the full build and the CLI."""

from pathlib import Path

import pytest

from chalkline import cli
from chalkline.jobs import JOBS
from chalkline.plans.build import INPUTS, build_all_tables
from chalkline.sources import files
from chalkline.sources.schemas import SchemaError
from chalkline.sources.warehouse import Warehouse
from tests.comparing import assert_matches_definition, rows
from tests.made_up import append_input_files, make_pitch


def test_interrupted_build_resumes_from_incomplete_job(
    spark, odd_data, warehouse, stopped_at, job_log
):
    def get_logged_jobs(prefix: str) -> list[str]:
        return [
            line.split()[1].rstrip(",")
            for line in job_log.messages
            if line.startswith(prefix)
        ]

    with stopped_at(
        files, "write_text", lambda _, path, text: "/game_features/_published" in path
    ):
        build_all_tables(spark, odd_data, warehouse=warehouse)
    for pending_jobs in (["game_features", "label_totals"], []):
        job_log.clear()
        counts = build_all_tables(spark, odd_data, warehouse=warehouse)
        assert get_logged_jobs("Finished") == pending_jobs
        assert len(get_logged_jobs("Skipping")) == 6 - len(pending_jobs)
        assert_matches_definition(counts, "build_all_tables", odd_data)

    store = Warehouse(spark, warehouse)
    assert_matches_definition(store.read("labelled_games"), "label_totals", odd_data)
    unlabelled_df = store.read("labelled_games").filter("label IS NULL")
    assert (
        rows(store.read("games_without_line"), "game_pk")
        == rows(unlabelled_df, "game_pk")
        != []
    )
    assert_matches_definition(store.read("batter_table"), "batter_table", odd_data)


def test_empty_inputs_build_empty_tables_and_rerun_ingests_new_files(
    spark, inbox, warehouse
):
    append_input_files(inbox, **dict.fromkeys(INPUTS, []))
    assert (
        rows(build_all_tables(spark, inbox, warehouse=warehouse), "row_count")
        == [(0,)] * 6
    )
    append_input_files(inbox, pitches=[make_pitch(1, "2019-05-01")])
    assert (
        dict(rows(build_all_tables(spark, inbox, warehouse=warehouse)))["label_totals"]
        == 1
    )


def test_invalid_input_schema_fails_before_any_write(spark, inbox, warehouse):
    append_input_files(inbox, **dict.fromkeys(INPUTS[:-1], []))
    spark.range(1).write.parquet(f"{inbox}/{INPUTS[-1]}.parquet")
    with pytest.raises(SchemaError):
        build_all_tables(spark, inbox, warehouse=warehouse)
    assert not Path(warehouse).exists()


def test_cli_passes_typed_options_and_writes_output(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    append_input_files(
        inbox,
        pitches=[make_pitch(1, "2019-05-01", xba=0.4), make_pitch(2, "2019-05-04")],
    )
    output = str(tmp_path / "result")
    cli.main(
        [
            "form_lookback_sweep",
            "--data",
            inbox,
            "--output",
            output,
            "--lookbacks",
            "2",
            "3",
        ]
    )
    last_day_df = spark.read.parquet(output).filter(
        "role = 'batter' AND game_date = '2019-05-04'"
    )
    assert rows(last_day_df, "lookback_days", "xba") == [(2, None), (3, 0.4)]


def test_cli_help_and_readme_list_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    help_text = cli.build_parser().format_help()
    assert [name for name in JOBS if f"  {name} " not in help_text] == []
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
