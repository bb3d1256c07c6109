"""Tests for input readers: schema validation, CSV and Parquet support, and predicate pushdown."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chalkline.plans.feed import scan_pitches, scan_team_game
from chalkline.session import get_checkpoint_dir
from chalkline.sources.readers import read_pitches, read_stream
from chalkline.sources.schemas import SchemaError
from tests.comparing import assert_matches_definition, assert_same_table, rows
from tests.made_up import NAN, append_input_files, make_pitch


@pytest.mark.parametrize(
    "read", [read_pitches, lambda *args: read_stream(*args, "pitches")]
)
def test_schema_error_lists_missing_and_mistyped_columns(spark, odd_data, inbox, read):
    invalid_df = (
        read_pitches(spark, odd_data)
        .drop("batter")
        .withColumn("inning", F.lit("first"))
    )
    invalid_df.limit(1).write.parquet(f"{inbox}/pitches.parquet")
    with pytest.raises(
        SchemaError, match="inning is string, not int; batter is missing"
    ):
        read(spark, inbox)


def test_reader_accepts_narrower_numeric_types_and_timestamp_ntz(
    spark, tmp_path, inbox
):
    original_df = read_pitches(
        spark, append_input_files(tmp_path / "a", pitches=[make_pitch(1, "2019-05-01")])
    )
    utc_timestamp = F.expr("TIMESTAMP_NTZ '2019-05-01 12:00:00'")
    export_df = original_df.withColumns(
        {"batter": F.col("batter").cast("int"), "published_at": utc_timestamp}
    )
    export_df.write.parquet(f"{inbox}/pitches.parquet")
    assert_same_table(read_pitches(spark, inbox).toArrow(), original_df.toArrow())


def test_missing_table_error_includes_filename(spark, inbox):
    with pytest.raises(FileNotFoundError, match="pitches.parquet"):
        read_pitches(spark, inbox)


def test_reader_converts_nan_to_null_and_drops_deprecated_columns(spark, inbox):
    pitches_df = read_pitches(
        spark, append_input_files(inbox, pitches=[make_pitch(1, "2019-05-01", xba=NAN)])
    )
    assert pitches_df.first().estimated_ba_using_speedangle is None
    assert "spin_dir" in pitches_df.columns
    assert not [name for name in pitches_df.columns if "deprecated" in name]


def test_csv_is_read_by_header_with_quotes_and_line_breaks(spark, odd_data, inbox):
    original_df = read_pitches(spark, odd_data).filter("inning = 1").replace("", None)
    writer = original_df.select(*reversed(original_df.columns)).write
    writer.option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    writer.csv(
        f"{inbox}/pitches.csv", header=True, escape='"', ignoreTrailingWhiteSpace=False
    )
    assert_same_table(read_pitches(spark, inbox).toArrow(), original_df.toArrow())


def test_date_range_scan_prunes_partitions_and_columns(spark, data_root, inbox, capsys):
    source_dir = f"{data_root}/sf0.01"
    read_pitches(spark, source_dir).write.partitionBy("game_year").parquet(
        f"{inbox}/pitches.parquet"
    )
    result_df = scan_pitches(
        spark, inbox, first_day="2017-07-04", last_day="2017-08-04"
    )
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*game_year#\d+ >= 2017", plan)
    assert "GreaterThanOrEqual(game_date,2017-07-04)" in plan
    assert "release_speed" not in plan
    assert_matches_definition(result_df, "scan_pitches", source_dir)


def test_scan_team_game_returns_both_doubleheader_games(spark, inbox):
    pitches = [
        make_pitch(1, "2019-05-01"),
        make_pitch(2, "2019-05-01"),
        make_pitch(3, "2019-05-02"),
    ]
    append_input_files(
        inbox, pitches=[*pitches, make_pitch(1, "2019-05-01", 2, inning_topbot="Bot")]
    )
    assert rows(
        scan_team_game(spark, inbox, team="OWL", day="2019-5-1"), "game_pk"
    ) == [(1,), (2,)]
    assert scan_team_game(spark, inbox, team="OWL", day="2019-05-03").isEmpty()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
