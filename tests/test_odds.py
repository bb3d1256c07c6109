"""Tests for odds ingestion, game labels and bet grading."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from chalkline.plans.backtest import daily_ledger, grade_bets
from chalkline.plans.labels import label_table, store_labels
from chalkline.plans.odds import ingest_odds, match_odds_to_games
from chalkline.session import local_table
from chalkline.sources.schemas import SchemaError
from chalkline.sources.tables import KeyViolation
from chalkline.sources.warehouse import Warehouse
from tests.comparing import rows
from tests.made_up import append_input_files, make_pitch

SHEET_HEADER = "odds_id,game_pk,game_date,home_team,away_team"


def write_sheet(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


def test_ingest_normalizes_headers_across_csv_and_parquet(spark, tmp_path, inbox):
    sheets_dir = tmp_path / "season sheets"
    write_sheet(
        sheets_dir / "a+b" / "odds 2018.csv",
        f"{SHEET_HEADER},OpenOU,CloseOU,Remark",
        '1,11,2018-05-13,OWL,ELK,8.5,9,"wet, windy"',
        ",,,,,,,",
    )
    write_sheet(
        sheets_dir / "odds_2019.csv",
        f"Close OU,Open OU,over_price,{SHEET_HEADER}",
        "7.5,NaN,-110,2,12,2019-05-13,OWL,ELK",
    )
    game = {"game_date": date(2020, 5, 13), "home_team": "OWL", "away_team": "ELK"}
    record = {"odds_id": 3, "Open OU": 6.0, "Close OU": 6.5, **game}
    pq.write_table(pa.Table.from_pylist([record]), sheets_dir / "odds_2020.parquet")

    odds_df = ingest_odds(spark, inbox, sheets=str(sheets_dir))
    assert rows(
        odds_df, "odds_id", "season", "open_ou", "close_ou", "over_price", "status"
    ) == [
        (1, 2018, 8.5, 9.0, None, "current"),
        (2, 2019, None, 7.5, -110, "current"),
        (3, 2020, 6.0, 6.5, None, "no_game"),
    ]


def test_ingest_rejects_csv_missing_closing_line_column(spark, tmp_path, inbox):
    write_sheet(
        tmp_path / "sheets" / "odds_2018.csv", f"{SHEET_HEADER},OpenOU", "1,1,,,,8"
    )
    with pytest.raises(SchemaError, match="odds_2018.csv"):
        ingest_odds(spark, inbox, sheets=str(tmp_path / "sheets"))


def test_ingest_rejects_parquet_missing_closing_line_column(spark, tmp_path, inbox):
    record = {
        "odds_id": 1,
        "game_date": date(2020, 5, 13),
        "home_team": "OWL",
        "away_team": "ELK",
    }
    pq.write_table(
        pa.Table.from_pylist([{**record, "OpenOU": 8.0}]),
        tmp_path / "odds_2020.parquet",
    )
    with pytest.raises(SchemaError, match="odds_2020.parquet"):
        ingest_odds(spark, inbox, sheets=str(tmp_path))


def test_ingest_supports_wide_csv(spark, tmp_path, inbox):
    extra_columns = "remark," * 200
    header = f"{extra_columns}{SHEET_HEADER},OpenOU,CloseOU"
    row = f"{extra_columns}1,1,,,,8,9"
    write_sheet(tmp_path / "odds_2018.csv", header, row)
    assert rows(ingest_odds(spark, inbox, sheets=str(tmp_path)), "close_ou") == [(9.0,)]


@pytest.mark.parametrize("write", [pq.write_table, pyarrow.csv.write_csv])
def test_ingest_from_exported_sheets_matches_source_table(
    spark, data_root, tmp_path, write
):
    data_dir = f"{data_root}/sf0.01"
    suffix = ".parquet" if write is pq.write_table else ".csv"
    odds = pq.read_table(f"{data_dir}/odds.parquet")
    for source_file in odds["source_file"].unique().to_pylist():
        (tmp_path / source_file).parent.mkdir(parents=True, exist_ok=True)
        sheet = odds.filter(pc.field("source_file") == source_file).drop_columns(
            "source_file"
        )
        write(sheet, (tmp_path / source_file).with_suffix(suffix))
    sheets_df = ingest_odds(spark, data_dir, sheets=str(tmp_path))
    assert rows(sheets_df) == rows(ingest_odds(spark, data_dir))


def test_ingest_rejects_duplicate_ids_across_sheets(spark, tmp_path, inbox):
    for filename in ("odds_2018.csv", "odds_2019.csv"):
        write_sheet(
            tmp_path / "sheets" / filename,
            f"{SHEET_HEADER},OpenOU,CloseOU",
            "1,1,,,,8,9",
        )
    with pytest.raises(KeyViolation):
        ingest_odds(spark, inbox, sheets=str(tmp_path / "sheets"))


def test_reload_replaces_sheet_and_restores_superseded_rows(spark, tmp_path, warehouse):
    def ingest_batch(batch_id: str, *records: tuple) -> list[tuple]:
        columns = ["odds_id", "source_file", "game_pk", "closeou"]
        data_dir = append_input_files(
            tmp_path / batch_id, odds=[dict(zip(columns, record)) for record in records]
        )
        return rows(
            ingest_odds(spark, data_dir, warehouse=warehouse),
            "odds_id",
            "close_ou",
            "status",
        )

    initial_rows = ingest_batch(
        "1", (1, "a.csv", 7, 8.0), (2, "a.csv", 8, 8.0), (3, "b.csv", 7, 9.0)
    )
    assert initial_rows == [
        (1, 8.0, "superseded"),
        (2, 8.0, "current"),
        (3, 9.0, "current"),
    ]
    for batch_id in "23":
        reloaded_rows = ingest_batch(batch_id, (4, "b.csv", 8, None))
        assert reloaded_rows == [
            (1, 8.0, "current"),
            (2, 8.0, "superseded"),
            (4, None, "no_line"),
        ]


def test_doubleheader_odds_are_flagged_for_manual_review(spark, inbox, warehouse):
    days = [date(2019, 5, day) for day in (1, 2, 3)]
    common_fields = {"source_file": "a.csv", "home_team": " owl", "away_team": "Elk "}
    append_input_files(
        inbox,
        pitches=[
            make_pitch(1, days[0]),
            make_pitch(2, days[1]),
            make_pitch(3, days[1]),
        ],
        odds=[
            {"odds_id": odds_id, "game_date": day, **common_fields}
            for odds_id, day in enumerate(days)
        ],
    )
    assert rows(match_odds_to_games(spark, inbox, warehouse=warehouse))[0] == (
        0,
        1,
        1,
        "matched",
    )
    review_df = Warehouse(spark, warehouse).read("doubtful_odds")
    assert rows(review_df, "game_date", "status") == [
        (days[1], "ambiguous"),
        (days[2], "unmatched"),
    ]


@pytest.mark.parametrize("labelled_games", [[1], [1, 1, 2]])
def test_labels_with_missing_or_duplicate_games_are_not_published(
    spark, warehouse, labelled_games
):
    def make_games_df(game_pks: list[int]):
        records = [(game_pk, date(2019, 5, 1), 8.0) for game_pk in game_pks]
        return local_table(
            spark, records, "game_pk long, game_date date, close_ou double"
        )

    store = Warehouse(spark, warehouse)
    with pytest.raises(KeyViolation):
        store_labels(store, make_games_df(labelled_games), make_games_df([1, 2]))
    assert not label_table(store).exists()


def test_daily_ledger_counts_initial_loss_as_drawdown(spark):
    games = [
        (date(2019, 5, 1), 9.0, 8.0, "under", 150, -125),
        (date(2019, 5, 2), 9.0, 8.0, "over", 150, -125),
        (date(2019, 5, 2), 7.0, 8.0, "under", 150, -200),
        (date(2019, 5, 2), 7.0, 8.0, "push", 150, -125),
        (date(2019, 5, 3), 8.0, 8.0, "over", 150, -125),
        (date(2019, 5, 3), 9.0, 8.0, "over", 0, -125),
        (date(2020, 5, 1), 7.0, 8.0, "over", 150, -125),
    ]
    schema = """
        game_date date, forecast double, close_ou double, label string,
        over_price int, under_price int
    """
    bets_df = grade_bets(local_table(spark, games, schema), "forecast").dropna(
        subset=["bet"]
    )
    assert rows(daily_ledger(bets_df)) == [
        (date(2019, 5, 1), 1, 0, 1, 0, -1.0, -1.0, 1.0),
        (date(2019, 5, 2), 3, 2, 0, 1, 2.0, 1.0, 0.0),
        (date(2020, 5, 1), 1, 0, 1, 0, -1.0, 0.0, 1.0),
    ]
