"""Edge case tests for column expressions."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from chalkline.functions.betting import total_label, payout_from_odds
from chalkline.functions.dates import parse_date, utc_date, utc_hour
from chalkline.functions.names import split_name
from chalkline.functions.numbers import format_rate, has_moved, sorted_array_median
from chalkline.functions.pitch import decode_pitch_order, pitch_order_key
from chalkline.session import local_table


def assert_expression_results(spark, schema: str, expression, cases: dict) -> None:
    inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
    actual = local_table(spark, inputs, schema).select(expression).collect()
    assert dict(zip(cases, (row[0] for row in actual))) == cases


def test_format_rate_rounds_half_to_even(spark):
    cases = {
        (1, 16): "0.062",
        (3, 16): "0.188",
        (1, 80): "0.012",
        (2, 3): "0.667",
        (0, 7): "0.000",
        (9, 4): "2.250",
        (1, 0): None,
    }
    assert_expression_results(spark, "k long, n long", format_rate("k", "n"), cases)


def test_parse_date_accepts_only_valid_dates(spark):
    invalid = [
        "2021-02-29",
        "2021-06",
        "2021-06-04 ",
        "2021-06-04\n",
        "2021-6-4T0",
        "today",
        None,
    ]
    cases = {"2021-6-4": date(2021, 6, 4), "2020-02-29": date(2020, 2, 29)}
    assert_expression_results(
        spark, "text string", parse_date("text"), cases | dict.fromkeys(invalid)
    )


def test_date_and_hour_truncation_use_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    assert_expression_results(
        spark, "at timestamp", utc_date("at"), {before_epoch: date(1969, 12, 31)}
    )
    assert_expression_results(
        spark, "at timestamp", F.unix_seconds(utc_hour("at")), {before_epoch: -3600}
    )


def test_split_name_uses_second_token_as_last_name(spark):
    cases = {
        "Ana Ruiz": "Ruiz",
        "Ana de Leon": "de",
        "Ana  Ruiz": "",
        "Ana": None,
        None: None,
    }
    assert_expression_results(
        spark, "name string", split_name("name")["name_last"], cases
    )


def test_total_label_compares_runs_to_line(spark):
    cases = {(8, 7.5): "over", (8, 8.0): "push", (8, 8.5): "under", (8, None): None}
    assert_expression_results(
        spark, "runs int, line double", total_label("runs", "line"), cases
    )


def test_payout_from_american_odds(spark):
    cases = {120: 1.2, 100: 1.0, -100: 1.0, -125: 0.8, 99: None, 0: None, None: None}
    assert_expression_results(
        spark, "price int", payout_from_odds(F.col("price")), cases
    )


def test_sorted_array_median(spark):
    arrays_df = local_table(
        spark, [([1.0, 2.0, 9.0][:size],) for size in range(4)], "a array<double>"
    )
    assert [row[0] for row in arrays_df.select(sorted_array_median("a")).collect()] == [
        None,
        1.0,
        1.5,
        2.0,
    ]


def test_has_moved_ignores_floating_point_error(spark):
    cases = {
        (0.3, 0.1 + 0.2): False,
        (0.3, 0.301): True,
        (None, 0.3): True,
        (None, None): False,
    }
    assert_expression_results(
        spark, "old double, new double", has_moved(F.col("old"), F.col("new")), cases
    )


def test_pitch_order_key_round_trips_max_int_values(spark):
    cases = {pair: pair for pair in [(1, 1), (2**31 - 1, 2**31 - 1)]}
    decoded = F.struct(*decode_pitch_order(pitch_order_key()))
    assert_expression_results(
        spark, "at_bat_number int, pitch_number int", decoded, cases
    )
