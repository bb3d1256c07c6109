"""Test generic operators against brute-force results, above and below the hot-key threshold."""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from chalkline.operators import skew
from chalkline.operators.components import connected_components
from chalkline.operators.ordering import (
    latest_per_key,
    with_row_number,
    running_aggregate,
)
from chalkline.operators.pruning import prune_to_dates
from chalkline.operators.ranges import join_day_ranges
from chalkline.operators.skew import SALT, find_hot_keys, salted_join
from chalkline.operators.summaries import Median, summarize
from chalkline.operators.trailing import (
    days_before,
    trailing_distinct,
    trailing_summary,
)
from chalkline.session import local_table
from tests.comparing import sort_rows, rows

pytestmark = pytest.mark.usefixtures("many_tasks")

MEDIAN = Median("value", identity=["id"])


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return skewed ``(key, game_date, id, value)`` rows, about half of them with key 0."""
    rng = Random(7)
    return [
        (
            rng.choice([0, 0, 0, 1, 2, 3]),
            date(2020, 1, 1) + timedelta(rng.choice([0, 1, 2, 5, 6, 7, 8, 30])),
            event_id,
            rng.choice([None, 0.25, 0.2500001, -3.0, 7.0, rng.random(), rng.random()]),
        )
        for event_id in range(300)
    ]


@pytest.fixture
def table(spark, events):
    return local_table(spark, events, "key int, game_date date, id int, value double")


@pytest.fixture(params=["no hot key", "one hot key", "only hot keys"])
def any_skew(request, hot_above):
    if request.param == "one hot key":
        hot_above(125)
    elif request.param != "no hot key":
        hot_above(5)


def count_and_median(values: list) -> tuple:
    non_null_values = [value for value in values if value is not None]
    return len(non_null_values), median(non_null_values) if non_null_values else None


def test_only_hot_keys_are_salted(table, hot_above):
    hot_above(75)
    bucket_sizes = Counter(
        rows(find_hot_keys(table, ["key"]).scatter(table), "key", SALT)
    )
    assert {key for key, salt in bucket_sizes if salt} == {0}
    assert max(bucket_sizes.values()) < 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, table, hot_above, how):
    hot_above(20)
    skewed_df = table.withColumn("key", F.nullif("key", F.lit(3)))
    lookup_df = local_table(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key long, tag string"
    )
    assert rows(salted_join(skewed_df, lookup_df, ["key"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_full_outer_join(table):
    with pytest.raises(ValueError, match="salted copies"):
        salted_join(table, table, ["key"], "full")


def test_range_join_matches_each_row_once_for_any_range_length(
    spark, table, events, any_skew
):
    days = [
        date(1600, 1, 1),
        date(2010, 1, 6),
        date(2020, 1, 6),
        date(2020, 1, 31),
        date.max,
    ]
    ranges = [(key, start, end) for key in (0, 1) for start in days for end in days]
    ranges_df = local_table(spark, ranges, "key int, first_day date, last_day date")
    assert rows(
        join_day_ranges(table, ranges_df, ["key"]), "id", "first_day", "last_day"
    ) == sort_rows(
        (event_id, start, end)
        for key, day, event_id, _ in events
        for range_key, start, end in ranges
        if range_key == key and start <= day <= end
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = local_table(
        spark, [(1, 1, "old"), (1, 2, None), (1, 2, None)], "k int, at int, v string"
    )
    assert rows(latest_per_key(df, ["k"], ["at"])) == [(1, 2, None)]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sum(table, events, any_skew, inclusive):
    expected = []
    for key in range(4):
        ids = [event[2] for event in events if event[0] == key]
        sums = list(accumulate(ids))
        expected += [
            (key, *pair) for pair in zip(ids, sums if inclusive else [None, *sums])
        ]
    input_df = table.withColumn("total", F.col("id"))
    result_df = running_aggregate(
        input_df, ["key"], ["id"], ["total"], inclusive=inclusive
    )
    assert rows(result_df, "key", "id", "total") == sort_rows(expected)


def test_row_number_distributes_hot_key_across_partitions(table, hot_above):
    hot_above(125)
    numbered_df = with_row_number(table, ["key"], [F.desc("id")], "place")
    hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 0"
    )
    ids, row_numbers, partition_ids = zip(*rows(hot_key_df, "id", "place", "task"))
    assert list(row_numbers) == list(range(len(ids), 0, -1))
    assert len(set(partition_ids)) > 1


def test_summarize_deduplicates_rows(table, events, any_skew):
    result_df = summarize(
        table.union(table), ["key"], MEDIAN, {"days": F.col("game_date")}
    )
    assert rows(result_df) == [
        (
            key,
            len({event[1] for event in group}),
            *count_and_median([event[3] for event in group]),
        )
        for key in range(4)
        for group in [[event for event in events if event[0] == key]]
    ]


def test_trailing_summary_aggregates_preceding_days(table, events, any_skew):
    result_df = trailing_summary(
        table.union(table), ["key"], MEDIAN, [1, 6], {"ids": F.col("id")}
    )
    expected = []
    for key, day in {event[:2] for event in events}:
        for window_days in (1, 6):
            values = [
                e[3]
                for e in events
                if e[0] == key and 1 <= (day - e[1]).days <= window_days
            ]
            expected.append(
                (key, day, window_days, len(values), *count_and_median(values))
            )
    assert rows(result_df) == sort_rows(expected)


def test_trailing_distinct(table, events):
    expected = []
    for key, day in {event[:2] for event in events}:
        values = {e[3] for e in events if e[0] == key and 1 <= (day - e[1]).days <= 5}
        expected.append((key, day, len(values - {None})))
    assert rows(
        trailing_distinct(table, ["key"], "value", 5, table, "kinds")
    ) == sort_rows(expected)


def test_trailing_window_rejects_zero_day_lookback():
    with pytest.raises(ValueError, match="at least one day"):
        days_before(["key"], 0)


@pytest.mark.parametrize("count", [0, 10, 5_000])
def test_prune_to_dates_handles_any_number_of_dates(spark, count):
    dates_df = spark.range(6_000).selectExpr(
        "date_from_unix_date(int(id)) AS game_date"
    )
    assert prune_to_dates(dates_df, dates_df.limit(count)).count() == count


def test_finds_all_hot_keys_among_thousands_of_candidates(spark, hot_above):
    hot_above(2)
    keys_df = spark.range(30_000).selectExpr(
        "if(id < 9000, id % 3000, -1 - id % 300) AS key"
    )
    assert len(skew.find_hot_keys(keys_df, ["key"]).pieces) == 300


def test_connected_components_handles_long_chain_star_and_cycles(spark, hot_above):
    hot_above(50)
    chain = Random(3).sample(range(400), 400)
    star_edges = [(2000, leaf) for leaf in range(1000, 1200)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (5000, 5000),
        (6001, 6000),
        (6000, 6001),
    ]
    components_df = connected_components(
        local_table(spark, edges, "node long, other long")
    )
    assert rows(components_df) == [
        *[(node, 0) for node in range(1, 400)],
        *[(node, 1000) for node in [*range(1001, 1200), 2000]],
        (6001, 6000),
    ]
