"""Trailing window aggregates over the days before each ``game_date``, excluding the day itself.

Joining every day to its raw history would duplicate each row once per lookback day. These
operators pre-aggregate to one row per key and day, so the number of rows in a window is bounded by
the number of calendar days.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chalkline.operators.ordering import running_aggregate
from chalkline.operators.skew import HotKeys, find_hot_keys
from chalkline.operators.summaries import (
    Median,
    distinct_counts_in_memory,
    distinct_counts_by_shuffle,
    contains_median,
)
from chalkline.session import materialize

DAY = "game_date"
LOOKBACK = "lookback_days"

# Number of histogram buckets between 0 and 1 used to locate a hot key's median. Out-of-range values
# go to underflow and overflow buckets, which affects performance but not correctness.
BANDS = 64


def days_before(keys: Sequence[str], days: int | None) -> WindowSpec:
    """Return a window over the ``days`` days before the current one; ``None`` is unbounded."""
    if days is not None and days < 1:
        raise ValueError(f"A look-back must be at least one day long, not {days}.")
    start = Window.unboundedPreceding if days is None else -days
    return Window.partitionBy(*keys).orderBy(F.unix_date(DAY)).rangeBetween(start, -1)


def trailing_sums(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], days: int | None
) -> DataFrame:
    """Sum ``columns`` over the trailing window per key and day; null if the window is empty."""
    daily = df.groupBy(*keys, DAY).agg(*[F.sum(name).alias(name) for name in columns])
    return daily.withColumns(
        {name: F.sum(name).over(days_before(keys, days)) for name in columns}
    )


def trailing_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    days: int,
    targets: DataFrame,
    name: str,
) -> DataFrame:
    """Compute the trailing distinct count of ``value_col`` for each key and day in ``targets``.

    An occurrence counts from the next day until it expires or a later one supersedes it. The result
    is a running sum of the +1 and -1 deltas at those boundaries, so no set of values is collected.
    """
    occurrences = df.select(*keys, value_col, DAY).dropna(subset=[value_col]).distinct()
    next_occurrence = F.lead(DAY).over(
        Window.partitionBy(*keys, value_col).orderBy(DAY)
    )
    spans = occurrences.withColumn(
        "_until", F.least(F.date_add(DAY, days), next_occurrence)
    )
    increment = F.struct(F.date_add(DAY, 1).alias(DAY), F.lit(1).alias(name))
    decrement = F.struct(F.date_add("_until", 1).alias(DAY), F.lit(-1).alias(name))
    deltas = spans.select(*keys, F.inline(F.array(increment, decrement)))
    target_days = targets.select(*keys, DAY, F.lit(0).alias(name))
    daily = (
        deltas.unionByName(target_days)
        .groupBy(*keys, DAY)
        .agg(F.sum(name).alias(name), F.bool_or(F.col(name) == 0).alias("_asked"))
    )
    counts = daily.withColumn(
        name, F.sum(name).over(Window.partitionBy(*keys).orderBy(DAY))
    )
    return counts.filter("_asked").drop("_asked")


def trailing_summary(
    df: DataFrame,
    keys: Sequence[str],
    median: Median,
    lookbacks: Sequence[int],
    daily_distinct: Mapping[str, Column] | None = None,
    *,
    every_day: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the exact median of all values in the trailing window per key, day and lookback.

    ``daily_distinct`` defines additional distinct counts, computed per day and summed over the
    lookback. To include a day with no data, add a row that is null except for its key and day.
    ``every_day`` adds all calendar days whose lookback window is non-empty.
    """
    exprs = daily_distinct or {}

    def agg_windows(rows: DataFrame, counts: list[Column], items: Column) -> DataFrame:
        daily = rows.groupBy(*keys, DAY).agg(*counts, items.alias("_items"))
        if every_day:
            daily = _fill_calendar(daily, keys, max(lookbacks))
        return _aggregate_trailing_days(daily, keys, list(exprs), lookbacks)

    def agg_regular_keys(rows: DataFrame) -> DataFrame:
        windows = agg_windows(rows, distinct_counts_in_memory(exprs), median.gather())
        return median.from_array(windows, "_items")

    def agg_hot_keys(rows: DataFrame) -> DataFrame:
        windows = materialize(
            agg_windows(rows, distinct_counts_by_shuffle(exprs), F.array(DAY))
        )
        medians = _medians_by_band(rows, windows, keys, median)
        joined = windows.drop("_items").join(medians, [*keys, DAY, LOOKBACK], "left")
        return joined.fillna(0, [median.count_column])

    if hot is None:
        hot = find_hot_keys(df, keys, gathering=True)
    return hot.route(df, agg_regular_keys, agg_hot_keys)


def _fill_calendar(daily: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Add a row of null metrics for each missing day within ``days`` days after an active one."""
    next_day = F.lead(DAY).over(Window.partitionBy(*keys).orderBy(DAY))
    spans = daily.withColumn(
        "_until", F.least(F.date_add(DAY, days), F.date_sub(next_day, 1))
    )
    filled = spans.withColumn("_day", F.explode(F.sequence(DAY, "_until")))
    is_active = F.col("_day") == F.col(DAY)
    metrics = [
        F.when(is_active, F.col(c)).alias(c) for c in daily.drop(*keys, DAY).columns
    ]
    return filled.select(*keys, F.col("_day").alias(DAY), *metrics)


def _aggregate_trailing_days(
    daily: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    lookbacks: Sequence[int],
) -> DataFrame:
    """Sum counts and concatenate ``_items`` over the trailing window for each day and lookback."""

    def agg_window(days: int) -> Column:
        window = days_before(keys, days)
        return F.struct(
            F.lit(days).alias(LOOKBACK),
            *[
                F.coalesce(F.sum(name).over(window), F.lit(0)).alias(name)
                for name in count_cols
            ],
            F.flatten(F.collect_list("_items").over(window)).alias("_items"),
        )

    windows = daily.select(
        *keys, DAY, F.array(*map(agg_window, sorted(set(lookbacks)))).alias("_all")
    )
    # inline_outer avoids an implicit non-empty filter that would make Spark build each array twice.
    return windows.select(*keys, DAY, F.inline_outer("_all"))


def _medians_by_band(
    df: DataFrame, windows: DataFrame, keys: Sequence[str], median: Median
) -> DataFrame:
    """Compute exact medians for hot keys; ``_items`` in ``windows`` lists each window's days.

    A histogram identifies the bucket containing each window's median. Only that bucket's values
    are joined to the window, so most values are never replicated.
    """
    window_keys = [*keys, DAY, LOOKBACK]
    source_keys = [*keys, "_source"]
    weight_sum = F.sum("_weight").alias("_weight")
    bucket = F.width_bucket(median.column, F.lit(0.0), F.lit(1.0), F.lit(BANDS))
    values = median.weigh(df, [*keys, DAY]).withColumnRenamed(DAY, "_source")
    values = materialize(values.withColumn("_band", bucket))
    source_days = windows.select(*window_keys, F.explode("_items").alias("_source"))

    window_spec = Window.partitionBy(*window_keys)
    median_buckets = (
        values.groupBy(*source_keys, "_band")
        .agg(weight_sum)
        .join(source_days, source_keys)
        .groupBy(*window_keys, "_band")
        .agg(weight_sum)
        .withColumn("_through", F.sum("_weight").over(window_spec.orderBy("_band")))
        .withColumn("_total", F.sum("_weight").over(window_spec))
        .filter(contains_median())
        .select(
            *window_keys,
            "_band",
            "_total",
            (F.col("_through") - F.col("_weight")).alias("_below"),
        )
    )
    candidates = materialize(
        values.join(
            median_buckets.join(source_days, window_keys), [*source_keys, "_band"]
        )
        .groupBy(*window_keys, "_band", "_total", "_below", median.column)
        .agg(weight_sum)
        .withColumn("_through", F.col("_weight"))
    )
    positions = running_aggregate(
        candidates, [*window_keys, "_band"], [median.column], ["_through"]
    )
    positions = positions.withColumn("_through", F.col("_below") + F.col("_through"))
    return median.from_positions(positions, window_keys)
