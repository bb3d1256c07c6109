"""Exact medians and distinct counts per group, over input that may contain duplicates.

Small groups collect their distinct values in a single aggregation, which also deduplicates them.
Hot groups are never collected: they are reduced to counts per value, and a distributed running sum
locates the median.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.numbers import sorted_array_median
from chalkline.operators.ordering import running_aggregate
from chalkline.operators.skew import find_hot_keys, salted_join
from chalkline.session import materialize


@dataclass(frozen=True)
class Median:
    """The median of ``column``, with values deduplicated by the ``identity`` columns.

    The result keeps the column's name, and ``<column>_count`` holds the sample size.
    """

    column: str
    identity: Sequence[str]

    @property
    def count_column(self) -> str:
        return f"{self.column}_count"

    def gather(self) -> Column:
        """Return an aggregate that collects a group's values into an array. Not for hot keys."""
        value = F.col(self.column)
        # The coalesce only marks the values as non-nullable, which lets Spark sort them unboxed.
        row = F.struct(*self.identity, F.coalesce(value, F.lit(0.0)).alias("_value"))
        return F.collect_set(F.when(value.isNotNull(), row)).getField("_value")

    def from_array(self, df: DataFrame, values: str) -> DataFrame:
        """Replace an array column with its size and median."""
        stats = {
            self.count_column: F.size(values).cast("long"),
            self.column: sorted_array_median(values),
        }
        return (
            df.withColumn(values, F.sort_array(values)).withColumns(stats).drop(values)
        )

    def weigh(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count the distinct rows for each key and value, as ``_weight``."""
        columns = dict.fromkeys([*keys, *self.identity, self.column])
        deduped = df.filter(F.col(self.column).isNotNull()).select(*columns).distinct()
        return deduped.groupBy(*keys, self.column).agg(F.count("*").alias("_weight"))

    def from_positions(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the count and median per key from values with cumulative weights."""
        midpoint = (F.min(self.column) + F.max(self.column)) / 2
        return (
            df.filter(contains_median())
            .groupBy(*keys)
            .agg(F.max("_total").alias(self.count_column), midpoint.alias(self.column))
        )


def contains_median() -> Column:
    """Check if the ``_weight`` ranks ending at ``_through`` include a median rank of ``_total``."""
    cumulative = F.col("_through")
    total = F.col("_total")
    return (2 * cumulative >= total) & (2 * (cumulative - F.col("_weight")) <= total)


def distinct_counts_in_memory(exprs: Mapping[str, Column]) -> list[Column]:
    """Build distinct counts that share one shuffle but hold each group's values in memory."""
    return [
        F.size(F.collect_set(expr)).cast("long").alias(name)
        for name, expr in exprs.items()
    ]


def distinct_counts_by_shuffle(exprs: Mapping[str, Column]) -> list[Column]:
    """Build distinct counts that shuffle by value first, so they scale to groups of any size."""
    return [F.count_distinct(expr).alias(name) for name, expr in exprs.items()]


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column], *aggregates: Column
) -> DataFrame:
    """Count each expression's distinct non-null values and compute ``aggregates``, per key."""
    return find_hot_keys(df, keys, gathering=True).route(
        df,
        lambda rows: rows.groupBy(*keys).agg(
            *distinct_counts_in_memory(exprs), *aggregates
        ),
        lambda rows: rows.groupBy(*keys).agg(
            *distinct_counts_by_shuffle(exprs), *aggregates
        ),
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    median: Median,
    distinct_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute an exact median and the distinct counts in ``distinct_exprs`` per key.

    Keys must be non-null. Skew is detected on the first key column only, which bounds the size of
    every group under it while keeping the shuffle small.
    """

    def agg_regular_keys(rows: DataFrame) -> DataFrame:
        values = median.gather().alias("_values")
        groups = rows.groupBy(*keys).agg(
            *distinct_counts_in_memory(distinct_exprs), values
        )
        return median.from_array(groups, "_values")

    def agg_hot_keys(rows: DataFrame) -> DataFrame:
        weights = materialize(
            median.weigh(rows, keys).withColumn("_through", F.col("_weight"))
        )
        hot = find_hot_keys(weights, keys)
        totals = weights.groupBy(*keys).agg(F.sum("_weight").alias("_total"))
        positions = running_aggregate(
            weights, keys, [median.column], ["_through"], hot=hot
        )
        medians = median.from_positions(
            salted_join(positions, totals, keys, hot=hot), keys
        )
        counts = distinct_counts_by_shuffle(distinct_exprs)
        groups = (
            rows.groupBy(*keys).agg(*counts)
            if counts
            else rows.select(*keys).distinct()
        )
        return groups.join(medians, list(keys), "left").fillna(0, [median.count_column])

    return find_hot_keys(df, keys[:1], gathering=True).route(
        df, agg_regular_keys, agg_hot_keys
    )
