"""Date range joins, binned by month to avoid a cross product within each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.skew import HotKeys, salted_join, salted_join_with_dedup

RANGE_COLUMNS = ["first_day", "last_day"]

# Month bins wrap around at this interval, which caps the number of rows a range explodes into.
MONTH_CYCLE = 120


def _month_number(column: str) -> Column:
    return F.year(column) * 12 + F.month(column)


def _bin_by_month(df: DataFrame, ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``_month`` bin to each row and explode each range into the bins it overlaps."""
    first, last = map(_month_number, RANGE_COLUMNS)
    months = F.explode(F.sequence(first, F.least(last, first + MONTH_CYCLE - 1)))
    exploded = ranges.filter(F.col("first_day") <= F.col("last_day")).withColumn(
        "_month", months
    )
    return (
        df.withColumn("_month", F.pmod(_month_number("game_date"), MONTH_CYCLE)),
        exploded.withColumn("_month", F.pmod("_month", MONTH_CYCLE)),
    )


def prune_to_range_months(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows that share a key and month bin with a range. Exact duplicates may be dropped."""
    df, binned_ranges = _bin_by_month(df, ranges)
    range_months = binned_ranges.select(*keys, "_month").distinct()
    return salted_join_with_dedup(
        df, range_months, [*keys, "_month"], "left_semi"
    ).drop("_month")


def join_day_ranges(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Join each row to the ranges that share its key and contain its ``game_date``.

    Ranges are exploded by month, so each is compared only with rows in the bins it overlaps.
    """
    joined = salted_join(*_bin_by_month(df, ranges), [*keys, "_month"], hot=hot)
    return joined.filter(F.col("game_date").between(*map(F.col, RANGE_COLUMNS))).drop(
        "_month"
    )
