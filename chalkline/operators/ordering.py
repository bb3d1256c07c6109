"""Order-dependent operators: latest row per key, running aggregates and row numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.operators.skew import HotKeys, find_hot_keys
from chalkline.session import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Each map task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
    *,
    inclusive: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace ``columns`` with their running sum (or ``F.max``, ``F.min``) within each key.

    If ``inclusive`` is false, the current row is excluded. Regular keys use a single window. Hot
    keys are range-partitioned by ``order``, and each range is seeded with the aggregate of all
    earlier ranges so that the ranges can be processed in parallel.
    """

    def accumulate(
        rows: DataFrame, partition_by: Sequence[str], order_by: Sequence, end: int
    ):
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, end)
        return rows.withColumns({name: agg_func(name).over(window) for name in columns})

    frame_end = 0 if inclusive else -1

    def aggregate_regular_keys(rows: DataFrame) -> DataFrame:
        return accumulate(rows, keys, order, frame_end)

    def aggregate_hot_keys(rows: DataFrame) -> DataFrame:
        # Range bounds are sampled, so materialize to give both reads the same partitioning.
        ranged = rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
        ranged = materialize(ranged)
        totals = ranged.groupBy(*keys, "_range").agg(
            *[agg_func(c).alias(c) for c in columns]
        )
        seeds = accumulate(totals, keys, ["_range"], -1).withColumn(
            "_seed", F.lit(True)
        )
        seeded = ranged.unionByName(seeds, allowMissingColumns=True)
        result = accumulate(
            seeded, [*keys, "_range"], [F.desc("_seed"), *order], frame_end
        )
        return result.filter(F.col("_seed").isNull()).drop("_range", "_seed")

    if hot is None:
        hot = find_hot_keys(df, keys)
    return hot.route(df, aggregate_regular_keys, aggregate_hot_keys)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key as column ``name``. Safe for skewed keys."""
    numbered = running_aggregate(
        df.withColumn(name, F.lit(1)), keys, order, [name], hot=hot
    )
    return numbered.withColumn(name, F.col(name).cast("int"))
