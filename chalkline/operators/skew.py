"""Detect hot keys that are too large for one task, then route or salt their rows.

Nearly every player, game or name has few enough rows for a plain window or join. The exceptions,
such as the feed's placeholder for an unidentified pitcher, grow with the table. One pre-aggregated
count over the key columns identifies them and guarantees a size bound for all other keys.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.chalkline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
SALT = "_salt"

# A hot key must also hold over 1/N of the rows, where N is the greater of this value and four times
# the shuffle partition count. Smaller keys cannot skew a shuffle, and this caps the hot key count.
MIN_SALT_BUCKETS = 1_000

# Row limit multiplier for collect-style aggregations, which keep only a few values per row.
GATHERING_HEADROOM = 20

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, reusable for any table with the same key columns.

    Keys are stored as hashes, which handles both nulls and composite keys. A hash collision only
    routes a regular key through the hot key path, which gives the same result.
    """

    fingerprint: str
    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def route(self, df: DataFrame, regular: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``regular`` to the rest, then union the results."""
        if not self:
            return regular(df)
        return regular(df.filter(~self._is_listed())).unionByName(
            hot(df.filter(self._is_listed()))
        )

    def thin(self, df: DataFrame) -> DataFrame:
        """Drop exact duplicates for hot keys only. Callers must tolerate duplicates in the rest."""
        return self.route(df, lambda rows: rows, lambda rows: rows.distinct())

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt to distribute hot keys. It is a row hash, so task retries are deterministic."""
        return df.withColumn(SALT, F.pmod(F.hash(*df.columns), self._piece_count()))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value that :meth:`scatter` can assign."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def _is_listed(self) -> Column:
        return F.expr(
            f"{self.fingerprint} IN ({', '.join(f'{key}L' for key in self.pieces)})"
        )

    def _piece_count(self) -> Column:
        if not self:
            return F.lit(1)
        entries = ", ".join(
            f"{key}L, {buckets}" for key, buckets in self.pieces.items()
        )
        return F.when(
            self._is_listed(), F.expr(f"map({entries})[{self.fingerprint}]")
        ).otherwise(1)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *, gathering: bool = False
) -> HotKeys:
    """Find skewed keys whose row count exceeds ``spark.chalkline.hotKeyRows``.

    ``gathering`` raises the threshold for aggregations that shrink rows before the shuffle.
    """
    conf = df.sparkSession.conf
    multiplier = GATHERING_HEADROOM if gathering else 1
    row_limit = multiplier * int(conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    max_buckets = 4 * int(conf.get("spark.sql.shuffle.partitions"))
    df = df.select(*keys)
    typed_keys = ", ".join(f"CAST(`{name}` AS {dtype})" for name, dtype in df.dtypes)
    hash_expr = f"xxhash64({typed_keys})"
    max_hot_keys = max(MIN_SALT_BUCKETS, max_buckets)
    counts = df.rollup(F.expr(hash_expr)).count().filter(F.col("count") > row_limit)
    # The rollup's grand total has a null key. Fewer than N keys can each exceed 1/N of that total.
    top_counts = dict(counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
    skew_threshold = top_counts.pop(None, 0) / max_hot_keys
    hot = {key: count for key, count in top_counts.items() if count > skew_threshold}
    buckets = {
        key: min(math.ceil(count / row_limit), max_buckets)
        for key, count in hot.items()
    }
    return HotKeys(hash_expr, buckets)


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join with salting to distribute the hot keys of ``skewed`` across tasks.

    ``hot`` may cover a subset of ``keys`` and may be computed from a cheaper upstream table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the salted copies of the lookup rows."
        )
    if hot is None:
        hot = find_hot_keys(skewed, keys)
    if not hot:
        return skewed.join(lookup, list(keys), how)
    return (
        hot.scatter(skewed).join(hot.replicate(lookup), [*keys, SALT], how).drop(SALT)
    )


def salted_join_with_dedup(
    skewed: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`salted_join` on input whose exact duplicates can safely be dropped.

    Identical rows get the same salt, so rows with hot keys are deduplicated first.
    """
    hot = find_hot_keys(skewed, keys)
    return salted_join(hot.thin(skewed), lookup, keys, how, hot)
