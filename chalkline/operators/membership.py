"""Pre-filter a large table by a set of keys to avoid shuffling unmatched rows.

The key set grows with the table and can be too large to broadcast, so a size-capped Bloom filter
is used instead. It has no false negatives but some false positives, so an exact check must follow.
A saturated filter gives more false positives, which affects performance but not correctness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.session import materialize

# Each key sets three bits in one of the filter's 64-bit words. The filter is capped at 8 MiB.
KEYS_PER_WORD = 3
MOST_WORDS = 2**20

# Maximum number of keys to broadcast directly.
FEW_KEYS = 50_000


def might_match(df: DataFrame, keys: DataFrame) -> Column:
    """Build a Bloom filter predicate that is true for every row of ``df`` matching ``keys``.

    Matching is null-safe and may give false positives. Rows with equal keys get the same result.
    """
    common_types = df.select(*keys.columns).union(keys).dtypes
    typed_keys = ", ".join(f"CAST(`{name}` AS {dtype})" for name, dtype in common_types)
    digest = f"xxhash64({typed_keys})"
    n_words = min(keys.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    word_index = F.expr(f"pmod({digest} >> 18, {n_words})")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int(({digest} >> {n}) & 63))" for n in (0, 6, 12))
    )
    zero_words = keys.sparkSession.range(n_words).selectExpr("id AS word", "0L AS bits")
    word_masks = zero_words.union(keys.select(word_index, mask))
    words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bloom = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")
    )
    stored_bits = F.get(materialize(bloom).scalar(), word_index.cast("int"))
    return mask.bitwiseAND(F.bitwise_not(stored_bits)) == 0


def might_repeat(keys: DataFrame) -> Column:
    """Build a predicate matching every duplicate key in ``keys``, with possible false positives."""
    counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("_rows"))
    return might_match(keys, materialize(counts.filter("_rows > 1").drop("_rows")))


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether ``keys`` can be broadcast, using its row count, not the planner's estimate."""
    return keys.count() <= FEW_KEYS


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``keys``, using a broadcast or Bloom filter to limit shuffle."""
    if is_broadcastable(keys):
        matched = df.join(F.broadcast(keys), keys.columns, "left_semi")
    else:
        candidates = df.filter(might_match(df, keys))
        matched = candidates.join(keys.hint("merge"), keys.columns, "left_semi")
    return matched.select(*df.columns)
