"""Mix sources to target weights by Sainte-Lague apportionment, using only Spark expressions.

The mix is divided into blocks with equal word counts. Blocks are apportioned first to sources by
target, then to each source's shards by size. Each shard concatenates its documents in a seeded
order, splits them into blocks and samples its quota, wrapping around if the quota exceeds the shard
size. As a result, at most one document per shard is truncated.

Source-level computations use one row per source. Both the number and the size of a source's shards
grow with the square root of its document count, so even a heavily skewed source never ends up in a
single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.llm.corpus import SPACE, WORD, find_matches, read_corpus, word_count
from chalkline.session import materialize_sized

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 1024

# Shrink blocks until the smallest target spans this many, keeping its rounding error under 1%.
_MIN_BLOCKS = 200
_SHARD_SHAPE = 16


def document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and materialize each row's ``doc_id``, ``source`` and ``size`` in words."""
    return materialize_sized(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def cycled_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources, sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with ``doc_id``, ``source``, ``size``.

    A budget of ``share`` times the total word count is split across sources by ``weights``. Each
    target is capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight. ``taken`` is the number of words sampled from a row, including repeats, and is
    deterministic for a given seed.

    Null is treated as a regular source. Sources without a positive weight and rows with a null or
    zero size contribute nothing. Duplicate rows and rows with a null id each count as a document.
    Other columns pass through, unless an added column of the same name overwrites them.
    """
    size = F.coalesce("size", F.lit(0)).cast("long")
    rows = sized_docs.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("row")
    )
    sizes = materialize_sized(rows.drop("row"))
    sources = materialize_sized(
        _source_quotas(
            _compute_targets(sizes, weights, share, max_repeats), block_words
        )
    )

    def assign_shards(docs: DataFrame) -> DataFrame:
        sort_key = F.xxhash64(F.lit(seed), "doc_id")
        joined = _join_on_source(docs, sources).withColumn("draw", sort_key)
        return joined.withColumn("shard", F.pmod(F.xxhash64("draw"), "shards"))

    shard_key = ["source_number", "shard"]
    shard_sizes = (
        assign_shards(sizes)
        .groupBy(*shard_key, "blocks")
        .agg(F.sum("size").alias("shard_size"))
    )
    quotas = apportion(
        shard_sizes, "shard", "shard_size", F.col("blocks"), ["source_number"]
    )
    window = Window.partitionBy(*shard_key).orderBy("draw", "doc_id", "size")
    offset = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    word_quota = F.least(
        F.col("seats") * F.col("block_words"), max_repeats * F.col("shard_size")
    )
    remainder = F.coalesce(F.try_mod(word_quota, "shard_size"), F.lit(0))
    epochs = F.coalesce(
        F.try_divide(word_quota - remainder, "shard_size"), F.lit(0)
    ).cast("long")
    taken = epochs * F.col("size") + F.least(
        F.greatest(remainder - offset, F.lit(0)), F.col("size")
    )
    plan = assign_shards(rows).join(materialize_sized(quotas.drop("blocks")), shard_key)
    row = F.col("row").withField("source_size", F.col("source_size"))
    row = row.withField("target", F.col("target")).withField("taken", taken)
    return plan.select(row.alias("row")).select("row.*")


def mix_corpus(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Build the mixed corpus, repeating each row as many times as :func:`plan_mix` samples it.

    A copy that extends past its shard's last block is truncated after the last sampled word. Null
    and empty texts are never sampled. The output has the same columns as ``docs``.
    """
    sized_docs = docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("doc")
    )
    taken = F.col("taken")
    size = F.col("size")
    text = F.col("doc.text")
    plan = plan_mix(sized_docs, weights, **options).filter(taken > 0)
    copies = plan.withColumn("left", F.explode(F.sequence(taken, F.lit(1), -size)))
    first_words = F.slice(
        find_matches(text, f"{SPACE}*+{WORD}|{SPACE}+"), 1, F.col("left").cast("int")
    )
    sampled_text = F.when(F.col("left") >= size, text).otherwise(
        F.array_join(first_words, "")
    )
    return copies.select(
        F.col("doc").withField("text", sampled_text).alias("doc")
    ).select("doc.*")


def apportion(
    df: DataFrame,
    id_col: str,
    weight_col: str,
    total_seats: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``seats``, allocating ``total_seats`` within each group by the Sainte-Lague method.

    Seats go to the highest quotients ``weight / (2 * seat - 1)``, with ties broken by the lower
    ``id_col``. Rounding a row's share of the total, minus or plus half the group's row count,
    bounds its seats. Only the few seats between those bounds are ranked, however large the total
    is. A group with no weight gets no seats.
    """
    window = Window.partitionBy(*group_cols)
    share = F.coalesce(
        F.try_divide(weight_col, F.sum(weight_col).over(window)), F.lit(0.0)
    )
    margin = F.count("*").over(window) / 2 + 1
    min_seats = F.greatest(F.floor(share * (total_seats - margin) + 0.5), F.lit(0))
    bounded = df.withColumns(
        {"_sure": min_seats, "_most": F.floor(share * (total_seats + margin) + 0.5)}
    )
    seat = F.col("_seat")
    is_contested = seat > F.col("_sure")
    rank_window = window.orderBy(
        is_contested.desc(), (F.col(weight_col) / (2 * seat - 1)).desc(), id_col
    )
    return (
        bounded.withColumn("_open", total_seats - F.sum("_sure").over(window))
        .withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
        .withColumn(
            "_won", ~is_contested | (F.row_number().over(rank_window) <= F.col("_open"))
        )
        .filter("_won")
        .groupBy(*df.columns)
        .agg(F.max(seat).alias("seats"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document with source weights 5, 2, 1, 5, ..."""
    sized_docs = document_sizes(read_corpus(spark, data_dir))
    plan = plan_mix(sized_docs, cycled_weights(sized_docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    renamed = sources.withColumnRenamed("source", "same_source")
    join_condition = F.col("source").eqNullSafe(F.col("same_source"))
    return df.join(renamed, join_condition, how).drop("same_source")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target, ``min(cap, weight * level)``, by water-filling.

    Sources reach their caps in order of ``cap / weight``. Each possible number of capped sources
    gives a candidate for the shared level, and the maximum is the correct one.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*")) / _SHARD_SHAPE).alias("shards"),
    )
    weight = F.col("weight")
    valid_weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.max(weight).alias("weight"))
    )
    cap = F.when(weight.isNotNull(), max_repeats * F.col("source_size")).otherwise(0)
    asc_window = Window.orderBy(cap / weight, "source")
    global_window = Window.partitionBy()
    capped_words = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy((cap / weight).desc(), F.desc("source"))
    uncapped_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    level = (
        share * F.sum("source_size").over(global_window) - capped_words
    ) / uncapped_weight
    return (
        _join_on_source(sources, valid_weights, "left")
        .withColumn("level", level)
        .withColumn(
            "target",
            F.least(cap, weight * F.max("level").over(global_window)).cast("double"),
        )
        .withColumn("source_number", F.row_number().over(Window.orderBy("source")))
        .select("source", "source_number", "source_size", "shards", "target")
    )


def _source_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    global_window = Window.partitionBy()
    min_target = F.min(F.nullifzero("target")).over(global_window)
    block_size = F.least(F.floor(min_target / _MIN_BLOCKS), F.lit(block_words))
    sources = targets.withColumn("block_words", F.greatest(block_size, F.lit(1)))
    total_blocks = F.round(
        F.sum("target").over(global_window) / F.col("block_words")
    ).cast("long")
    sources = sources.withColumn("house", total_blocks)
    quotas = apportion(sources, "source_number", "target", F.col("house"))
    return quotas.withColumnRenamed("seats", "blocks").drop("house")
