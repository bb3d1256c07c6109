"""Near-duplicate embedding detection using SimHash and multi-pass sorted-neighbourhood search.

Each pass sorts a label's vectors by a 64-bit key of random hyperplane signs and compares each with
the next few (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
Only IDs and short sketches are sorted; full vectors are joined back to verify candidate pairs.

The window limits comparisons without reducing recall. When a key-prefix bucket is larger than the
window, members that are still in different components are also compared. A pair is therefore missed
only if its key prefixes differ in every pass, and the pass count is chosen to make that unlikely.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.llm.arrays import Ragged, sizes_to_offsets
from chalkline.llm.corpus import read_corpus
from chalkline.llm.links import linked_components
from chalkline.operators.ordering import running_aggregate
from chalkline.session import materialize_sized

THRESHOLD = 0.98
NEIGHBOURS = 8
MISS_RATE = 1e-5

_KEY_BITS = 64
_KEYS_PER_SKETCH = 4
_CHUNK_ROWS = 256
_TILE_ROWS = 1024


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = THRESHOLD,
    neighbours: int = NEIGHBOURS,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every input row.

    Two rows are linked if they share a label and their cosine similarity, in double precision, is
    at least ``threshold``. A pair exactly at the threshold is missed with probability at most
    ``miss_rate``. Each connected component is identified by its lowest ID, which is the one kept.

    A row has no links if its ID, label or embedding is null, or if the embedding is empty, all
    zeros or contains a null or non-finite value. Embeddings of different dimensions are never
    linked. Exact duplicates are linked to each other. Other columns are ignored.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError(
            f"The threshold must be from 0.5 to just under 1, not {threshold}."
        )
    df = vectors.select("vec_id", "label", "embedding")
    df = df.withColumn(
        "node", F.when(_is_valid_vector(), F.xxhash64("label", "embedding"))
    )
    unique_vectors = materialize_sized(
        df.dropna(subset=["node"])
        .groupBy("node", F.xxhash64("label", F.size("embedding")).alias("space"))
        .agg(F.min("vec_id"), F.count("*"), F.first("embedding"))
        .toDF("node", "space", "first_id", "copies", "embedding")
    )
    roots = _find_components(unique_vectors, threshold, neighbours, miss_rate, seed)
    # Derive the join key of invalid rows from their ID to avoid skew on null keys.
    keyed = df.select("vec_id", F.coalesce("node", F.xxhash64("vec_id")).alias("node"))
    joined = keyed.join(
        materialize_sized(_link_counts(unique_vectors, roots, threshold)),
        "node",
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate corpus embeddings within each label, at cosine similarity >= 0.98."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def _is_valid_vector() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )


def _find_components(
    unique_vectors: DataFrame,
    threshold: float,
    neighbours: int,
    miss_rate: float,
    seed: int,
) -> DataFrame:
    flip_prob = math.acos(threshold) / math.pi
    max_group_size = (
        unique_vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    )
    prefix_bits = max_group_size.bit_length()
    num_passes = math.ceil(
        math.log(miss_rate / 2) / math.log1p(-((1 - flip_prob) ** prefix_bits))
    )
    max_hamming = _binomial_bound(
        _KEYS_PER_SKETCH * _KEY_BITS, flip_prob, miss_rate / 2
    )

    def is_candidate(one: Column, other: Column) -> Column:
        fields = [f"key_{i}" for i in range(_KEYS_PER_SKETCH)]
        return (
            sum(F.bit_count(one[name].bitwiseXOR(other[name])) for name in fields)
            <= max_hamming
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        vectors = unique_vectors.select("node", "embedding")
        joined = pairs.join(vectors, "node").join(
            vectors.toDF("other", "other_embedding"), "other"
        )
        return joined.filter(_cosine("embedding", "other_embedding") >= threshold)

    keys = _simhash_keys("embedding", max(num_passes, _KEYS_PER_SKETCH), seed).alias(
        "keys"
    )
    sketch = F.struct(
        *[F.col("keys")[i].alias(f"key_{i}") for i in range(_KEYS_PER_SKETCH)]
    )
    entries = (
        materialize_sized(unique_vectors.select("node", "space", keys))
        .select(
            "node",
            "space",
            sketch.alias("summary"),
            F.posexplode("keys").alias("pass", "key"),
        )
        .select("node", "summary", "key", F.xxhash64("space", "pass").alias("order"))
    )
    bucketed = entries.withColumn(
        "bucket", F.xxhash64("order", F.shiftright("key", _KEY_BITS - prefix_bits))
    )
    sizes = bucketed.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    large_buckets = materialize_sized(sizes.filter(F.col("size") > neighbours + 1))
    members = bucketed.join(large_buckets, "bucket").select(
        "bucket", "node", "leader", "summary"
    )
    candidates = _sorted_neighbours(entries, neighbours).filter(
        is_candidate(F.col("summary"), F.col("sketch"))
    )
    return linked_components(candidates, members, is_candidate, verify_pairs)


def _sorted_neighbours(entries: DataFrame, count: int) -> DataFrame:
    """Pair each entry with the next ``count`` in sort order, windowing over overlapping chunks."""
    ranked = entries.withColumn("rank", F.lit(1).cast("long"))
    ranked = running_aggregate(ranked, ["order"], ["key", "node"], ["rank"])
    primary_chunk, first_chunk = (
        F.floor((F.col("rank") - lag) / _CHUNK_ROWS) for lag in (0, count)
    )
    window = Window.partitionBy("order", "stretch").orderBy("rank")
    entry = F.struct(F.col("node").alias("other"), F.col("summary").alias("sketch"))
    following = F.array(
        *[F.lead("entry", offset).over(window) for offset in range(1, count + 1)]
    )
    return (
        ranked.withColumn("stretch", F.explode(F.sequence(first_chunk, primary_chunk)))
        .withColumn("entry", entry)
        .withColumn("following", following)
        .filter(F.col("stretch") == primary_chunk)
        .select("node", "summary", F.inline_outer("following"))
    )


def _link_counts(
    unique_vectors: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``component_id`` and exact link count of each node.

    Vectors within half the threshold angle of their component's root (the core) are all linked to
    each other, so they are counted without pairwise comparison. The core and the remaining vectors
    (the rim) are split into blocks. Each rim block is paired with every block to form a tile, whose
    links are counted with one matrix product. Tiles emit only counts, never pairs.
    """

    def count_tile_links(key: tuple, tile: pa.Table) -> pa.Table:
        normalized = _l2_normalize(tile["embedding"].combine_chunks()).values.reshape(
            len(tile), -1
        )
        block_ids = tile["part"].to_numpy()
        copies = tile["copies"].to_numpy()
        in_low = block_ids == key[1].as_py()
        in_high = block_ids == key[2].as_py()
        adjacency = normalized[in_low] @ normalized[in_high].T >= threshold
        match_counts = np.zeros(len(tile), np.int64)
        match_counts[in_low], match_counts[in_high] = (
            adjacency @ copies[in_high],
            copies[in_low] @ adjacency,
        )
        return pa.table({"node": tile["node"], "within_reach": match_counts})

    members = roots.union(roots.select("root", "root").distinct()).join(
        unique_vectors, "node"
    )
    pivots = unique_vectors.select(
        F.col("node").alias("root"), F.col("embedding").alias("pivot")
    )
    is_near_root = _cosine("embedding", "pivot") > math.sqrt((1 + threshold) / 2)
    flagged = (
        members.join(pivots, "root").withColumn("in_core", is_near_root).drop("pivot")
    )
    flagged = materialize_sized(flagged)
    in_core = F.col("in_core")
    num_rim_blocks = F.col("rim_parts")
    component_stats = flagged.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_rows"),
        F.ceil(F.count_if(in_core) / _TILE_ROWS).alias("core_parts"),
        F.ceil(F.count_if(~in_core) / _TILE_ROWS).alias("rim_parts"),
    )
    with_stats = flagged.join(materialize_sized(component_stats), "root")
    block_id = F.when(in_core, num_rim_blocks + F.pmod("node", "core_parts"))
    num_paired_blocks = num_rim_blocks + F.when(in_core, 0).otherwise(
        F.col("core_parts")
    )
    tile_counts = (
        with_stats.filter(num_rim_blocks > 0)
        .withColumn("part", block_id.otherwise(F.pmod("node", num_rim_blocks)))
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")})
        .select("root", "low", "high", "part", "node", "copies", "embedding")
        .groupBy("root", "low", "high")
        .applyInArrow(count_tile_links, "node long, within_reach long")
    )
    core_counts = with_stats.select(
        "node", F.when(in_core, F.col("core_rows")), "component_id"
    )
    counts = (
        tile_counts.withColumn("component_id", F.lit(None))
        .union(core_counts)
        .groupBy("node")
        .agg(
            F.sum("within_reach").alias("within_reach"),
            F.max("component_id").alias("lowest"),
        )
    )
    return unique_vectors.join(counts, "node", "left").select(
        "node",
        F.coalesce("lowest", "first_id").alias("component_id"),
        (F.coalesce("within_reach", "copies") - 1).alias("n_links"),
    )


def _cosine(one: str, other: str) -> Column:
    @F.arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        normalized = _l2_normalize(left)
        return pa.array(
            normalized.sums(normalized.values * _l2_normalize(right).values)
        )

    return cosine_udf(one, other)


def _simhash_keys(embedding_col: str, num_passes: int, seed: int) -> Column:
    """Compute one 64-bit SimHash key per pass from the signs of random projections."""

    @F.arrow_udf("array<long>")
    def simhash_udf(embeddings: pa.Array) -> pa.Array:
        keys = np.zeros((len(embeddings), num_passes), np.int64)
        for rows, signs in _projection_signs(
            _l2_normalize(embeddings), num_passes * _KEY_BITS, seed
        ):
            keys[rows] = np.packbits(signs, axis=1).view(">i8")
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * num_passes, keys.ravel()
        )

    return simhash_udf(embedding_col)


def _projection_signs(
    vectors: Ragged, count: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for dim in np.unique(vectors.sizes):
        planes = np.random.default_rng(seed).standard_normal((dim, count))
        same_dim_rows = np.flatnonzero(vectors.sizes == dim)
        for rows in np.array_split(
            same_dim_rows, math.ceil(len(same_dim_rows) / _TILE_ROWS)
        ):
            yield rows, vectors.values[
                vectors.offsets[rows, None] + np.arange(dim)
            ] @ planes > 0


def _l2_normalize(embeddings: pa.Array) -> Ragged:
    """Scale embeddings to unit norm, first dividing by the largest magnitude to avoid overflow."""
    sizes = embeddings.value_lengths().to_numpy()
    rows = Ragged(
        embeddings.flatten().to_numpy().astype(np.float64), sizes_to_offsets(sizes)
    )
    max_abs = np.maximum.reduceat(abs(rows.values), rows.offsets[:-1])
    scaled = rows.values / np.repeat(max_abs, sizes)
    return Ragged(
        scaled / np.repeat(np.sqrt(rows.sums(scaled**2)), sizes), rows.offsets
    )


def _binomial_bound(trials: int, success_prob: float, max_tail_prob: float) -> int:
    """Return the smallest ``k`` such that ``P(X > k) <= max_tail_prob`` for binomial ``X``."""
    tail_prob = 0.0
    for k in range(trials, 0, -1):
        tail_prob += (
            math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        )
        if tail_prob > max_tail_prob:
            return k
    return 0
