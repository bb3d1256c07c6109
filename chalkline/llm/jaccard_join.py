"""Exact Jaccard similarity self-join on word shingles, using k-wise prefix filtering.

Each document's shingles (tokens) are sorted by ascending corpus frequency. Two similar sets must
share a token in a prefix of that order. Rare tokens are indexed individually. Frequent tokens would
create huge buckets, so they are partitioned into classes, the prefix is extended, and combinations
of ``k`` tokens from the same class are indexed. The method is from Wang et al., "Local Similarity
Search for Unstructured Text" (2016). Candidate pairs are then verified against their token sets.

Most shingles occur only once. A document with too many unique shingles cannot meet the similarity
threshold, so it is pruned from the join as soon as the frequencies are known.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.llm.arrays import (
    Ragged,
    pieces,
    positions_within_rows,
    mix64,
    hash_shingles,
    concat_ragged,
    hash_words,
)
from chalkline.llm.blocks import Blocks, block_count, row_bytes, slot_ids
from chalkline.llm.corpus import read_corpus
from chalkline.llm.links import linked_components, with_root
from chalkline.session import materialize_sized

# Tokens of required overlap per class of frequent tokens. Fewer classes mean shorter prefixes, but
# more combinations.
_TOKENS_PER_CLASS = 6

_PROFILE_SCHEMA = (
    "doc_id long, node long, n_shingles long,"
    " shared array<long>, signatures array<long>, reaches array<long>"
)


@dataclass(frozen=True)
class JoinSettings:
    """Match documents whose ``width``-word shingles have at least ``percent`` Jaccard similarity.

    Tokens found in more than ``rare_up_to`` distinct texts are frequent and are indexed in groups
    of ``combination``. These two settings affect performance only, never the result.
    """

    width: int = 5
    percent: int = 75
    rare_up_to: int = 32
    combination: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.width, self.rare_up_to, self.combination) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive numbers, and a percentage up to 100."
            )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def jaccard_components(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the lowest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    forms one shingle; a null or blank text has none and never matches. Shingles are compared by
    64-bit hash. Rows with the same id belong to the same component. A row with a null id never
    matches and has a null ``component_id``. Other columns are ignored.
    """
    settings = settings or JoinSettings()
    profiles = materialize_sized(_build_profiles(docs, settings))
    token_sets = profiles.filter(F.col("shared").isNotNull()).select(
        "node", "n_shingles", "shared"
    )

    def is_candidate(left: Column, right: Column) -> Column:
        return settings.suffices(
            F.least(left["reach"], right["reach"]), left["size"], right["size"]
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        other_sets = token_sets.toDF("other", "other_size", "others")
        joined = pairs.join(token_sets.hint("merge"), "node").join(
            other_sets.hint("merge"), "other"
        )
        overlap = F.size(F.array_intersect("shared", "others")).cast("long")
        return joined.filter(
            settings.suffices(overlap, F.col("n_shingles"), F.col("other_size"))
        )

    members = materialize_sized(_bucket_members(profiles, settings))
    candidates = members.filter(is_candidate(F.col("summary"), F.col("leading")))
    leader_pairs = candidates.select("node", F.col("leader").alias("other"))
    roots = linked_components(
        leader_pairs, members.drop("leading"), is_candidate, verify_pairs
    )
    labeled = with_root(profiles, roots, "node", "component_id")
    return labeled.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Keep the lowest-id document of each component unchanged, deduplicating repeated rows."""
    duplicates = jaccard_components(docs, settings).filter(
        F.col("doc_id") != F.col("component_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    duplicate_ids = materialize_sized(duplicates.select("doc_id"))
    retained = rows.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
    window = Window.partitionBy("doc_id", F.xxhash64("row.text")).orderBy(F.lit(0))
    return (
        retained.withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .select("row.*")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a 75% Jaccard threshold."""
    return jaccard_components(read_corpus(spark, data_dir))


def _partition_into_blocks(docs: DataFrame) -> Blocks:
    """Partition by text hash, or by id for skewed texts whose copies exceed half a block."""
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest")
    )
    digest_sizes = materialize_sized(
        texts.groupBy("digest").agg(F.sum(row_bytes()).alias("load"))
    )
    total_bytes = digest_sizes.agg(F.sum("load")).first()[0] or 0
    n_blocks = block_count(docs.sparkSession, total_bytes)
    # There are fewer than 2 * n_blocks hot keys, which bounds the size of the broadcast.
    hot_keys = F.broadcast(
        digest_sizes.filter(F.col("load") > total_bytes / n_blocks / 2)
    )
    partition_key = F.when(F.col("load").isNull(), F.col("digest")).otherwise(
        F.xxhash64("doc_id")
    )
    return Blocks(texts.join(hot_keys, "digest", "left"), partition_key, n_blocks)


def _build_profiles(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build one row per document, with the lowest id of its exact duplicates as ``node``.

    That representative also carries ``shared`` tokens and signatures if it can match another text.
    """
    blocks = _partition_into_blocks(docs)
    n_buckets = blocks.count

    def build_shingle_sets(texts: pa.Array) -> Ragged:
        word_chunks = (hash_words(chunk)[0] for chunk in pieces(texts))
        return concat_ragged(
            [hash_shingles(words, settings.width).distinct() for words in word_chunks]
        )

    def get_slot_ids(block: pa.Table) -> np.ndarray:
        return slot_ids(build_shingle_sets(block["text"].unique()).values, n_buckets)

    def profile_block(block: pa.Table, slot_counts: np.ndarray) -> pa.Table:
        block = block.sort_by("doc_id")
        texts = pc.fill_null(block["text"], "").combine_chunks().dictionary_encode()
        text_indices = texts.indices.to_numpy()
        first_rows = np.unique(text_indices, return_index=True)[1]
        has_id = block["doc_id"].is_valid().to_numpy()
        token_sets = build_shingle_sets(texts.dictionary)
        slot_indices = np.unique(
            slot_ids(token_sets.values, n_buckets), return_inverse=True
        )[1]
        frequencies = Ragged(slot_counts[slot_indices], token_sets.offsets)
        n_shared = token_sets.counts(frequencies.values > 1)
        is_candidate = (n_shared > 0) & (
            100 * n_shared >= settings.percent * token_sets.sizes
        )
        list_cols = {
            name: [None] * len(block) for name in ("shared", "signatures", "reaches")
        }
        for text_index in np.flatnonzero(is_candidate & has_id[first_rows]):
            tokens = token_sets.row(text_index)
            frequency = frequencies.row(text_index)
            row_values = tokens[frequency > 1], *_prefix_signatures(
                tokens, frequency, settings
            )
            for col, values in zip(list_cols.values(), row_values, strict=True):
                col[first_rows[text_index]] = values.view(np.int64)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "node": block["doc_id"].take(
                    pa.array(first_rows[text_indices], mask=~has_id)
                ),
                "n_shingles": token_sets.sizes[text_indices],
                **{
                    name: pa.array(col, pa.list_(pa.int64()))
                    for name, col in list_cols.items()
                },
            }
        )

    return blocks.finish(blocks.tally(get_slot_ids), profile_block, _PROFILE_SCHEMA)


def _prefix_signatures(
    tokens: np.ndarray, frequency: np.ndarray, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and each one's reach: the maximum overlap if it matches first.

    A matching set may lack up to ``max_missing`` tokens. The prefix is extended until a set would
    have to lack more than that to share none of the signatures.
    """
    size = len(tokens)
    min_match_size = -(-settings.percent * size // 100)
    max_missing = size - min_match_size
    order = np.argsort(frequency, kind="stable")
    tokens = tokens[order]
    frequency = frequency[order]
    n_rare = int(np.searchsorted(frequency, settings.rare_up_to, "right"))
    rare_indices = np.flatnonzero(frequency[: min(n_rare, max_missing + 1)] > 1)
    signatures = [tokens[rare_indices]]
    missing_counts = [rare_indices]
    if n_rare <= max_missing:
        for k, n_classes in set(_signature_schemes(min_match_size, size, settings)):
            hashes, n_missing = _hash_combinations(
                tokens[n_rare:], k, n_classes, max_missing - n_rare
            )
            signatures.append(hashes)
            missing_counts.append(n_rare + n_missing)
    return np.concatenate(signatures), size - np.concatenate(missing_counts)


def _signature_schemes(
    min_size: int, max_size: int, settings: JoinSettings
) -> Iterator[tuple[int, int]]:
    """Yield ``(k, n_classes)`` for each power-of-two size range the smaller set may fall in.

    This ensures both sets of a pair use the smaller set's scheme. The class count is low enough
    that any overlap meeting the threshold contains a full combination of ``k`` tokens.
    """
    for exponent in range(min_size.bit_length() - 1, max_size.bit_length()):
        min_overlap = -(-2 * settings.percent * 2**exponent // (100 + settings.percent))
        k = min(settings.combination, min_overlap)
        yield k, max(1, min_overlap // (_TOKENS_PER_CLASS * max(1, k - 1)))


def _hash_combinations(
    tokens: np.ndarray, k: int, n_classes: int, max_missing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of ``k`` same-class prefix tokens, and the minimum misses before each."""
    class_ids = (mix64(tokens) % n_classes).view(np.int64)
    class_order = np.argsort(class_ids, kind="stable")
    rank_in_class = positions_within_rows(np.bincount(class_ids))
    ends_combo = np.zeros(len(tokens), bool)
    ends_combo[class_order] = rank_in_class >= k - 1
    tokens = tokens[class_order]
    n_missing = (np.cumsum(ends_combo) - ends_combo)[class_order]
    indices = np.flatnonzero((rank_in_class >= k - 1) & (n_missing <= max_missing))
    hashes = tokens[indices] + np.uint64(n_classes if k > 1 else 0)
    n_missing = n_missing[indices]
    for _ in range(k - 1):
        n_preceding = rank_in_class[indices]
        indices = (
            np.repeat(indices, n_preceding) - 1 - positions_within_rows(n_preceding)
        )
        hashes = np.repeat(mix64(hashes), n_preceding) + tokens[indices]
        n_missing = np.repeat(n_missing, n_preceding)
    return hashes, n_missing


def _bucket_members(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return index entries that can match in their bucket, with its leader (lowest size/reach)."""
    summary = F.struct(
        F.col("reaches").alias("reach"), F.col("n_shingles").alias("size")
    )
    exploded = profiles.select(
        "node", "n_shingles", F.inline(F.arrays_zip("signatures", "reaches"))
    )
    entries = exploded.select(
        F.col("signatures").alias("bucket"), "node", summary.alias("summary")
    )
    max_overlap = F.col("summary.reach")
    size = F.col("summary.size")
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min(size).alias("smallest"),
        F.min(F.struct(size / max_overlap, "node", "summary")).alias("best"),
    )
    leader_cols = [
        F.col("best.node").alias("leader"),
        F.col("best.summary").alias("leading"),
    ]
    shared_buckets = buckets.filter(F.col("members") > 1).select(
        "bucket", "smallest", *leader_cols
    )
    members = entries.join(materialize_sized(shared_buckets), "bucket")
    return members.filter(settings.suffices(max_overlap, size, F.col("smallest"))).drop(
        "smallest"
    )
