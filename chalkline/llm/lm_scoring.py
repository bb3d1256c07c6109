"""Score documents with a byte-level context-tree model and a word unigram baseline.

A single pass counts words and byte n-grams over the whole corpus. The counts and the model derived
from them remain distributed tables, and each block of documents looks up only the entries it needs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.arrays import (
    Ragged,
    text_bytes,
    sliding_uint64,
    is_space,
    pieces,
    hash_words,
)
from chalkline.llm.blocks import Blocks, block_count
from chalkline.llm.context_tree import gram_keys, gram_scores
from chalkline.llm.corpus import in_fold, read_corpus
from chalkline.session import materialize_sized

# With fewer bytes of context, the tree predicts held-out text no better than the unigram does.
DEPTH = 5

# Marks the end of a text and pads the context before its start. This byte never occurs in UTF-8.
_END_TOKEN = b"\xff"

# Values of the ``kind`` column in the counts table.
_WORD, _GRAM, _SIZE = range(3)

# A task merges its buffered counts after this many new entries, and flushes them once it holds this
# many distinct keys.
_MERGE_AT = 1_000_000
_ROWS_PER_BATCH = 100_000

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long,"
    " log_counts double, score double, n_bytes long"
)


def score_documents(
    docs: DataFrame, held_out: Column | None = None, depth: int = DEPTH
) -> DataFrame:
    """Score every row of ``docs`` with models trained on the rows that are not ``held_out``.

    Text is tokenized into words, with A-Z lowercased, followed by one end token. ``base_score`` is
    the log10 probability under the unigram model with add-one smoothing. ``score`` is the log10
    probability under the context tree, which sees each word followed by one space and uses
    ``depth`` bytes of context; ``bits_per_byte`` is the corresponding code length. ``n_known``
    counts the tokens that occur in the training set.

    By default, one seventh of the ids and all rows with a null id are held out. Null or blank text
    consists of just the end token. Duplicate rows are each counted and scored. With no training
    data, every byte costs eight bits. Other columns are ignored.
    """
    held_out = in_fold(7, 2) if held_out is None else F.coalesce(held_out, F.lit(True))
    texts = docs.select(
        F.col("doc_id").cast("long"), held_out.alias("held_out"), "text"
    )
    counts = materialize_sized(_count(texts, depth))
    kind, train_count = F.col("kind"), F.col("count")
    is_word = kind == _WORD
    train_tokens, vocab_size, total_bytes = counts.agg(
        F.zeroifnull(F.sum(F.when(is_word, train_count))),
        F.count_if(is_word),
        F.sum(F.when(kind == _SIZE, F.col("count"))),
    ).first()
    n_blocks = block_count(docs.sparkSession, total_bytes)
    blocks = Blocks(texts, F.xxhash64("doc_id", "text"), n_blocks)

    ngram_counts = counts.where(kind == _GRAM).select(
        F.col("key").alias("gram"), "count"
    )
    model = gram_scores(ngram_counts, depth, n_blocks)
    lookup_table = model.union(counts.where(is_word).select("key", train_count))

    def get_lookup_keys(block: pa.Table) -> np.ndarray:
        parts = [
            _distinct_keys(
                [
                    _token_hashes(chunk).values,
                    gram_keys(_byte_ngrams(chunk, depth).values),
                ]
            )
            for chunk in pieces(block["text"])
        ]
        return _distinct_keys(parts)

    def score_block(block: pa.Table, values: np.ndarray) -> pa.Table:
        key_index = pd.Index(get_lookup_keys(block))
        parts = []
        for chunk in pieces(block["text"]):
            words = _token_hashes(chunk)
            ngrams = _byte_ngrams(chunk, depth)
            word_counts = values[key_index.get_indexer(words.values)]
            score = ngrams.sums(values[key_index.get_indexer(gram_keys(ngrams.values))])
            unigram_stats = words.counts(word_counts > 0), words.sums(
                np.log10(word_counts + 1)
            )
            parts.append((words.sizes, *unigram_stats, score, ngrams.sizes))
        metrics = map(np.concatenate, zip(*parts, strict=True))
        column_names = [field.split()[0] for field in _SCORE_SCHEMA.split(",")]
        return pa.table([block["doc_id"], block["held_out"], *metrics], column_names)

    lookup_results = blocks.look_up(get_lookup_keys, lookup_table.toDF("key", "value"))
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return blocks.finish(lookup_results, score_block, _SCORE_SCHEMA).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models trained on six sevenths of the corpus."""
    return score_documents(read_corpus(spark, data_dir))


def _count(texts: DataFrame, depth: int) -> DataFrame:
    """Count words and n-grams in the training set, plus one row for the total size of all texts.

    N-grams that occur only in held-out texts are included with a count of 0 so they get a score.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = words, ngrams, size = (
            _PartialCounter(_WORD),
            _PartialCounter(_GRAM),
            _PartialCounter(_SIZE),
        )
        for batch in batches:
            for held_out in (False, True):
                for chunk in pieces(
                    batch["text"].filter(pc.equal(batch["held_out"], held_out))
                ):
                    keys, counts = np.unique(
                        _byte_ngrams(chunk, depth).values, return_counts=True
                    )
                    yield from ngrams.add(keys, counts * (not held_out))
                    yield from size.add(
                        np.zeros(1, np.uint64), counts.sum(keepdims=True)
                    )
                    if not held_out:
                        yield from words.add(
                            *np.unique(_token_hashes(chunk).values, return_counts=True)
                        )
        for counter in counters:
            yield from counter.drain()

    partial_counts = texts.mapInArrow(
        count_partition, "key long, kind byte, count long"
    )
    return partial_counts.groupBy("key", "kind").agg(F.sum("count").alias("count"))


class _PartialCounter:
    """Map-side combiner that sums counts of one kind in bounded memory before the shuffle."""

    def __init__(self, kind: int):
        self._kind = kind
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> list[pa.RecordBatch]:
        """Buffer the counts for ascending ``keys``, and return any batches flushed on overflow."""
        self._parts.append((keys, counts))
        if sum(len(new_keys) for new_keys, _ in self._parts[1:]) > _MERGE_AT:
            self._parts = [self._summed()]
        return self.drain() if len(self._parts[0][0]) > _MERGE_AT else []

    def drain(self) -> list[pa.RecordBatch]:
        if not self._parts:
            return []
        (keys, counts), self._parts = self._summed(), []
        kinds = np.full(len(keys), self._kind, np.int8)
        table = pa.table({"key": keys.view(np.int64), "kind": kinds, "count": counts})
        return table.to_batches(_ROWS_PER_BATCH)

    def _summed(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*self._parts, strict=True))
        # Each part is already sorted, so a stable sort only has to merge them.
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(~Ragged(keys, np.array([0, len(keys)])).repeats())
        return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _distinct_keys(parts: list[np.ndarray]) -> np.ndarray:
    keys = np.concatenate(parts)
    keys.sort()
    return keys[~Ragged(keys, np.array([0, len(keys)])).repeats()]


def _add_boundary_markers(texts: pa.Array, prefix: bytes) -> pa.Array:
    parts = [
        pa.scalar(part, pa.large_binary()) for part in (prefix, b" " + _END_TOKEN, b"")
    ]
    joined = pc.binary_join_element_wise(
        parts[0], texts.cast(pa.large_binary()), *parts[1:]
    )
    return joined.view(pa.large_string())


def _token_hashes(texts: pa.Array) -> Ragged:
    return hash_words(_add_boundary_markers(texts, b""))[0]


def _byte_ngrams(texts: pa.Array, depth: int) -> Ragged:
    """Return one n-gram per byte of each whitespace-normalized text, including its end token."""
    data, offsets = text_bytes(
        pc.ascii_lower(_add_boundary_markers(texts, depth * _END_TOKEN))
    )
    space_mask = is_space(data)
    is_extra_space = space_mask[1:] & (space_mask[:-1] | (data[:-1] == _END_TOKEN[0]))
    normalized = Ragged(np.maximum(data, space_mask * np.uint8(0x20)), offsets)
    data, offsets = normalized.without(np.flatnonzero(is_extra_space) + 1)
    ngrams = Ragged(sliding_uint64(data) & (256 ** (depth + 1) - 1), offsets)
    return ngrams.without((offsets[1:, None] + np.arange(-depth, 0)).ravel())
