"""Byte-level BPE encoding and decoding, with merges applied by Spark's higher-order functions.

No shuffle is needed. Each batch of documents is expanded into one row per distinct word, followed
by one row per document. A fold applies the merges to each word's bytes in rank order, and the
documents are then reassembled from the encoded words. Each row holds a single word or document, so
the JVM never materializes a whole batch's tokens as objects. The lookup from rank to merge is a
literal in the query plan.

During the fold, a word is a string with one character per token, so each merge is a single
``replace``. Spark interprets lambdas, and in that mode this is ten times faster than splicing arrays.
"""

import base64
import json
import os
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.arrays import Ragged, text_bytes, sizes_to_offsets, chunk_slices
from chalkline.llm.corpus import limit_arrow_batch_size, find_matches, read_corpus
from chalkline.sources import files

# Pre-tokenization regex for 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Larger batches re-encode fewer duplicate words but use more memory in the Python workers.
WORDS_PER_BATCH = 2_000_000

# Target size of Python's output batches: in bytes for word rows, and in words for document rows.
_PIECE_SIZE = 2**16

# Code point of token 0. The range starting here has a million characters and no surrogates.
_FIRST_SYMBOL = 0x10000
_RANK_BITS = 20


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its id.

    Defaults to the 50k vocabulary in the local directory given by ``TOKENIZER_DIR``.
    """
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
    )
    lines = map(str.split, files.read_text(spark, path).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    keep: Sequence[str] = ("doc_id",),
    *,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning the ``keep`` columns and ``token_ids``.

    Each match of ``pattern`` is encoded independently, and special tokens are treated as plain
    text. Letter and digit classes follow the JVM's Unicode version. Null or empty text yields no
    tokens. Rows are never compared, so null and duplicate ids pass through. Other columns are
    ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    pair_by_rank = _rank_lookup(
        {rank: _ids_to_symbols(pair) for rank, pair in _derive_merges(ranks)}, "string"
    )
    symbol_by_rank = _rank_lookup(
        {rank: _ids_to_symbols([rank]) for rank in ranks.values()}, "string"
    )

    merged_symbols = F.aggregate(
        "ranks",
        "symbols",
        lambda symbols, rank: F.replace(
            symbols, pair_by_rank[rank], symbol_by_rank[rank]
        ),
    )
    words = find_matches("text", f"(?U){pattern}")
    pretokenized_df = docs.select(F.struct(*keep).alias("kept"), words.alias("words"))
    kept_ddl = pretokenized_df.select("kept").schema.toNullable().toDDL()
    candidates_df = pretokenized_df.mapInArrow(
        _MergeCandidateFinder(ranks).rows,
        f"symbols string, ranks array<int>, {kept_ddl}, words array<int>",
    )
    # Document rows follow their word rows within a task, so nothing here may reorder or drop rows.
    merged_df = candidates_df.select(merged_symbols.alias("symbols"), "kept", "words")
    encoded_df = merged_df.mapInArrow(
        _assemble_documents, f"{kept_ddl}, token_ids array<int>"
    )
    return encoded_df.select("kept.*", "token_ids")


def decode(token_ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null stays null, and unknown ids become U+FFFD."""
    base64_tokens = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    # array_join only accepts strings. The casts leave the bytes unchanged.
    token_by_id = _rank_lookup(base64_tokens, "binary").cast("array<string>")
    tokens = F.transform(token_ids, lambda token_id: F.get(token_by_id, token_id))
    return F.array_join(tokens, "", "�").cast("binary")


def token_digests(
    spark: SparkSession, data_dir: str, *, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the SHA-256 of its ids and decoded bytes."""
    ranks = read_ranks(spark, rank_file)
    ids = F.col("token_ids")
    return encode(read_corpus(spark, data_dir), ranks).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def _ids_to_symbols(ids: Sequence[int]) -> str:
    return "".join(chr(_FIRST_SYMBOL + token_id) for token_id in ids)


def _rank_lookup(values: Mapping[int, str], kind: str) -> Column:
    """Build an array literal indexed by rank, since a Spark map lookup is a linear scan."""
    json_array = json.dumps(
        [values.get(rank) for rank in range(max(values, default=0) + 1)]
    )
    return F.from_json(F.lit(json_array), f"array<{kind}>")


def _derive_merges(ranks: Mapping[bytes, int]) -> Iterator[tuple[int, list[int]]]:
    """Yield each token's rank and merge pair, found by applying lower-ranked merges to its bytes.

    With these pairs, one pass in rank order is equivalent to repeatedly merging the best pair.
    """
    for token, rank in ranks.items():
        parts = [bytes([value]) for value in token]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            if min(pair_ranks) >= rank:
                raise ValueError(
                    f"The token {token!r} is no merge of two with lower ranks."
                )
            pos = pair_ranks.index(min(pair_ranks))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            yield rank, [ranks[part] for part in parts]


class _MergeCandidateFinder:
    """Finds a batch's distinct words and the ranks of the tokens that are substrings of each.

    No other merge can apply to a word, so the fold tries about twenty merges instead of all of them.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        prefixes = sorted(
            {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        )
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)} | {b"": -1}
        self._steps = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self._merged = np.array(
            [ranks.get(p, -1) if len(p) > 1 else -1 for p in prefixes]
        )
        alphabet = _ids_to_symbols([ranks[bytes([value])] for value in range(256)])
        self._alphabet = np.frombuffer(alphabet.encode(), np.uint32)

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each batch, yield a row per distinct word, then a row of word indices per document."""
        for batch in batches:
            for span in chunk_slices(_list_lengths(batch["words"]), WORDS_PER_BATCH):
                yield from self._words_then_documents(batch[span])
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    def _words_then_documents(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        int_list = pa.list_(pa.int32())
        types = {
            "symbols": pa.string(),
            "ranks": int_list,
            "kept": docs["kept"].type,
            "words": int_list,
        }

        def build_batch(num_rows: int, **columns: pa.Array) -> pa.RecordBatch:
            nulls = {name: pa.nulls(num_rows, dtype) for name, dtype in types.items()}
            return pa.record_batch(nulls | columns)

        dict_encoded = docs["words"].flatten().dictionary_encode()
        for span in chunk_slices(
            text_bytes(dict_encoded.dictionary).sizes, _PIECE_SIZE
        ):
            data, offsets = words = text_bytes(dict_encoded.dictionary[span])
            buffers = map(
                pa.py_buffer, [(4 * offsets).astype(np.int32), self._alphabet[data]]
            )
            symbols = pa.StringArray.from_buffers(len(words.sizes), *buffers)
            ranks = _to_list_array(*self._ranks_inside(words))
            # Use empty arrays: Spark takes quadratic time to send consecutive null arrays to Python.
            empty_lists = _to_list_array(
                dict_encoded.indices[:0], np.zeros(len(offsets), np.int32)
            )
            yield build_batch(
                len(symbols), symbols=symbols, ranks=ranks, words=empty_lists
            )
        doc_words = _to_list_array(
            dict_encoded.indices, sizes_to_offsets(_list_lengths(docs["words"]))
        )
        for span in chunk_slices(_list_lengths(doc_words), _PIECE_SIZE):
            yield build_batch(
                len(doc_words[span]), kept=docs["kept"][span], words=doc_words[span]
            )

    def _ranks_inside(self, words: Ragged) -> Ragged:
        """Find each word's candidate merge ranks with a vectorized trie walk from every byte."""
        word_ids = np.repeat(np.arange(len(words.sizes)), words.sizes)
        pos = np.arange(len(word_ids))
        nodes = np.full(len(word_ids), -1)
        matches = [word_ids[:0]]
        while len(pos):
            nodes = self._steps.get_indexer(256 * nodes + words.values[pos])
            is_token = (nodes >= 0) & (self._merged[nodes] >= 0)
            matches.append(
                word_ids[is_token] << _RANK_BITS | self._merged[nodes[is_token]]
            )
            active = (nodes >= 0) & (pos + 1 < words.offsets[word_ids + 1])
            word_ids = word_ids[active]
            pos = pos[active] + 1
            nodes = nodes[active]
        keys = np.sort(np.concatenate(matches))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        offsets = np.searchsorted(keys, np.arange(len(words.offsets)) << _RANK_BITS)
        return Ragged((keys % 2**_RANK_BITS).astype(np.int32), offsets)


def _assemble_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble each group of documents from the encoded word rows that precede it."""
    segments = (segment for batch in batches for segment in _split_by_row_type(batch))
    ids_by_word = pa.array([], pa.list_(pa.int32()))
    for is_document, group in groupby(
        segments, lambda segment: segment["kept"][0].is_valid
    ):
        if not is_document:
            ids_by_word = pa.concat_arrays(
                [_symbols_to_ids(segment["symbols"]) for segment in group]
            )
            continue
        for segment in group:
            for span in chunk_slices(_list_lengths(segment["words"]), _PIECE_SIZE):
                words = ids_by_word.take(segment["words"][span].flatten())
                offsets = words.offsets.to_numpy()[
                    sizes_to_offsets(_list_lengths(segment["words"][span]))
                ]
                token_ids = _to_list_array(words.values, offsets)
                yield pa.record_batch(
                    {"kept": segment["kept"][span], "token_ids": token_ids}
                )
        pa.default_memory_pool().release_unused()


def _split_by_row_type(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at each boundary between word rows and document rows."""
    is_document = batch["kept"].is_valid().to_numpy(zero_copy_only=False)
    boundaries = np.flatnonzero(
        np.diff(is_document.astype(np.int8), prepend=-1, append=-1)
    )
    return (batch[start:end] for start, end in pairwise(boundaries.tolist()))


def _symbols_to_ids(symbols: pa.Array) -> pa.Array:
    """Convert symbol strings to token ids. Each symbol is four bytes in both UTF-8 and UTF-32."""
    data, offsets = text_bytes(symbols)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return _to_list_array(code_points - _FIRST_SYMBOL, offsets // 4)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy()


def _to_list_array(values: pa.Array | np.ndarray, offsets: Sequence[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
