"""Vectorized word splitting and hashing, computed directly on Arrow buffers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        totals = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        return totals

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the true entries of ``mask`` within each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def without(self, positions: np.ndarray) -> "Ragged":
        """Return a copy without the values at ``positions``, which must be in ascending order."""
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        return Ragged(np.delete(self.values, positions), offsets)

    def after(self, pair_mask: np.ndarray) -> np.ndarray:
        """Align a mask over adjacent pairs to each pair's second value. Row starts are ``False``."""
        shifted = np.zeros(len(self.values) + 1, bool)
        shifted[1 : len(self.values)] = pair_mask
        shifted[self.offsets] = False
        return shifted[:-1]

    def repeats(self) -> np.ndarray:
        """Return a mask of the values that equal the previous value in their row."""
        return self.after(self.values[1:] == self.values[:-1])

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for index in range(len(self.sizes)):
            sorted_rows.row(index).sort()
        return sorted_rows.without(np.flatnonzero(sorted_rows.repeats()))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_rows(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0 to ``size - 1`` for each size in ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def concat_ragged(parts: list[Ragged]) -> Ragged:
    sizes = np.concatenate([part.sizes for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into one or more slices. Each may exceed ``limit`` by less than its last row."""
    splits = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return map(slice, [0, *splits.tolist()], [*splits.tolist(), len(sizes)])


def pieces(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield chunks of whole texts in order, replacing nulls with empty strings."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    for span in chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        chunk = texts[span]
        yield chunk.combine_chunks() if isinstance(chunk, pa.ChunkedArray) else chunk


def text_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the 64-bit hash and byte length of each word, after ASCII lowercasing."""
    text = text_bytes(pc.ascii_lower(texts))
    in_word = ~is_space(text.values)
    continues_word = text.after(in_word[1:] & in_word[:-1])
    starts = np.flatnonzero(in_word & ~continues_word)
    lengths = np.flatnonzero(in_word & ~np.roll(continues_word, -1)) + 1 - starts
    hashes = _hash_spans(text.values, starts, lengths)
    return Ragged(hashes, np.searchsorted(starts, text.offsets)), lengths


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each 8-byte chunk with its distance from the span's end, and sum the hashes per span."""
    windows = sliding_uint64(data)

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            mix64(windows[pos] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * (positions_within_rows(extra_chunks) + 1)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` consecutive words. Shorter non-empty rows give one shingle."""
    row_ids = np.repeat(np.arange(len(words.sizes)), words.sizes)
    padded = np.zeros(len(row_ids) + width * (len(words.sizes) + 1), np.uint64)
    padded[np.arange(len(row_ids)) + width * row_ids] = words.values
    hashes = padded[:-width].copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[step : step - width]
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    starts = words.offsets[:-1] + width * np.arange(len(counts))
    return Ragged(
        hashes[np.repeat(starts, counts) + positions_within_rows(counts)],
        sizes_to_offsets(counts),
    )
