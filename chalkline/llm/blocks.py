"""Join corpus-wide statistics to documents without exploding them into one row per word.

Documents are hash-partitioned into blocks of roughly equal size. Each block requests each of its
distinct keys once, so even a hot key that occurs in every document costs one request per block.
Requests and responses are shuffled as packed arrays, one per block and key range (bucket). Nothing
is broadcast, and the number of blocks and buckets scales with the corpus.

Keys must be uniformly distributed unsigned 64-bit integers, such as hashes.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.arrays import Ragged, text_bytes
from chalkline.llm.corpus import null_to_empty

# A task needs about 20 times the block size in memory. Larger blocks batch requests better, so
# scale this setting to about 15 times the square root of the corpus size.
BLOCK_BYTES_CONF = "spark.chalkline.blockBytes"
DEFAULT_BLOCK_BYTES = 8 * 2**20

_ROW_BYTES = 32
_RESPONSE_SCHEMA = "block int, bucket int, answers binary"


def row_bytes() -> Column:
    """Estimate a document's size in bytes, including per-row overhead."""
    return F.octet_length(null_to_empty("text")).cast("long") + _ROW_BYTES


def block_count(spark: SparkSession, total_bytes: int | None) -> int:
    """Return the block count for the configured block size, at least one per shuffle partition."""
    block_bytes = int(spark.conf.get(BLOCK_BYTES_CONF, str(DEFAULT_BLOCK_BYTES)))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil((total_bytes or 0) / block_bytes), partitions)


def bucket_ids(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (keys >> 32) * num_buckets >> 32


def slot_ids(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each key to its bucket id and low 32 bits. About one key in 3,000 collides."""
    return bucket_ids(keys, num_buckets) << 32 | keys & 0xFFFFFFFF


class Blocks:
    """Documents partitioned into ``count`` blocks by ``row_hash``.

    Hashing is deterministic, so a recomputed block gets the same rows. The documents are shuffled
    once: the requests and the final pass belong to the same plan, which reuses the exchange.
    """

    def __init__(self, docs: DataFrame, row_hash: Column, count: int):
        self.count = count
        docs_with_block = docs.withColumn("block", F.pmod(row_hash, count).cast("int"))
        self._docs = self._by("block", docs_with_block)

    def tally(self, extract_slots: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return responses with the corpus-wide count of each slot in each block."""

        def request_counts(group_key: tuple, docs: pa.Table) -> pa.Table:
            slots, counts = np.unique(extract_slots(docs), return_counts=True)
            payload = {
                "slots": slots.astype(np.uint32),
                "counts": counts.astype(np.uint32),
            }
            return _build_requests(group_key[0], slots >> 32, payload)

        def sum_counts(requests: pa.Table) -> pa.Table:
            slots = _unpack(requests["slots"], np.uint32)
            _, inverse = np.unique(slots.values, return_inverse=True)
            totals = np.bincount(inverse, _unpack(requests["counts"], np.uint32).values)
            return _build_responses(requests, Ragged(totals[inverse], slots.offsets))

        requests_df = self._docs.applyInArrow(
            request_counts, "block int, bucket int, slots binary, counts binary"
        )
        return self._by("bucket", requests_df).applyInArrow(
            sum_counts, _RESPONSE_SCHEMA
        )

    def look_up(
        self, extract_keys: Callable[[pa.Table], np.ndarray], lookup_df: DataFrame
    ) -> DataFrame:
        """Return responses with the ``value`` in ``lookup_df`` for each key in each block.

        ``extract_keys`` must return sorted, distinct keys, and ``lookup_df`` must have one row per
        ``key``. Missing keys default to 0.
        """
        count = self.count

        def request_values(group_key: tuple, docs: pa.Table) -> pa.Table:
            keys = extract_keys(docs)
            return _build_requests(
                group_key[0], bucket_ids(keys, count), {"keys": keys}
            )

        def look_up_values(requests: pa.Table, entries: pa.Table) -> pa.Table:
            keys = _unpack(requests["keys"], np.int64)
            indices = pc.index_in(keys.values, entries["key"].combine_chunks())
            values = entries["value"].take(indices).fill_null(0.0).to_numpy()
            return _build_responses(requests, Ragged(values, keys.offsets))

        bucket = F.shiftright(F.shiftrightunsigned("key", 32) * count, 32).cast("int")
        entries_df = lookup_df.select(
            bucket.alias("bucket"), "key", F.col("value").cast("double")
        )
        requests_df = self._docs.applyInArrow(
            request_values, "block int, bucket int, keys binary"
        )
        cogrouped = self._by("bucket", requests_df).cogroup(
            self._by("bucket", entries_df)
        )
        return cogrouped.applyInArrow(look_up_values, _RESPONSE_SCHEMA)

    def finish(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its response values, given in ascending key order."""

        def process_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                docs, _unpack(responses.sort_by("bucket")["answers"], np.float64).values
            )

        return self._docs.cogroup(self._by("block", responses_df)).applyInArrow(
            process_block, schema
        )

    def _by(self, column: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.count, column).groupBy(column)


def _build_requests(
    block: pa.Scalar, buckets: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.Table:
    starts = np.flatnonzero(np.diff(buckets.view(np.int64), prepend=-1))
    offsets = np.append(starts, len(buckets))
    key_columns = {
        "block": pa.repeat(block, len(starts)),
        "bucket": buckets[starts].astype(np.int32),
    }
    return pa.table(
        key_columns | {name: _pack(Ragged(v, offsets)) for name, v in columns.items()}
    )


def _build_responses(requests: pa.Table, values: Ragged) -> pa.Table:
    return requests.select(["block", "bucket"]).append_column("answers", _pack(values))


def _pack(rows: Ragged) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows.sizes), buffers).cast(
        pa.binary()
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> Ragged:
    data, offsets = text_bytes(column.cast(pa.large_binary()).combine_chunks())
    return Ragged(data.view(dtype), offsets // np.dtype(dtype).itemsize)
