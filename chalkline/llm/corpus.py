"""Corpus table loading and column expressions shared by all text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NON_SPACE}+"

# Keep Arrow batches small: every task holds several copies of a batch outside the JVM heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.size(find_matches(text, WORD)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null ID belongs to every fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return F.coalesce(assigned_fold == fold, F.lit(True))


def array_indices(array: Column | str) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(array, lambda _, i: i)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. Spark otherwise recomputes it inside lambdas."""
    return F.transform(F.array(value), func)[0]
