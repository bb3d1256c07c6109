"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes
at most part of one stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm import bpe, jaccard_join, line_dedup, mixing, quality
from chalkline.llm.corpus import NON_SPACE, read_corpus
from chalkline.session import materialize_sized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and empty texts are also scored."""
    return quality.filter_by_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated run of lines, and drop documents left blank.

    Texts that were already null or blank pass through.
    """
    packed = docs.select("doc_id", "text", _row_without_text().alias("doc"))
    deduplicated = line_dedup.drop_repeated_runs(packed)
    retained = deduplicated.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(NON_SPACE)
    )
    restored = retained.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    )
    return _recompute_n_chars(restored.select("doc.*"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights 5, 2, 1, 5, ... Texts without words are dropped."""
    return _recompute_n_chars(mixing.mix_corpus(docs, mixing.cycled_weights(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, duplicates included, as ``token_ids``. Null or empty text has no tokens."""
    encoded = bpe.encode(docs, bpe.read_ranks(spark), keep=["doc_id", "source"])
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_sized(stage(spark, docs, sf_dir))
    return docs


def _row_without_text() -> Column:
    return F.struct("*").withField("text", F.lit(""))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
