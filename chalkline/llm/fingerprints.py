"""Weighted MinHash document fingerprints, computed with native Spark expressions.

Each document is a bag of words weighted by term frequency. The probability that two fingerprints
match on a sample equals the generalised Jaccard similarity of the bags: the sum of the minimum
weights divided by the sum of the maximum weights. Uses consistent weighted sampling from Ioffe,
"Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.corpus import WORD, array_indices, find_matches, read_corpus

SAMPLES = 64
SAMPLE_DIGITS = 8

# A sample's minimum hash value ("bid"), multiplied by the document's total weight, is exponentially
# distributed with mean 1. It exceeds this cutoff once in 160,000 samples, so larger values are
# pruned before computing their logarithms.
HIGHEST_WINNING_BID = 12.0

_UNIFORM_BITS = 21


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    *,
    samples: int = SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute a ``fingerprint`` of the full ``text`` per key, with eight hex digits per sample.

    Case and whitespace differences are ignored. Null texts and texts with no words share a single
    fingerprint, distinct from all others. Null keys are grouped like any other value. Rows with
    equal ``keys`` form one document, using each word's maximum count. Other columns are ignored.

    Words are counted within each row, so only a document's samples are shuffled. No shuffle is
    needed if ``docs`` is already partitioned by a subset of ``keys``.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = _weighted_terms(
        docs.select(*keys, "text").toDF(*key_aliases, "text"), key_aliases
    )
    minhashes = (
        _weighted_minhash_values(terms, samples, seed)
        .groupBy(*key_aliases, "sample")
        .agg(F.min_by(F.xxhash64("term", "step"), "log_bid").alias("winner"))
    )
    digits = F.lower(F.substring(F.lpad(F.hex("winner"), 16, "0"), 1, SAMPLE_DIGITS))
    sorted_samples = F.sort_array(
        F.collect_list(F.struct("sample", digits.alias("digits")))
    )
    fingerprints = minhashes.groupBy(*key_aliases).agg(
        F.array_join(sorted_samples["digits"], "")
    )
    return fingerprints.toDF(*keys, "fingerprint")


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of samples on which two fingerprints match, from 0 to 1."""
    left, right = (
        find_matches(column, f".{{{SAMPLE_DIGITS}}}") for column in (first, second)
    )
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.try_divide(F.size(matches), F.size(left))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint of every document in the corpus."""
    return compute_fingerprints(read_corpus(spark, data_dir))


def _weighted_terms(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each document's term frequencies by run-length encoding its sorted word hashes."""
    tokenized = docs.select(*keys, find_matches("text", WORD).alias("words"))
    words = F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(F.lower(word))))
    terms, starts = F.col("terms"), F.col("starts")
    run_starts = F.filter(
        array_indices(terms), lambda i: ~terms[i].eqNullSafe(F.get(terms, i - 1))
    )
    runs = tokenized.select(*keys, hashes.alias("terms")).withColumn(
        "starts", run_starts
    )
    run_end = F.coalesce(F.get(starts, F.col("run") + 1), F.size(terms))
    return runs.select("*", F.posexplode_outer(starts).alias("run", "start")).select(
        *keys,
        "run",
        terms[F.col("start")].alias("term"),
        (run_end - F.col("start")).alias("weight"),
        F.size(terms).alias("total"),
    )


def _weighted_minhash_values(terms: DataFrame, samples: int, seed: int) -> DataFrame:
    """Compute the log of the hash value ``c / exp(r * (step - beta + 1))`` per term and sample.

    ``r`` and ``c`` are Gamma(2, 1) and ``beta`` is uniform. They depend only on the term and
    sample, which keeps the sampling consistent across documents.
    """

    def draw_uniform(hash_col: str, field_idx: int) -> Column:
        bits = F.shiftright(hash_col, field_idx * _UNIFORM_BITS).bitwiseAND(
            2**_UNIFORM_BITS - 1
        )
        return (bits + 0.5) * 2.0**-_UNIFORM_BITS

    r, beta, exp_minus_r, exp_minus_c = map(
        F.col, ["r", "beta", "exp_minus_r", "exp_minus_c"]
    )
    # Never prune a document's first term, so that every sample has at least one candidate.
    weight_ratio = F.when(F.col("run") == 0, 1.0).otherwise(
        F.col("weight") / F.col("total")
    )
    term_columns = {
        "limit": HIGHEST_WINNING_BID * weight_ratio,
        "log_weight": F.log("weight"),
    }
    # Lower bound for pruning: the hash value times the weight is at least c * exp(-r), and exactly
    # c * exp(-r * (1 - beta)) for a word that occurs once. In addition, c >= 1 - exp(-c).
    can_halve_r = (F.col("weight") == 1) & (beta > 0.5)
    lower_bound = (1 - exp_minus_c) * F.when(
        can_halve_r, F.sqrt(exp_minus_r)
    ).otherwise(exp_minus_r)
    return (
        terms.withColumns({**term_columns, "term": F.xxhash64("term", F.lit(seed))})
        .withColumn("sample", F.explode(F.sequence(F.lit(1), F.lit(samples))))
        .withColumn("bits", F.xxhash64("term", "sample"))
        .withColumn("more_bits", F.xxhash64("bits"))
        .withColumn("exp_minus_r", draw_uniform("bits", 0) * draw_uniform("bits", 1))
        .withColumn(
            "exp_minus_c", draw_uniform("more_bits", 0) * draw_uniform("more_bits", 1)
        )
        .withColumn("beta", draw_uniform("bits", 2))
        .filter(
            (exp_minus_r * (1 - exp_minus_c) < F.col("limit"))
            & (lower_bound < F.col("limit"))
        )
        .withColumn("r", -F.log(exp_minus_r))
        .withColumn("step", F.floor(F.col("log_weight") / r + beta))
        .withColumn(
            "log_bid", F.log(-F.log(exp_minus_c)) - r * (F.col("step") - beta + 1)
        )
    )
