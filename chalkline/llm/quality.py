"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007)
approximate a Gaussian kernel. Each partition computes partial sums of the normal equations, so
training uses all labelled rows while the driver collects only a fixed-size matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.arrays import text_bytes, is_space, pieces, hash_shingles, hash_words
from chalkline.llm.corpus import in_fold, read_corpus
from chalkline.session import materialize_sized

THRESHOLD = 0.3
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "distinct_trigram_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "space_share",
    "non_ascii_share",
)

# Ridge scores are grouped into bins of this width for calibration. Scores far outside [0, 1] are
# clipped into the two outermost bins.
_CALIBRATION_STEP = 0.002
_CALIBRATED_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        rows = (
            statistics.flatten().to_numpy().reshape(len(statistics), len(self.centre))
        )
        angles = (rows - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights, with the positive class prior as the intercept, and a calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a document is good, given its :func:`text_statistics`."""

        @F.arrow_udf("double")
        def score_udf(batch: pa.Array) -> pa.Array:
            ridge = self.prior + self.features(batch) @ self.weights
            return pa.array(np.interp(ridge, self.knots, self.probabilities))

        return score_udf(statistics)


def text_statistics(text: Column | str) -> Column:
    """Compute :data:`STATISTICS` over each full text. Null or empty text yields all zeros."""

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [_compute_statistics(chunk).ravel() for chunk in pieces(texts)]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, values)

    return statistics_udf(text)


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    frequencies: int = 128,
    bandwidth: float = 6.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit on all rows of ``doc_stats`` (``doc_id``, ``statistics``) that have a ``quality`` label.

    Labels other than 0 and 1 are ignored, and multiple labels per document are averaged. With no
    labels, every text scores 0.5. ``bandwidth`` is in standard deviations of the statistics.
    """
    valid = labels.filter(F.col("quality").isin(0, 1))
    targets = materialize_sized(
        valid.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    )
    joined = doc_stats.select("doc_id", "statistics").join(targets, "doc_id")
    examples = materialize_sized(joined.select("statistics", "target"))
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    prior, means, stddevs = examples.agg(
        F.coalesce(F.avg("target"), F.lit(0.5)),
        F.array(*[F.zeroifnull(F.avg(column)) for column in columns]),
        F.array(*[F.zeroifnull(F.stddev_pop(column)) for column in columns]),
    ).first()
    # Floor the standard deviation so that a near-constant statistic cannot dominate the others.
    scales = bandwidth * np.maximum(stddevs, 0.05)
    samples = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), frequencies)
    )
    features = FourierFeatures(np.array(means), samples / scales[:, None])
    gram, moments = _normal_equations(examples, features, prior)
    # Avoid ``inv`` and ``solve``: threaded OpenBLAS can hang in them after the JVM is forked.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ moments

    @F.arrow_udf("double")
    def leave_one_out_udf(statistics: pa.Array, target: pa.Array) -> pa.Array:
        """Return the leave-one-out prediction for each example."""
        design = features(statistics)
        leverage = ((design @ inverse) * design).sum(axis=1)
        return pa.array(
            (prior + design @ weights - leverage * target.to_numpy()) / (1 - leverage)
        )

    scores = examples.select(
        leave_one_out_udf("statistics", "target").alias("score"), "target"
    )
    return QualityModel(features, prior, weights, *_calibrate(scores, prior))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if good) for every row.

    A fifth of the ids are held out, and their labels are never used. Rows with a null id count as
    held out. Scores depend only on the text, so duplicates score equally. Other columns are ignored.
    """
    doc_stats = materialize_sized(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    model = fit_quality_model(doc_stats, labels.filter(~_is_held_out()))
    scored = doc_stats.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` predicts to be good, unchanged.

    Statistics are computed twice, to fit and to filter, which is cheaper than shuffling the text.
    """
    doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    model = fit_quality_model(doc_stats.filter(~_is_held_out()), labels)
    return docs.filter(model.score(text_statistics("text")) >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the ``labels`` table."""
    return score_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def _is_held_out() -> Column:
    return in_fold(5, 0)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    text = text_bytes(texts)
    words, lengths = hash_words(texts)
    trigrams = hash_shingles(words, 3)
    data = text.values
    word_count = np.maximum(words.sizes, 1)

    def in_range(low: str, high: str) -> np.ndarray:
        return (data >= ord(low)) & (data <= ord(high))

    upper = in_range("A", "Z")
    digit = in_range("0", "9")
    space, non_ascii = is_space(data), data > 127
    punctuation = (data == ord(".")) | (data == ord(","))
    symbol = ~(in_range("a", "z") | upper | digit | space | non_ascii | punctuation)
    char_masks = (upper, digit, punctuation, symbol, space, non_ascii)
    return np.column_stack(
        [
            np.log1p(words.sizes),
            np.log1p(words.sums(lengths) / word_count),
            np.log1p(words.sizes / (text.counts(data == ord("\n")) + 1)),
            words.counts(lengths <= 3) / word_count,
            words.distinct().sizes / word_count,
            words.counts(words.repeats()) / word_count,
            trigrams.distinct().sizes / np.maximum(trigrams.sizes, 1),
            *[text.counts(mask) / np.maximum(text.sizes, 1) for mask in char_masks],
        ]
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'(y - prior)``. Each partition emits one partial sum per cell."""
    size = 2 * features.frequencies.shape[1] + 1
    upper = np.triu_indices(size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            residuals = batch["target"].to_numpy() - prior
            augmented = np.column_stack([features(batch["statistics"]), residuals])
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(len(upper[0])), "part": gram[upper]})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, part double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    gram = np.zeros((size, size))
    if cells.num_rows:
        gram[upper] = gram.T[upper] = cells["sum"].to_numpy()
    return gram[:-1, :-1], gram[:-1, -1]


def _calibrate(scores: DataFrame, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression (pool adjacent violators) and return knots and probabilities."""
    low, high = _CALIBRATED_RANGE
    score = F.least(F.greatest("score", F.lit(low)), F.lit(high))
    bins = scores.groupBy(F.floor(score / _CALIBRATION_STEP))
    pools: list[np.ndarray] = []
    for _, *sums in sorted(
        bins.agg(F.count("*"), F.sum(score), F.sum("target")).collect()
    ):
        pool = np.array(sums, float)
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    count, score_sum, target_sum = np.array(pools or [[1.0, 0.0, prior]]).T
    return score_sum / count, target_sum / count
