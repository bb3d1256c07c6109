"""Gaussian naive Bayes classification of pitch types from speed, spin and movement.

Training is a single aggregation with no sampling, so it is deterministic. Unlike MLlib's
classifiers, the model handles missing spin or pitcher handedness without imputation.
"""

import logging
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import fraction_where
from chalkline.functions.pitch import PITCH_KEY
from chalkline.models.evaluation import hold_out_latest_season
from chalkline.plans.feed import distinct_pitches
from chalkline.session import local_table, materialize
from chalkline.sources.readers import read_pitches
from chalkline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Pitch features, each with a lower bound on its per-class standard deviation.
MIN_STDDEVS = {"speed": 1.0, "run": 0.1, "rise": 0.1, "spin": 60.0}

TYPE_SCHEMA = """
    game_pk bigint, at_bat_number int, pitch_number int, pitch_type string, predicted_type string
"""


def pitch_traits(pitches: DataFrame) -> DataFrame:
    """Return deduplicated pitches with their features, mirroring ``run`` for left-handers."""
    run = F.when(F.col("p_throws") == "L", -F.col("pfx_x")).otherwise(F.col("pfx_x"))
    return distinct_pitches(
        pitches,
        "pitch_type",
        F.col("release_speed").alias("speed"),
        run.alias("run"),
        F.col("pfx_z").alias("rise"),
        F.col("release_spin").alias("spin"),
        F.col("p_throws").isin("L", "R").eqNullSafe(True).alias("hand_known"),
    )


@dataclass(frozen=True)
class PitchType:
    """A pitch type's training ``count`` and each observed feature's mean and standard deviation."""

    name: str
    count: int
    traits: dict[str, tuple[float, float]]

    def log_likelihood(self, fallback: "PitchType") -> str:
        """Return a SQL expression for a pitch's unnormalized log posterior under this type.

        Features never observed for this type use the parameters of ``fallback``.
        """
        terms = [f"{math.log(self.count)!r}D"]
        for feature, default_stats in fallback.traits.items():
            mean, stddev = self.traits.get(feature, default_stats)
            residual = f"{feature} - {mean!r}D"
            if feature == "run":
                residual = f"if(hand_known, {residual}, abs(run) - {abs(mean)!r}D)"
            neg_log_pdf = (
                f"pow(({residual}) / {stddev!r}D, 2) / 2 + {math.log(stddev)!r}D"
            )
            terms.append(f"coalesce({neg_log_pdf}, 0D)")
        return " - ".join(terms)


def fit_pitch_types(training: DataFrame) -> list[PitchType]:
    """Fit each pitch type in the labelled data and return them in descending order of frequency."""
    masked = training.withColumn("run", F.when(F.col("hand_known"), F.col("run")))
    moments = [F.struct(F.avg(name), F.stddev_pop(name)) for name in MIN_STDDEVS]
    labelled = masked.dropna(subset=["pitch_type"])
    type_stats = labelled.groupBy("pitch_type").agg(F.count("*"), *moments).collect()
    types = []
    for name, count, *feature_stats in type_stats:
        feature_params = {
            feature: (mean, max(stddev, min_stddev))
            for (feature, min_stddev), (mean, stddev) in zip(
                MIN_STDDEVS.items(), feature_stats
            )
            if mean is not None
        }
        types.append(PitchType(name, count, feature_params))
    return sorted(types, key=lambda t: (-t.count, t.name))


def most_likely_type(types: list[PitchType]) -> Column:
    """Return the name of the most likely pitch type for a row of :func:`pitch_traits`."""
    scores = [
        f"named_struct('fit', {pitch_type.log_likelihood(types[0])}, 'position', {index})"
        for index, pitch_type in enumerate(types)
    ]
    best_index = F.expr(f"array_max(array({', '.join(scores)})).position")
    return F.get(F.lit([pitch_type.name for pitch_type in types]), best_index)


def pitch_type_model(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Train on earlier seasons and classify every measured pitch in the latest season.

    Pitches that are unlabelled in the feed are classified too. Saves the model as ``pitch_types``
    and logs its accuracy for each type.
    """
    measured = read_pitches(spark, data_dir).dropna(
        subset=["release_speed", "pfx_x", "pfx_z"]
    )
    training, test = map(
        pitch_traits, hold_out_latest_season(measured, F.col("game_year"))
    )
    fitted = fit_pitch_types(training)
    if not fitted:
        return local_table(spark, [], TYPE_SCHEMA)
    store = Warehouse(spark, warehouse)
    store.save_document("models/pitch_types", {"types": [asdict(t) for t in fitted]})
    types = [
        PitchType(**params)
        for params in store.load_document("models/pitch_types")["types"]
    ]

    predicted = most_likely_type(types).alias("predicted_type")
    predictions = materialize(test.select(*PITCH_KEY, "pitch_type", predicted))
    fraction_correct = fraction_where(F.col("predicted_type") == F.col("pitch_type"))
    accuracy = (
        predictions.dropna().groupBy("pitch_type").agg(fraction_correct, F.count("*"))
    )
    for row in accuracy.orderBy("pitch_type").toLocalIterator():
        log.info("Test accuracy for %s: %.3f on %d pitches", *row)
    return predictions
