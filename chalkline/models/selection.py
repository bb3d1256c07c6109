"""Forward selection of the game features that best explain total runs."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import TOLERANCE
from chalkline.models.evaluation import hold_out_latest_season
from chalkline.models.linear import assemble_features, profile_columns
from chalkline.plans.features import build_scored_features, feature_names
from chalkline.session import local_table, materialize
from chalkline.sources.readers import read_pitches

SELECTION_SCHEMA = "step int, feature string, r_squared double"


def forward_selection(
    correlations: np.ndarray, names: Sequence[str]
) -> Iterator[tuple[str, float]]:
    """Greedily select features by R squared gain, yielding each with the cumulative R squared.

    The matrix covers ``names`` followed by the target. Each selected feature is regressed out of
    all columns, leaving their residual covariances. Near ties are broken lexicographically by name.
    """
    residual = correlations.copy()
    candidates = {name: i for i, name in enumerate(names)}
    while candidates:
        has_variance = np.diag(residual) > TOLERANCE
        gains = np.where(
            has_variance,
            residual[-1] ** 2 / np.maximum(np.diag(residual), TOLERANCE),
            0,
        )
        best_gain = max(gains[i] for i in candidates.values())
        name = min(
            name for name, i in candidates.items() if gains[i] >= best_gain - TOLERANCE
        )
        pivot = candidates.pop(name)
        if has_variance[pivot]:
            residual -= (
                np.outer(residual[pivot], residual[pivot]) / residual[pivot, pivot]
            )
        yield name, float(min(1 - residual[-1, -1], 1))


def select_features(
    games: DataFrame, names: Sequence[str], target: str, steps: int
) -> DataFrame:
    """Run forward selection, imputing nulls with the feature's mean.

    All candidate least-squares fits are derived from one correlation matrix, which avoids
    rescanning ``games`` for each candidate.
    """
    profiles = profile_columns(games, [*names, target])
    if not profiles[-1].varies:
        return local_table(games.sparkSession, [], SELECTION_SCHEMA)
    vectors = games.select(
        assemble_features([profile.standardized() for profile in profiles])
    )
    correlations = np.nan_to_num(
        Correlation.corr(vectors, "features").first()[0].toArray()
    )
    selections = zip(range(1, steps + 1), forward_selection(correlations, names))
    rows = [(step, *selection) for step, selection in selections]
    return local_table(games.sparkSession, rows, SELECTION_SCHEMA)


def select_game_features(
    spark: SparkSession, data_dir: str, *, steps: int = 5
) -> DataFrame:
    """Select the game features that jointly best explain total runs, using forward selection.

    The latest season is held out, so it remains an unbiased test set for a model on these features.
    """
    pitches = read_pitches(spark, data_dir)
    # Features use only past data, so the held-out season does not need to be read.
    training, _ = hold_out_latest_season(pitches, F.col("game_year"))
    games = materialize(build_scored_features(training))
    return select_features(games, feature_names(), "total_runs", steps)
