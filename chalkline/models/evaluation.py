"""Season-based train/test splitting and evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Bound probabilities away from 0 and 1, where one wrong prediction would make log loss infinite.
MIN_PROBABILITY = 1e-4


def hold_out_latest_season(
    df: DataFrame, season: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into earlier seasons and the latest season. A random split would leak future data."""
    latest = F.lit(df.agg(F.max(season)).first()[0])
    return df.filter(season < latest), df.filter(season == latest)


def clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def clip_probability(value: Column) -> Column:
    """Clip a probability to ``[MIN_PROBABILITY, 1 - MIN_PROBABILITY]``."""
    return clip(value, MIN_PROBABILITY, 1 - MIN_PROBABILITY)


def log_odds_to_probability(log_odds: Column) -> Column:
    return clip_probability(1 / (1 + F.exp(-log_odds)))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((actual - predicted) ** 2))


def brier(happened: Column, chance: Column) -> Column:
    """Return an aggregate expression for the Brier score (mean squared error of a probability)."""
    return F.avg((chance - happened.cast("int")) ** 2)


def log_loss(happened: Column, chance: Column) -> Column:
    """Return an aggregate expression for the mean log loss (natural log), ignoring null labels."""
    chance = clip_probability(chance)
    return F.avg(-F.log(F.when(happened, chance).when(~happened, 1 - chance)))


def report_error(
    predictions: DataFrame,
    metric: Callable[[Column, Column], Column],
    actual: Column,
    predicted: str,
    baseline: str,
) -> None:
    """Log the test error of the ``predicted`` and ``baseline`` columns."""
    errors = [metric(actual, F.col(name)) for name in (predicted, baseline)]
    row_count, model_error, baseline_error = predictions.agg(
        F.count(actual), *errors
    ).first()
    log.info(
        "Test %s on %d rows: %s %s, %s %s",
        *(metric.__name__, row_count, predicted, model_error, baseline, baseline_error),
    )
