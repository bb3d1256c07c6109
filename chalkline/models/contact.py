"""Expected outcomes of batted balls, based only on exit velocity and launch angle.

The response surface is multimodal: soft flares drop in, medium flies are caught and hard ones
leave the park. It is fitted on a fixed-size grid, so training is a single aggregation at any data
volume, and scoring is a lookup.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.pitch import PITCH_KEY, total_bases, is_batted_ball, is_hit
from chalkline.models.evaluation import (
    clip_probability,
    clip,
    hold_out_latest_season,
    log_loss,
    report_error,
)
from chalkline.plans.feed import distinct_pitches, season
from chalkline.session import local_table, materialize
from chalkline.sources.readers import read_pitches
from chalkline.sources.warehouse import Warehouse

# Grid points in mph and degrees. Out-of-range measurements are clipped to the grid.
SPEEDS = range(0, 131, 2)
ANGLES = range(-90, 91, 2)

# Smoothing kernel widths in grid steps, from coarse to fine.
KERNEL_WIDTHS = (8, 4, 2, 1)

# Prior strength: with this many nearby balls, the local and coarser estimates have equal weight.
PRIOR_BALLS = 25

HIT_SCHEMA = """
    game_pk bigint, at_bat_number int, pitch_number int,
    is_hit boolean, base_rate double, p_hit double
"""


def filter_measured_batted_balls(pitches: DataFrame) -> DataFrame:
    """Return the batted balls that have an outcome, exit velocity and launch angle."""
    return pitches.filter(is_batted_ball()).dropna(
        subset=["events", "launch_speed", "launch_angle"]
    )


def _grid_cell() -> Column:
    def grid_index(column: str, axis: range) -> Column:
        return F.rint(
            (clip(F.col(column), axis[0], axis[-1]) - axis[0]) / axis.step
        ).cast("int")

    cell = grid_index("launch_speed", SPEEDS) * len(ANGLES) + grid_index(
        "launch_angle", ANGLES
    )
    return cell.alias("cell")


def _smooth_grid(grid: np.ndarray, width: float) -> np.ndarray:
    row_kernel, col_kernel = (
        np.exp(
            -0.5 * (np.subtract.outer(np.arange(size), np.arange(size)) / width) ** 2
        )
        for size in grid.shape
    )
    return row_kernel @ grid @ col_kernel


@dataclass(frozen=True)
class ContactSurface:
    """An outcome's overall ``mean`` and its expected value in each of the grid's ``cells``."""

    mean: float
    cells: list[float]

    @classmethod
    def fit(
        cls, balls: DataFrame, outcome: Column, highest: float
    ) -> "ContactSurface | None":
        """Fit a smoothed surface to an outcome in ``[0, highest]``; return ``None`` on empty input.

        Each kernel fits the residuals of the wider ones, with more shrinkage where data is sparse.
        """
        per_cell = (
            balls.groupBy(_grid_cell()).agg(F.count("*"), F.sum(outcome)).collect()
        )
        if not per_cell:
            return None
        counts, sums = np.zeros((2, len(SPEEDS), len(ANGLES)))
        for cell, count, total in per_cell:
            counts.flat[cell], sums.flat[cell] = count, total
        mean = float(sums.sum() / counts.sum())
        surface = np.full_like(counts, mean)
        for width in KERNEL_WIDTHS:
            surface += _smooth_grid(sums - counts * surface, width) / (
                _smooth_grid(counts, width) + PRIOR_BALLS
            )
            surface = surface.clip(0, highest)
        return cls(mean, surface.ravel().tolist())

    def apply(self, balls: DataFrame) -> DataFrame:
        """Add each ball's ``expected`` outcome by a broadcast join with the fixed-size grid."""
        grid = local_table(
            balls.sparkSession, enumerate(self.cells), "cell int, expected double"
        )
        return (
            balls.select("*", _grid_cell()).join(F.broadcast(grid), "cell").drop("cell")
        )


def expected_slugging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual and expected total bases per batted ball for each batter and season.

    A batter whose ``slg_on_contact`` is below ``xslg_on_contact`` has been unlucky.
    """
    contact = filter_measured_batted_balls(read_pitches(spark, data_dir))
    columns = [
        season(),
        "batter",
        "launch_speed",
        "launch_angle",
        total_bases().alias("bases"),
    ]
    balls = materialize(distinct_pitches(contact, *columns))
    surface = ContactSurface.fit(balls, F.col("bases"), highest=4) or ContactSurface(
        0.0, []
    )
    return (
        surface.apply(balls)
        .groupBy("season", "batter")
        .agg(
            F.count("*").alias("batted_balls"),
            F.avg("bases").alias("slg_on_contact"),
            F.avg("expected").alias("xslg_on_contact"),
        )
    )


def hit_probability_model(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Train on earlier seasons and predict hit probability for the latest season's batted balls.

    The feed's own xBA is never used, so the result can validate it and fill in missing values.
    Saves the model as ``hit_probability`` and reports its log loss against a baseline of the
    training hit rate.
    """
    contact = filter_measured_batted_balls(read_pitches(spark, data_dir))
    training, test = (
        distinct_pitches(
            split, "launch_speed", "launch_angle", is_hit().alias("is_hit")
        )
        for split in hold_out_latest_season(contact, F.col("game_year"))
    )
    fitted = ContactSurface.fit(training, F.col("is_hit").cast("int"), highest=1)
    if fitted is None:
        return local_table(spark, [], HIT_SCHEMA)
    store = Warehouse(spark, warehouse)
    store.save_document("models/hit_probability", asdict(fitted))
    surface = ContactSurface(**store.load_document("models/hit_probability"))
    prob_cols = F.lit(surface.mean).alias("base_rate"), clip_probability(
        F.col("expected")
    ).alias("p_hit")
    predictions = materialize(
        surface.apply(test).select(*PITCH_KEY, "is_hit", *prob_cols)
    )
    report_error(predictions, log_loss, F.col("is_hit"), "p_hit", "base_rate")
    return predictions
