"""Fielding metrics that compare actual outs with expected outs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.pitch import XBA, is_batted_ball
from chalkline.plans.feed import distinct_pitches, season
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches

# Ball-in-play outcomes where the fielder did not record an out.
HIT_OR_ERROR_EVENTS = ["single", "double", "triple", "field_error"]


def fielder_outs_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fielder's outs saved above average, per season and position.

    A batted ball's out probability is 1 - xBA. The position's average rate of outs above expected
    is subtracted, so outs saved sum to 0 for each position. Home runs are excluded.
    """
    position = F.col("hit_location")
    group_keys = ["season", "position"]
    is_in_play = (
        is_batted_ball() & (F.col("events") != "home_run") & position.between(1, 9)
    )
    balls_in_play = read_pitches(spark, data_dir).filter(
        is_in_play & F.col(XBA).between(0, 1)
    )
    fielder = F.get(
        F.array("pitcher", *[f"fielder_{n}" for n in range(2, 10)]), position - 1
    )
    columns = [
        season(),
        position.alias("position"),
        fielder.alias("fielder"),
        "events",
        XBA,
    ]
    fielders = materialize(
        distinct_pitches(balls_in_play, *columns)
        .dropna(subset=["fielder"])
        .groupBy(*group_keys, "fielder")
        .agg(
            F.count("*").alias("chances"),
            F.count_if(~F.col("events").isin(HIT_OR_ERROR_EVENTS)).alias("outs"),
            F.sum(1 - F.col(XBA)).alias("expected_outs"),
        )
    )
    excess_outs = F.col("outs") - F.col("expected_outs")
    rates = fielders.groupBy(*group_keys).agg(
        (F.sum(excess_outs) / F.sum("chances")).alias("rate")
    )
    outs_saved = excess_outs - F.col("chances") * F.col("rate")
    # The rates table has only nine rows per season, so it is safe to broadcast.
    return (
        fielders.join(F.broadcast(rates), group_keys)
        .withColumn("outs_saved", outs_saved)
        .drop("rate")
    )
