"""Fatigue indicators for starting pitchers, between and within games."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.numbers import fraction_where
from chalkline.functions.pitch import ends_plate_appearance, is_strikeout, pitching_side
from chalkline.operators.ordering import with_row_number
from chalkline.operators.skew import find_hot_keys, salted_join
from chalkline.operators.trailing import days_before
from chalkline.plans.feed import distinct_pitches
from chalkline.plans.form import LOOKBACK_DAYS
from chalkline.plans.games import find_starters
from chalkline.plans.hitting import get_completed_plays, woba
from chalkline.sources.readers import read_pitches

# Pitch type codes for the four-seam fastball, two-seam fastball and sinker.
FASTBALLS = ["FF", "FT", "SI"]

LAST_COUNTED_TURN = 3


def starter_rest(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute rest days and last-outing pitch count and velocity for both starters in each game.

    ``speed_change`` is that outing's mean fastball velocity minus the mean over the lookback
    window. A velocity drop signals fatigue or injury earlier than results do. An outing includes
    all of a pitcher's pitches on one date.
    """
    pitches = read_pitches(spark, data_dir)
    outing_key = ["pitcher", "game_date"]
    fastball_speed = F.when(
        F.col("pitch_type").isin(FASTBALLS), F.col("release_speed")
    ).alias("speed")
    outings = (
        distinct_pitches(pitches, *outing_key, fastball_speed)
        .groupBy(*outing_key)
        .agg(
            F.count("*").alias("pitches"),
            F.count("speed").alias("fastballs"),
            F.sum("speed").alias("speed_sum"),
        )
    )
    pitcher_window = Window.partitionBy("pitcher").orderBy("game_date")
    lookback_window = days_before(["pitcher"], lookback_days)
    last_speed = F.lag(F.try_divide("speed_sum", "fastballs")).over(pitcher_window)
    baseline_speed = F.try_divide(
        F.sum("speed_sum").over(lookback_window),
        F.sum("fastballs").over(lookback_window),
    )
    rest_features = outings.select(
        *outing_key,
        F.datediff("game_date", F.lag("game_date").over(pitcher_window)).alias(
            "days_since_outing"
        ),
        F.lag("pitches").over(pitcher_window).alias("last_pitches"),
        last_speed.alias("last_speed"),
        (last_speed - baseline_speed).alias("speed_change"),
    )
    starters = find_starters(pitches)
    joined = salted_join(
        starters, rest_features, outing_key, hot=find_hot_keys(pitches, ["pitcher"])
    )
    return joined.select(*starters.columns, *rest_features.drop(*outing_key).columns)


def times_through_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each starter's season splits for the first, second and third time facing a batter.

    Batters adjust and pitchers tire, so leaving a starter in longer raises the run total.
    ``turn`` is capped at 3. Only completed plate appearances against the starter are counted.
    """
    pitches = read_pitches(spark, data_dir)
    final_pitches = pitches.filter(ends_plate_appearance()).withColumn(
        "side", pitching_side()
    )
    plays = get_completed_plays(final_pitches, "side", "pitcher", "batter")
    starter_plays = plays.join(
        find_starters(pitches), ["game_pk", "side", "pitcher"], "left_semi"
    )
    partition_by = ["game_pk", "side", "batter"]
    order_by = ["at_bat_number", "pitch_number"]
    numbered = with_row_number(
        starter_plays,
        partition_by,
        order_by,
        "turn",
        find_hot_keys(pitches, ["game_pk"]),
    )
    capped_turn = F.least("turn", F.lit(LAST_COUNTED_TURN)).alias("turn")
    return numbered.groupBy("season", "pitcher", capped_turn).agg(
        F.count("*").alias("pa"),
        fraction_where(is_strikeout()).alias("k_rate"),
        woba().alias("woba"),
        woba(expected=True).alias("xwoba"),
    )
