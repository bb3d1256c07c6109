"""Season-level hitting metrics: rate statistics, contact quality and run expectancy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import fraction_where
from chalkline.functions.pitch import XWOBA, is_at_bat, is_batted_ball, is_hit
from chalkline.operators.summaries import summarize
from chalkline.plans.feed import (
    MEDIAN_XBA,
    unpivot_roles,
    distinct_pitches,
    season,
    with_xba,
)
from chalkline.plans.games import filter_regular_season
from chalkline.plans.leaderboards import QUALIFYING_PA, qualified_batters
from chalkline.plans.register import clean_register
from chalkline.plans.rosters import count_plate_appearances
from chalkline.sources.readers import read_pitches

# Tracking system definitions: the contact class for a barrel, the minimum hard-hit exit velocity
# in mph, and the sweet-spot launch angle range in degrees.
BARREL_CLASS = 6
HARD_HIT_MPH = 95
SWEET_SPOT_DEGREES = (8, 32)

# From the ninth inning on, a half-inning can end before the third out.
LAST_FULL_INNING = 8


def get_completed_plays(pitches: DataFrame, *roles: str) -> DataFrame:
    """Return deduplicated pitches that record a play outcome, with season and ``roles`` columns."""
    plays = pitches.filter(F.isnotnull("events") | (F.col("woba_denom") > 0))
    value_cols = ["woba_value", "woba_denom", "babip_value", "iso_value"]
    plays = distinct_pitches(
        plays, season(), *roles, "type", "events", XWOBA, *value_cols
    )
    return plays.fillna(0.0, value_cols)


def woba_denominator() -> Column:
    """Return an aggregate of wOBA-eligible plate appearances over :func:`get_completed_plays`."""
    return F.sum(F.when(F.col("woba_denom") > 0, F.col("woba_denom")))


def woba(*, expected: bool = False) -> Column:
    """Return the wOBA aggregate. With ``expected``, use the feed's estimate where available."""
    value = F.coalesce(XWOBA, "woba_value") if expected else F.col("woba_value")
    return F.sum(F.when(F.col("woba_denom") > 0, value)) / woba_denominator()


def compute_season_rates(pitches: DataFrame) -> DataFrame:
    """Compute at-bats, wOBA, xwOBA, BABIP and ISO per season and batter with a completed play."""
    is_in_play = is_batted_ball() & (F.col("events") != "home_run")
    return (
        get_completed_plays(pitches, "batter")
        .groupBy("season", "batter")
        .agg(
            F.count_if(is_at_bat()).alias("at_bats"),
            woba().alias("woba"),
            woba(expected=True).alias("xwoba"),
            F.avg(F.when(is_in_play, F.col("babip_value"))).alias("babip"),
            F.avg(F.when(is_at_bat(), F.col("iso_value"))).alias("iso"),
        )
    )


def batter_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's season wOBA, expected wOBA, BABIP and isolated power."""
    pitches = read_pitches(spark, data_dir)
    batters = count_plate_appearances(pitches)
    return batters.join(
        compute_season_rates(pitches), ["season", "batter"], "left"
    ).fillna(0, ["at_bats"])


def batter_profile(
    spark: SparkSession, data_dir: str, *, min_pa: int = QUALIFYING_PA
) -> DataFrame:
    """Join each qualified batter's WAR to their regular-season xBA and BABIP from the feed.

    Stat lines are joined by ID rather than name. Batters from untracked leagues are retained.
    """
    stats = qualified_batters(spark, data_dir, min_pa=min_pa)
    id_map = (
        clean_register(spark, data_dir)
        .groupBy(F.col("key_fangraphs").alias("idfg"))
        .agg(F.min("key_mlbam").alias("batter"))
    )
    pitches = filter_regular_season(read_pitches(spark, data_dir))
    keys = ["batter", "season"]
    counts = {"tracked_pa": F.struct("game_pk", "at_bat_number")}
    feed_stats = (
        summarize(with_xba(pitches).select("*", season()), keys, MEDIAN_XBA, counts)
        .join(compute_season_rates(pitches).select(*keys, "babip"), keys, "left")
        .join(id_map, "batter")
        .drop("batter")
    )
    profile = stats.join(id_map, "idfg", "left").join(
        feed_stats, ["idfg", "season"], "left"
    )
    return profile.fillna(0, ["tracked_pa"]).select(
        "season",
        "idfg",
        "name",
        "team",
        "pa",
        "war",
        "batter",
        "tracked_pa",
        "xba",
        "babip",
    )


def contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quality of contact made by each batter and allowed by each pitcher per season.

    Each metric ignores batted balls where its own measurement is null.
    """
    measure_cols = ["launch_speed", "launch_angle", "launch_speed_angle"]
    speed, angle, contact_class = map(F.col, measure_cols)
    batted_balls = read_pitches(spark, data_dir).filter(is_batted_ball())
    batted_balls = distinct_pitches(
        batted_balls, season(), "batter", "pitcher", *measure_cols
    )
    return (
        unpivot_roles(batted_balls, ["season", *measure_cols])
        .groupBy("season", "role", "player")
        .agg(
            F.count("*").alias("batted_balls"),
            F.avg(speed).alias("mean_exit_velocity"),
            F.max(speed).alias("max_exit_velocity"),
            fraction_where(contact_class == BARREL_CLASS).alias("barrel_rate"),
            fraction_where(speed >= HARD_HIT_MPH).alias("hard_hit_rate"),
            fraction_where(angle.between(*SWEET_SPOT_DEGREES)).alias("sweet_spot_rate"),
        )
    )


def xba_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare xBA with the observed hit rate, per season and xBA bucket of width 0.1.

    All game features depend on xBA, so ``mean_xba`` drifting from ``hit_rate`` signals a problem.
    """
    xba, hit = F.col("xba"), F.col("is_hit")
    pitches = with_xba(read_pitches(spark, data_dir))
    batted_balls = pitches.filter(F.isnotnull("events") & xba.between(0, 1))
    bucket = sum((xba >= tenths / 10).cast("int") for tenths in range(1, 10))
    return (
        distinct_pitches(batted_balls, season(), xba, is_hit().alias("is_hit"))
        .groupBy("season", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("batted_balls"),
            F.count_if(hit).alias("hits"),
            F.avg(xba).alias("mean_xba"),
            fraction_where(hit).alias("hit_rate"),
            F.avg((xba - hit.cast("int")) ** 2).alias("brier"),
        )
    )


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected runs for the rest of the half-inning, per season and base-out state."""
    half_inning_keys = ["game_pk", "half"]
    runner_cols = ["on_1b", "on_2b", "on_3b"]
    bases_mask = sum(
        F.isnotnull(base).cast("int") * 2**i for i, base in enumerate(runner_cols)
    )
    pitches = (
        read_pitches(spark, data_dir)
        .filter(F.col("inning") <= LAST_FULL_INNING)
        .withColumn(
            "half", 2 * F.col("inning") + (F.col("inning_topbot") == "Bot").cast("int")
        )
    )
    state = {
        "half": "half",
        "outs": "outs_when_up",
        "bases": bases_mask,
        "bat_score": "bat_score",
    }
    start_states = pitches.groupBy("game_pk", "at_bat_number").agg(
        *[F.min_by(value, "pitch_number").alias(name) for name, value in state.items()]
    )
    end_scores = pitches.groupBy(*half_inning_keys, season()).agg(
        F.max("post_bat_score").alias("final_score")
    )
    remaining_runs = F.col("final_score") - F.col("bat_score")
    return (
        start_states.filter(F.col("outs").between(0, 2))
        .join(end_scores, half_inning_keys)
        .groupBy("season", "outs", "bases")
        .agg(
            F.count("*").alias("pa"),
            F.avg(remaining_runs).alias("expected_runs"),
            fraction_where(remaining_runs > 0).alias("scoring_rate"),
        )
    )
