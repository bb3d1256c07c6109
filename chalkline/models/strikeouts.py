"""Strikeout probability for any pitcher-batter matchup, including previously unseen ones."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.pitch import ROLES, is_strikeout
from chalkline.models.evaluation import (
    log_odds_to_probability,
    hold_out_latest_season,
    log_loss,
    report_error,
)
from chalkline.operators.skew import find_hot_keys, salted_join
from chalkline.plans.feed import unpivot_roles, distinct_pitches
from chalkline.session import local_table, materialize
from chalkline.sources.readers import read_pitches

# Bounds on the prior strength: league-average plate appearances added to each player's totals.
MIN_PRIOR_PA = 30
MAX_PRIOR_PA = 3_000

STRIKEOUT_SCHEMA = """
    game_pk bigint, at_bat_number int, pitch_number int, pitcher bigint, batter bigint,
    is_strikeout boolean, base_rate double, p_strikeout double
"""


def estimate_prior_strengths(
    player_stats: DataFrame, league_rate: float
) -> dict[str, int]:
    """Estimate each role's prior strength, in plate appearances, by the method of moments.

    Variance in rates beyond sampling noise is attributed to talent. The lower the talent variance,
    the more strongly players are shrunk towards the league rate.
    """
    noise_var = league_rate * (1 - league_rate)
    pa = F.col("pa")
    excess_var = (F.col("strikeouts") - pa * league_rate) ** 2 / pa - noise_var
    talent_vars = (
        player_stats.groupBy("role").agg(F.sum(excess_var) / F.sum(pa)).collect()
    )
    return {
        role: max(
            MIN_PRIOR_PA, round(noise_var / max(talent_var, noise_var / MAX_PRIOR_PA))
        )
        for role, talent_var in talent_vars
    }


def matchup_strikeout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the strikeout probability for each plate appearance in the latest season.

    Each player's rate in earlier seasons is shrunk towards the league rate, and the pitcher and
    batter shift the league log odds independently. Unseen players are treated as league average.
    Reports the log loss against a league-rate baseline.
    """
    plate_appearances = read_pitches(spark, data_dir).dropna(subset=["events"])
    raw_training, raw_test = hold_out_latest_season(
        plate_appearances, F.col("game_year")
    )
    training, test = (
        distinct_pitches(
            split, "pitcher", "batter", is_strikeout().alias("is_strikeout")
        )
        for split in (raw_training, raw_test)
    )
    player_stats = materialize(
        unpivot_roles(training, ["is_strikeout"])
        .groupBy("player", "role")
        .agg(F.count("*").alias("pa"), F.count_if("is_strikeout").alias("strikeouts"))
    )
    pa, strikeouts = player_stats.agg(F.sum("pa"), F.sum("strikeouts")).first()
    if not pa:
        return local_table(spark, [], STRIKEOUT_SCHEMA)

    league_rate = (strikeouts + 1) / (pa + 2)
    league_log_odds = math.log(league_rate / (1 - league_rate))
    scored, log_odds = test, F.lit(league_log_odds)
    priors = estimate_prior_strengths(player_stats, league_rate)
    for role in ROLES:
        rate = (F.col("strikeouts") + priors[role] * league_rate) / (
            F.col("pa") + priors[role]
        )
        shift = (F.log(rate / (1 - rate)) - league_log_odds).alias(f"{role}_shift")
        shifts = player_stats.filter(F.col("role") == role).select(
            F.col("player").alias(role), shift
        )
        scored = salted_join(
            scored, shifts, [role], "left", find_hot_keys(raw_test, [role])
        )
        log_odds += F.zeroifnull(f"{role}_shift")

    probability = log_odds_to_probability(log_odds).alias("p_strikeout")
    base_rate = F.lit(strikeouts / pa).alias("base_rate")
    predictions = materialize(scored.select(*test.columns, base_rate, probability))
    report_error(
        predictions, log_loss, F.col("is_strikeout"), "p_strikeout", "base_rate"
    )
    return predictions
