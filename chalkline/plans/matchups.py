"""Pitcher-versus-batter matchup statistics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.numbers import format_rate
from chalkline.functions.pitch import count_pitches_in_block, is_strikeout, pitch_block
from chalkline.operators.ordering import with_row_number
from chalkline.operators.skew import find_hot_keys, salted_join
from chalkline.operators.trailing import trailing_sums
from chalkline.plans.feed import distinct_pitches, with_xba
from chalkline.plans.games import find_batters, find_starters
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches

MATCHUP_KEY = ["pitcher", "batter"]


def extract_matchup_events(pitches: DataFrame, *outcome_columns: str) -> DataFrame:
    """Reduce pitches to one row per plate appearance plus one per pitch that has an outcome.

    Both row types are deduplicated in a single shuffle. Plate appearance rows have ``is_pa`` set
    and null outcomes. They are keyed by date and at-bat number, so a matchup with the same at-bat
    number in both games of a doubleheader is counted once.
    """
    pitch_columns = ["game_pk", "pitch_number", *outcome_columns]
    has_outcome = F.greatest(F.lit(False), *map(F.isnotnull, outcome_columns))
    pa_flags = F.when(has_outcome, F.lit([True, False])).otherwise(F.lit([True]))
    pa_key = [*MATCHUP_KEY, "game_date", "at_bat_number"]
    events = pitches.select(*pa_key, *pitch_columns, F.explode(pa_flags).alias("is_pa"))
    masked_columns = {
        name: F.when(~F.col("is_pa"), F.col(name)) for name in pitch_columns
    }
    return events.withColumns(masked_columns).distinct()


def count_events(pitches: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count events per matchup and outcome. Rows with null ``events`` count plate appearances."""
    events = extract_matchup_events(pitches, "events")
    return events.groupBy(*group_by, *MATCHUP_KEY, "events").agg(
        F.count("*").alias("event_count")
    )


def with_event_rates(event_counts: DataFrame, *group_by: str) -> DataFrame:
    """Add each matchup's plate appearances (``total_abs``) and each outcome's rate (``pct``).

    Each window partition has one row per outcome type, regardless of the plate appearance count.
    """
    matchup_window = Window.partitionBy(*MATCHUP_KEY, *group_by)
    total_pa = F.max(F.when(F.isnull("events"), F.col("event_count"))).over(
        matchup_window
    )
    with_totals = event_counts.withColumn("total_abs", total_pa)
    return with_totals.withColumn("pct", F.col("event_count") / F.col("total_abs"))


def summarize_strikeouts(rates: DataFrame, *group_by: str) -> DataFrame:
    """Compute each pitcher's strikeout rate from the output of :func:`with_event_rates`.

    The legacy rate sums ``total_abs`` over the outcome rows, counting a matchup once per outcome
    type. It understates the true rate and is kept for comparison with legacy figures.
    """
    strikeouts = F.sum(F.when(is_strikeout(), F.col("event_count")).otherwise(0))
    pa = F.sum(F.when(F.isnull("events"), F.col("total_abs")).otherwise(0))
    legacy_pa = F.sum(F.when(F.isnotnull("events"), F.col("total_abs")).otherwise(0))
    return rates.groupBy(*group_by, "pitcher").agg(
        strikeouts.alias("strikeouts"),
        pa.alias("pa"),
        legacy_pa.alias("legacy_pa"),
        F.try_divide(strikeouts, pa).alias("k_rate"),
        F.try_divide(strikeouts, legacy_pa).alias("k_rate_legacy"),
    )


def matchup_pa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plate appearances per pitcher-batter matchup."""
    pa_count = F.count_distinct("game_date", "at_bat_number").alias("total_abs")
    return read_pitches(spark, data_dir).groupBy(*MATCHUP_KEY).agg(pa_count)


def matchup_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each outcome per pitcher-batter matchup."""
    outcomes = read_pitches(spark, data_dir).dropna(subset=["events"])
    outcomes = distinct_pitches(outcomes, *MATCHUP_KEY, "events")
    return outcomes.groupBy(*MATCHUP_KEY, "events").agg(
        F.count("*").alias("event_count")
    )


def matchup_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome's share of plate appearances per pitcher-batter matchup."""
    return with_event_rates(count_events(read_pitches(spark, data_dir))).dropna(
        subset=["events"]
    )


def strikeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strikeouts per plate appearance by pitcher and season, as numbers and as text.

    ``k_rate_legacy`` counts a matchup's plate appearances once per outcome type.
    """
    counts = count_events(
        read_pitches(spark, data_dir), F.year("game_date").alias("season")
    )
    formatted = {
        "k_rate_text": format_rate("strikeouts", "pa"),
        "k_rate_legacy_text": format_rate("strikeouts", "legacy_pa"),
    }
    return summarize_strikeouts(
        with_event_rates(counts, "season"), "season"
    ).withColumns(formatted)


def matchup_pitch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pitcher's batters by pitches thrown to them.

    This measures workload. For plate appearance counts, see ``matchup_pa``.
    """
    pitches = read_pitches(spark, data_dir)
    counts = (
        pitches.groupBy(*MATCHUP_KEY, "game_pk", "at_bat_number", pitch_block())
        .agg(count_pitches_in_block().alias("pitches"))
        .groupBy(*MATCHUP_KEY)
        .agg(F.sum("pitches").alias("pitch_count"))
    )
    hot_keys = find_hot_keys(pitches, ["pitcher"])
    return with_row_number(
        counts, ["pitcher"], [F.desc("pitch_count"), "batter"], "place", hot_keys
    )


def lineup_starter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each lineup's results against the opposing starter over all prior dates.

    Cumulative totals are computed once per matchup and looked up by game date, which avoids
    joining every game to every earlier plate appearance.
    """
    pitches = with_xba(read_pitches(spark, data_dir))
    opposing_side = F.when(F.col("side") == "home", "away").otherwise("home")
    starters = find_starters(pitches).select(
        "game_pk", opposing_side.alias("side"), "pitcher"
    )
    matchups = materialize(find_batters(pitches).join(starters, ["game_pk", "side"]))

    strikeout = F.when(is_strikeout(), 1)
    events = extract_matchup_events(
        pitches.withColumn("strikeouts", strikeout), "strikeouts", "xba"
    )
    counts = {
        "pa": F.col("is_pa").cast("int"),
        "xba_count": F.isnotnull("xba").cast("int"),
    }
    matchup_date_key = [*MATCHUP_KEY, "game_date"]
    lookup_dates = matchups.select(*matchup_date_key)
    timeline = events.withColumns(counts).unionByName(
        lookup_dates, allowMissingColumns=True
    )
    prior_totals = trailing_sums(
        timeline, MATCHUP_KEY, ["strikeouts", "xba", *counts], days=None
    )

    strikeouts = F.zeroifnull(F.sum("strikeouts"))
    pa = F.zeroifnull(F.sum("pa"))
    return (
        salted_join(matchups, prior_totals, matchup_date_key)
        .groupBy("game_pk", "side", F.col("pitcher").alias("starter"))
        .agg(
            F.count("pa").alias("batters_faced"),
            pa.alias("pa"),
            strikeouts.alias("strikeouts"),
            F.try_divide(strikeouts, pa).alias("k_rate"),
            F.try_divide(F.sum("xba"), F.sum("xba_count")).alias("mean_xba"),
        )
    )
