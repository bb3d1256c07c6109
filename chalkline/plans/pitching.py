"""Pitcher statistics: pitch outcomes, splits, arsenals and expected ERA."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.operators.ordering import with_row_number
from chalkline.operators.skew import find_hot_keys, salted_join
from chalkline.plans.feed import distinct_pitches, season
from chalkline.plans.hitting import get_completed_plays, woba, woba_denominator
from chalkline.plans.leaderboards import season_pitching
from chalkline.plans.register import clean_register
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches

INCHES_PER_FOOT = 12


def count_pitches(pitches: DataFrame, *columns: str) -> DataFrame:
    """Count distinct pitches grouped by ``columns``, excluding rows with a null in any of them."""
    deduplicated = distinct_pitches(pitches.dropna(subset=columns), *columns)
    return deduplicated.groupBy(*columns).agg(F.count("*").alias("pitch_count"))


def pitch_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pitcher's pitches by date, pitch type and outcome."""
    pitches = read_pitches(spark, data_dir)
    return count_pitches(pitches, "pitcher", "game_date", "pitch_type", "description")


def movement_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pitcher's pitches by vertical movement value, ranked by ascending value."""
    pitches = read_pitches(spark, data_dir)
    # Adding zero normalizes -0.0 to 0.0.
    counts = count_pitches(
        pitches.withColumn("pfx_z", F.col("pfx_z") + 0.0), "pitcher", "pfx_z"
    )
    hot_keys = find_hot_keys(pitches, ["pitcher"])
    ranked = with_row_number(counts, ["pitcher"], ["pfx_z"], "place", hot_keys)
    return ranked.select("pitcher", "place", "pfx_z", "pitch_count")


def pitcher_event_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pitcher's distinct events; null represents pitches with no play-ending event."""
    return read_pitches(spark, data_dir).select("pitcher", "events").distinct()


def pitch_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pitcher's pitch outcomes by seven dimensions, with their share of each split."""
    numeric_splits = {
        "batter": "batter",
        "month": "month",
        "inning": "inning",
        "game": "game_pk",
    }
    string_splits = {
        "stand": "stand",
        "stadium": "home_team",
        "pitch_type": "pitch_type",
    }
    # Cast numeric values to strings only after aggregating, when there are far fewer rows.
    value_exprs = [f"bigint({column}), NULL" for column in numeric_splits.values()]
    value_exprs += [f"NULL, {column}" for column in string_splits.values()]
    stack_args = ", ".join(
        f"{position}, {expr}" for position, expr in enumerate(value_exprs)
    )
    pitches = read_pitches(spark, data_dir).dropna(subset=["description"])
    dimensions = [
        "batter",
        F.month("game_date").alias("month"),
        "inning",
        *string_splits.values(),
    ]
    split_key = ["pitcher", "position", "number", "text"]
    counts = (
        distinct_pitches(pitches, "pitcher", "description", *dimensions)
        .selectExpr(
            "*", f"stack({len(value_exprs)}, {stack_args}) AS (position, number, text)"
        )
        .groupBy(*split_key, "description")
        .agg(F.count("*").alias("pitch_count"))
    )
    # Each window partition has one row per outcome type, regardless of the split's pitch count.
    total = F.sum("pitch_count").over(Window.partitionBy(*split_key))
    return counts.select(
        "pitcher",
        F.get(F.lit([*numeric_splits, *string_splits]), "position").alias("split"),
        F.coalesce("text", F.col("number").cast("string")).alias("split_value"),
        "description",
        "pitch_count",
        (F.col("pitch_count") / total).alias("share"),
    ).dropna(subset=["split_value"])


def pitch_arsenal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, velocity, spin, extension and movement by season, pitcher and pitch type.

    Movement is in inches, both raw and relative to the season average for the pitch type.
    """
    metrics = {
        "velocity": "release_speed",
        "spin": "release_spin",
        "extension": "release_extension",
    }
    movement = {"move_x": "pfx_x", "move_z": "pfx_z"}
    pitches = read_pitches(spark, data_dir).dropna(subset=["pitch_type"])
    arsenal = materialize(
        distinct_pitches(
            pitches,
            season(),
            "pitcher",
            "pitch_type",
            *metrics.values(),
            *movement.values(),
        )
        .groupBy("season", "pitcher", "pitch_type")
        .agg(
            F.count("*").alias("pitch_count"),
            *[F.avg(source).alias(name) for name, source in metrics.items()],
            *[
                (F.avg(source) * INCHES_PER_FOOT).alias(name)
                for name, source in movement.items()
            ],
            *[
                F.count(source).alias(f"{name}_count")
                for name, source in movement.items()
            ],
        )
    )

    def weighted_avg(name: str) -> Column:
        weight = F.col(f"{name}_count")
        return F.try_divide(F.sum(F.col(name) * weight), F.sum(weight)).alias(
            f"{name}_avg"
        )

    league_averages = arsenal.groupBy("season", "pitch_type").agg(
        *map(weighted_avg, movement)
    )
    total_pitches = F.sum("pitch_count").over(Window.partitionBy("pitcher", "season"))
    return salted_join(arsenal, league_averages, ["season", "pitch_type"]).select(
        "season",
        "pitcher",
        "pitch_type",
        "pitch_count",
        (F.col("pitch_count") / total_pitches).alias("usage"),
        *metrics,
        *movement,
        *[
            (F.col(name) - F.col(f"{name}_avg")).alias(f"{name}_vs_avg")
            for name in movement
        ],
    )


def expected_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pitcher's season expected wOBA allowed to the ERA scale.

    Runs scale roughly with wOBA squared, since scoring requires both reaching base and advancing.
    The squared values are scaled so that each season's mean, weighted by batters faced, equals that
    season's leaderboard ERA. An ``era`` above ``xera`` suggests bad luck or poor fielding.
    """
    xwoba_allowed = materialize(
        get_completed_plays(read_pitches(spark, data_dir), "pitcher")
        .groupBy("season", "pitcher")
        .agg(
            woba_denominator().alias("batters_faced"),
            woba(expected=True).alias("xwoba"),
        )
        .dropna(subset=["xwoba"])
    )
    # The leaderboard encodes thirds of an inning as .1 and .2.
    innings = (F.floor("ip") + F.round(F.col("ip") % 1 * 10) / 3).alias("innings")
    leaderboard = (
        season_pitching(spark, data_dir)
        .select("season", "idfg", "er", innings)
        .dropna()
    )
    id_lookup = clean_register(spark, data_dir).select(
        F.col("key_fangraphs").alias("idfg"), F.col("key_mlbam").alias("pitcher")
    )
    actual_era = leaderboard.join(id_lookup, "idfg").select(
        "season",
        "pitcher",
        F.try_divide(9.0 * F.col("er"), F.col("innings")).alias("era"),
    )

    xwoba_squared = F.col("xwoba") ** 2
    batters_faced = F.col("batters_faced")
    league_era = F.try_divide(9.0 * F.sum("er"), F.sum("innings")).alias("league_era")
    season_stats = (
        xwoba_allowed.groupBy("season")
        .agg(
            (F.sum(xwoba_squared * batters_faced) / F.sum(batters_faced)).alias(
                "mean_square"
            )
        )
        .join(leaderboard.groupBy("season").agg(league_era), "season", "left")
    )
    xera = F.col("league_era") * F.try_divide(xwoba_squared, F.col("mean_square"))
    # Safe to broadcast: one row per season.
    return (
        xwoba_allowed.join(F.broadcast(season_stats), "season")
        .join(actual_era, ["season", "pitcher"], "left")
        .select(*xwoba_allowed.columns, "league_era", xera.alias("xera"), "era")
        .withColumn("era_minus_xera", F.col("era") - F.col("xera"))
    )
