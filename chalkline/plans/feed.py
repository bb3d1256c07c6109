"""Pitch feed scans, shared transformations and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import Day
from chalkline.functions.pitch import (
    PITCH_KEY,
    ROLES,
    XBA,
    count_pitches_in_block,
    is_batted_ball,
    is_late_arriving,
    opponent_for_side,
    pitch_block,
    pitching_side,
    team_for_side,
)
from chalkline.operators.skew import find_hot_keys
from chalkline.operators.summaries import Median
from chalkline.sources.readers import read_pitches

SCAN_COLUMNS = [
    "game_date",
    "home_team",
    "away_team",
    "inning",
    "inning_topbot",
    "batter",
    "pitcher",
    "pitch_type",
    "description",
    "events",
    "pfx_z",
    XBA,
]

MEDIAN_XBA = Median("xba", identity=PITCH_KEY)


def distinct_pitches(pitches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per pitch, with the pitch key and ``columns``.

    Duplicates in the feed are exact copies, so only the selected columns need to be shuffled.
    """
    return pitches.select(*PITCH_KEY, *columns).distinct()


def with_xba(pitches: DataFrame) -> DataFrame:
    """Rename the feed's expected batting average column to ``xba``."""
    return pitches.withColumnRenamed(XBA, "xba")


def unpivot_roles(pitches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot batter and pitcher into ``role`` and ``player``, so one plan handles both."""
    return pitches.unpivot(list(columns), ROLES, "role", "player")


def to_role_layout(players: DataFrame, role: str) -> DataFrame:
    """Convert a batter-only or pitcher-only table to the schema of :func:`unpivot_roles`."""
    return players.withColumnRenamed(role, "player").withColumn("role", F.lit(role))


def season() -> Column:
    """Return ``game_year`` aliased to ``season``, the name used in all outputs."""
    return F.col("game_year").alias("season")


def scan_pitches(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Day | None = None,
    last_day: Day | None = None
) -> DataFrame:
    """Read deduplicated pitches in an inclusive date range, with the commonly used columns.

    Omitting a bound leaves that end of the range open.
    """
    return distinct_pitches(
        read_pitches(spark, data_dir, first_day, last_day), *SCAN_COLUMNS
    )


def scan_team_game(
    spark: SparkSession,
    data_dir: str,
    *,
    team: str | None = None,
    day: Day | None = None
) -> DataFrame:
    """Read pitches with their pitching team, optionally filtered by team or day.

    Both games of a doubleheader are included; an off day returns no rows.
    """
    side = pitching_side()
    pitches = read_pitches(spark, data_dir, day, day).select(
        team_for_side(side).alias("team"),
        "game_date",
        opponent_for_side(side).alias("opponent"),
        side.alias("side"),
        *PITCH_KEY,
        "inning",
        "pitcher",
        "batter",
    )
    return (
        pitches if team is None else pitches.filter(F.col("team") == team)
    ).distinct()


def latest_pitches(
    spark: SparkSession, data_dir: str, *, per_pitcher: int = 4
) -> DataFrame:
    """Return a preview of each pitcher's latest pitches, ranked newest first."""
    detail_cols = ["batter", "pitch_type", "release_speed", "description", "events"]
    pitches = read_pitches(spark, data_dir).select(
        "pitcher", "game_date", *PITCH_KEY, *detail_cols
    )

    def keep_latest(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc, ["game_date", *PITCH_KEY])
        )
        ranked = df.withColumn("place", F.dense_rank().over(window))
        return ranked.filter(F.col("place") <= per_pitcher)

    def keep_latest_per_day(df: DataFrame) -> DataFrame:
        return keep_latest(df.distinct(), "pitcher", "game_date").drop("place")

    # Duplicates share a dense rank, and Spark also applies a small rank limit map-side. Only a few
    # rows per pitcher are shuffled, so deduplication can happen afterwards.
    hot_keys = find_hot_keys(pitches, ["pitcher"])
    ranked = keep_latest(
        hot_keys.route(pitches, lambda df: df, keep_latest_per_day), "pitcher"
    )
    return ranked.select(
        "pitcher", "place", "game_date", *PITCH_KEY, *detail_cols
    ).distinct()


def pitch_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, late-arriving pitches, gaps and batted balls missing xBA per game.

    Plate appearances and pitches are numbered from 1, so there is a gap when the maximum number
    exceeds the count. A game missing either half of the first inning is missing a starter.
    """
    game_keys = ["game_pk", "game_date"]
    is_first_inning = F.col("inning") == 1
    is_top = F.col("inning_topbot") == "Top"
    flags = {
        "late_pitches": is_late_arriving(),
        "missing_xba": is_batted_ball() & F.isnull(XBA),
        "endings": F.isnotnull("events"),
        "opening_top": is_first_inning & is_top,
        "opening_bottom": is_first_inning & ~is_top,
    }
    blocks = (
        read_pitches(spark, data_dir)
        .groupBy(*game_keys, "at_bat_number", pitch_block())
        .agg(
            F.count("*").alias("copies"),
            F.max("pitch_number").alias("last_pitch"),
            count_pitches_in_block().alias("pitches"),
            *[count_pitches_in_block(flag).alias(name) for name, flag in flags.items()],
        )
    )
    appearances = blocks.groupBy(*game_keys, "at_bat_number").agg(
        F.max("last_pitch").alias("last_pitch"),
        *[F.sum(name).alias(name) for name in ["copies", "pitches", *flags]],
    )
    return appearances.groupBy(*game_keys).agg(
        F.sum("pitches").alias("pitches"),
        F.sum(F.col("copies") - F.col("pitches")).alias("repeated_rows"),
        F.sum("late_pitches").alias("late_pitches"),
        (F.max("at_bat_number") - F.count("*")).alias("missing_pas"),
        F.sum(F.col("last_pitch") - F.col("pitches")).alias("missing_pitches"),
        F.count_if(F.col("endings") == 0).alias("unfinished_pas"),
        F.sum("missing_xba").alias("missing_xba"),
        ((F.sum("opening_top") > 0) & (F.sum("opening_bottom") > 0)).alias(
            "has_starters"
        ),
    )
