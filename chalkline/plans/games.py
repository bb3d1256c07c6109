"""Game-level tables derived from the pitch feed: participants, starters and results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.pitch import (
    SIDES,
    batting_side,
    opponent_for_side,
    pitching_side,
    pitch_order_key,
    team_for_side,
)
from chalkline.plans.feed import season
from chalkline.sources.readers import read_pitches

GAME_HEADER_COLUMNS = ["game_pk", "game_date", "home_team", "away_team"]
SCORE_COLUMNS = ["home_score", "away_score", "total_runs"]


def list_games(pitches: DataFrame) -> DataFrame:
    """Return each game's ID, date and teams."""
    return pitches.select(*GAME_HEADER_COLUMNS).distinct()


def final_score_aggregates() -> list[Column]:
    """Return per-game aggregates for ``SCORE_COLUMNS``. Using max tolerates duplicates and gaps."""
    home = F.max("post_home_score")
    away = F.max("post_away_score")
    return [
        score.alias(name)
        for score, name in zip([home, away, home + away], SCORE_COLUMNS)
    ]


def build_game_results(pitches: DataFrame) -> DataFrame:
    """Return one row per game with its header columns, season, type, final score and innings."""
    games = pitches.groupBy(*GAME_HEADER_COLUMNS, season(), "game_type")
    return games.agg(*final_score_aggregates(), F.max("inning").alias("innings"))


def get_final_scores(pitches: DataFrame) -> DataFrame:
    """Return the final score per ``game_pk``, reading only three columns of the feed."""
    return pitches.groupBy("game_pk").agg(*final_score_aggregates())


def filter_regular_season(pitches: DataFrame) -> DataFrame:
    """Exclude spring training, exhibition and playoff games."""
    return pitches.filter(F.col("game_type") == "R")


def unpivot_sides(games: DataFrame) -> DataFrame:
    """Unpivot each scored game into two rows, one per team."""
    side = F.col("side")
    home = F.col("home_score")
    away = F.col("away_score")
    return games.withColumn("side", F.explode(F.lit(SIDES))).select(
        "game_pk",
        "side",
        "season",
        team_for_side(side).alias("team"),
        opponent_for_side(side).alias("opponent"),
        "game_date",
        F.when(side == "home", home).otherwise(away).alias("runs_scored"),
        F.when(side == "home", away).otherwise(home).alias("runs_allowed"),
    )


def find_starters(pitches: DataFrame) -> DataFrame:
    """Return each side's earliest first-inning pitcher. A missing half-inning yields no row."""
    return (
        pitches.filter(F.col("inning") == 1)
        .groupBy("game_pk", pitching_side().alias("side"), "game_date")
        .agg(F.min_by("pitcher", pitch_order_key()).alias("pitcher"))
    )


def find_batters(pitches: DataFrame) -> DataFrame:
    """Return the distinct batters per game and side, including substitutes."""
    return pitches.select(
        "game_pk", batting_side().alias("side"), "game_date", "batter"
    ).distinct()


def game_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tracked game with its date and teams."""
    return list_games(read_pitches(spark, data_dir))


def starting_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each side's starter in every game, even if a reliever finished the first inning."""
    return find_starters(read_pitches(spark, data_dir))


def game_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each side's batters in every game, including substitutes."""
    return find_batters(read_pitches(spark, data_dir))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's final score, total runs, innings and winner (null for a tie)."""
    home_margin = F.col("home_score") - F.col("away_score")
    winner = F.when(home_margin > 0, F.col("home_team")).when(
        home_margin < 0, F.col("away_team")
    )
    return build_game_results(read_pitches(spark, data_dir)).withColumn(
        "winner", winner
    )
