"""Opponent-adjusted season ratings for players and teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.mutual_ratings import fit_mutual_ratings
from chalkline.plans.feed import (
    to_role_layout,
    unpivot_roles,
    distinct_pitches,
    season,
    with_xba,
)
from chalkline.plans.games import unpivot_sides, build_game_results
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches

# League-average pseudo-observations added to each rating to shrink small samples toward the mean.
PRIOR_BATTED_BALLS = 50
PRIOR_GAMES = 10


def _with_season_mean(matchups: DataFrame, total: str, count: str) -> DataFrame:
    """Add ``mean``, the season's ``total`` per ``count``. Broadcasts one row per season."""
    season_means = matchups.groupBy("season").agg(
        (F.sum(total) / F.sum(count)).alias("mean")
    )
    return materialize(matchups.join(F.broadcast(season_means), "season"))


def opponent_adjusted_xba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batter's and pitcher's season xBA against league-average opponents.

    Fits a ridge regression with one effect per batter and one per pitcher. At the optimum, each
    effect is the shrunken mean residual after accounting for opponent effects. Convergence status
    is logged.
    """
    batted_balls = with_xba(read_pitches(spark, data_dir)).dropna(subset=["xba"])
    matchups = (
        distinct_pitches(batted_balls, season(), "batter", "pitcher", "xba")
        .groupBy("season", "batter", "pitcher")
        .agg(F.count("*").alias("balls"), F.sum("xba").alias("xba"))
    )
    matchups = _with_season_mean(matchups, "xba", "balls")
    residual = F.col("xba") - F.col("balls") * (F.col("mean") + F.col("rating"))
    effect = F.sum(residual) / (F.sum("balls") + PRIOR_BATTED_BALLS)
    ratings = fit_mutual_ratings(
        matchups, ["batter", "season"], ["pitcher", "season"], effect
    )
    effects = to_role_layout(ratings.left, "batter").unionByName(
        to_role_layout(ratings.right, "pitcher")
    )
    player_key = ["season", "role", "player"]
    return (
        unpivot_roles(matchups, ["season", "balls", "xba", "mean"])
        .groupBy(*player_key)
        .agg(
            F.sum("balls").alias("xba_count"),
            (F.sum("xba") / F.sum("balls")).alias("raw_xba"),
            F.max("mean").alias("mean"),
        )
        .join(effects, player_key)
        .withColumn("adjusted_xba", F.col("mean") + F.col("rating"))
        .drop("mean", "rating")
    )


def team_run_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's offence and defence per season as multiples of league-average scoring.

    Offence is the ratio of runs scored to the runs expected from an average offence against the
    same defences. Defence is the equivalent ratio for runs allowed, so lower is better. Convergence
    status is logged.
    """
    sum_columns = ["games", "runs_scored", "runs_allowed"]
    sums = [F.sum(name).alias(name) for name in sum_columns]
    team_games = unpivot_sides(
        build_game_results(read_pitches(spark, data_dir))
    ).withColumn("games", F.lit(1))
    matchups = team_games.groupBy("season", "team", "opponent").agg(*sums)
    matchups = _with_season_mean(matchups, "runs_scored", "games").filter(
        F.col("mean") > 0
    )

    # Iterate in log space so that every estimate maps to a positive rating.
    actual = F.sum(F.col("runs_scored") / F.col("mean")) + PRIOR_GAMES
    expected = F.sum(F.col("games") * F.exp("rating")) + PRIOR_GAMES
    team_key = ["season", "team"]
    ratings = fit_mutual_ratings(
        matchups, team_key, ["season", "opponent"], F.log(actual / expected)
    )
    offence, defence = (
        df.withColumnRenamed("opponent", "team").select(
            *team_key, F.exp("rating").alias(name)
        )
        for df, name in [(ratings.left, "offence"), (ratings.right, "defence")]
    )
    return (
        matchups.groupBy(*team_key)
        .agg(*sums)
        .join(offence, team_key)
        .join(defence, team_key)
    )
