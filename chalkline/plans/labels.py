"""Label games against their betting lines to build the training table and analyze the market."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.betting import label_counts, total_label
from chalkline.functions.numbers import TOLERANCE
from chalkline.plans.features import (
    PITCH_COUNT,
    build_scored_features,
    condense_pitches,
    build_game_summaries,
    feature_names,
)
from chalkline.plans.games import GAME_HEADER_COLUMNS, build_game_results
from chalkline.plans.odds import read_lines
from chalkline.plans.pitch_store import load_pitch_sources
from chalkline.session import local_table
from chalkline.sources.readers import read_pitches
from chalkline.sources.tables import KeyedTable, KeyViolation, check_key
from chalkline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def settle_games(scored_games: DataFrame, lines: DataFrame) -> DataFrame:
    """Add lines, prices and ``label`` to games with ``total_runs``; null if odds are missing."""
    games = scored_games.join(lines, "game_pk", "left")
    return games.withColumn("label", total_label("total_runs", "close_ou"))


def read_settled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all played games settled against their lines, for jobs that do not need features."""
    return settle_games(
        build_game_results(read_pitches(spark, data_dir)), read_lines(spark, data_dir)
    )


def read_labelled_games(
    store: Warehouse, data_dir: str, corrected: bool = False
) -> DataFrame:
    """Compute the ``label_totals`` rows, with prices, from the inputs without writing them."""
    games = build_scored_features(*load_pitch_sources(store, data_dir, corrected))
    return settle_games(games, read_lines(store.spark, data_dir))


def label_table(store: Warehouse) -> KeyedTable:
    return store.keyed_table("labelled_games", ["game_pk"], "game_date")


def store_labels(
    store: Warehouse, labelled: DataFrame, pitches: DataFrame
) -> DataFrame:
    """Publish the labelled table after validating that it has exactly one row per played game."""

    def validate_one_row_per_game(df: DataFrame) -> None:
        labelled_count = check_key(df, ["game_pk"])
        played_count = pitches.select("game_pk").distinct().count()
        if labelled_count != played_count:
            raise KeyViolation(
                f"{played_count} games were played but {labelled_count} were labelled"
            )

    output = labelled.drop("over_price", "under_price", PITCH_COUNT)
    published = label_table(store).replace(output, validate_one_row_per_game)
    list_unlined_games(store, published)
    return published


def list_unlined_games(store: Warehouse, labelled: DataFrame) -> None:
    """Write the games left unlabelled by a missing closing line, and log their count."""
    games_without_line = labelled.filter(F.isnull("close_ou")).select(
        *GAME_HEADER_COLUMNS
    )
    published = store.keyed_table("games_without_line", ["game_pk"]).replace(
        games_without_line
    )
    log.info("%d games have no closing line; see games_without_line", published.count())


def label_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Write each game's features, score, betting lines and over/under label.

    This is the model training table. Games without form or without a closing line are retained,
    and the latter are also written to ``games_without_line``. ``corrected`` builds from the
    stored pitches with all revisions merged in.
    """
    store = Warehouse(spark, warehouse)
    lines = read_lines(spark, data_dir)
    pitches, history = load_pitch_sources(store, data_dir, corrected)
    plays = condense_pitches(pitches)
    return store_labels(
        store, settle_games(build_game_summaries(plays, history), lines), plays
    )


def team_totals_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season over/under record and mean margin against the closing line."""
    games = read_settled_games(spark, data_dir).dropna(subset=["close_ou"])
    overs = F.count_if(F.col("label") == "over")
    non_pushes = F.count_if(F.col("label") != "push")
    return (
        games.withColumn("team", F.explode(F.array("home_team", "away_team")))
        .groupBy("season", "team")
        .agg(
            *label_counts(),
            F.try_divide(overs, non_pushes).alias("over_rate"),
            F.avg(F.col("total_runs") - F.col("close_ou")).alias("mean_margin"),
        )
    )


def line_move_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the direction of pregame line movement predicts the outcome, per season.

    ``z_score`` compares overs with unders under a 50/50 null hypothesis; an absolute value above
    about 2 is statistically significant.
    """
    games = read_settled_games(spark, data_dir).dropna(subset=["open_ou", "close_ou"])
    total = F.col("total_runs")
    opening = F.col("open_ou")
    closing = F.col("close_ou")
    direction = (
        F.when(closing > opening, "up")
        .when(closing < opening, "down")
        .otherwise("none")
    )
    outcomes = games.groupBy("season", direction.alias("direction")).agg(
        *label_counts(),
        F.avg(F.abs(total - opening)).alias("open_error"),
        F.avg(F.abs(total - closing)).alias("close_error"),
    )
    overs, unders = F.col("overs"), F.col("unders")
    return outcomes.withColumn(
        "z_score", F.try_divide(overs - unders, F.sqrt(overs + unders))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game feature's correlation with total runs and the margin over the line.

    A feature that correlates with the total but not the margin is already priced in by the market.
    The correlation is null with fewer than three games or if either variable is constant.
    """
    features = feature_names()
    targets = ["total_runs", "margin"]
    games = read_labelled_games(Warehouse(spark), data_dir)
    pairs = (
        games.withColumn("margin", F.col("total_runs") - F.col("close_ou"))
        .unpivot(targets, features, "feature", "x")
        .unpivot(["feature", "x"], targets, "target", "y")
        .dropna()
    )
    has_variance = F.least(F.max("x") - F.min("x"), F.max("y") - F.min("y")) > TOLERANCE
    # F.corr raises on a constant column in ANSI mode, even when guarded by a condition.
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    all_pairs = [(feature, target) for feature in features for target in targets]
    placeholders = local_table(spark, all_pairs, "feature string, target string")
    return (
        pairs.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature", "target")
        .agg(
            F.count("x").alias("games"),
            F.when((F.count("x") >= 3) & has_variance, pearson).alias("correlation"),
        )
    )
