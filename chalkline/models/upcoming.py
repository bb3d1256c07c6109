"""Predictions for announced games, using only data available before the first pitch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.models.linear import LinearModel, fit_linear
from chalkline.operators.skew import salted_join_with_dedup
from chalkline.plans.features import feature_names
from chalkline.plans.games import get_final_scores
from chalkline.plans.pregame import BATTING_SLOTS, build_pregame_features
from chalkline.plans.quotes import closing_line_consensus
from chalkline.session import local_table, materialize
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.warehouse import Warehouse

MODEL_NAME = "pregame_total_runs"

PREDICTION_SCHEMA = """
    game_pk bigint, game_date date, market_line double, predicted_total double, edge double
"""


def _load_announced_games(
    spark: SparkSession, data_dir: str, *, only_upcoming: bool
) -> DataFrame:
    """Load pregame features with ``market_line`` and, for completed games, ``total_runs``."""
    pitches = read_pitches(spark, data_dir)
    lineups = read_table(spark, data_dir, "lineup_cards")
    scores = get_final_scores(pitches)
    if only_upcoming:
        lineups = salted_join_with_dedup(lineups, scores, ["game_pk"], "left_anti")
    lines = closing_line_consensus(spark, data_dir).select(
        "game_pk", F.col("close_line").alias("market_line")
    )
    features = build_pregame_features(lineups, pitches)
    return materialize(
        features.join(lines, "game_pk", "left").join(scores, "game_pk", "left")
    )


def _train(store: Warehouse, games: DataFrame) -> LinearModel | None:
    train_df = games.dropna(subset=["total_runs"])
    model = fit_linear(
        train_df, "total_runs", feature_names(BATTING_SLOTS), ["market_line"]
    )
    if model:
        model.save(store, MODEL_NAME)
    return model


def _score(store: Warehouse, games: DataFrame) -> DataFrame:
    predicted_total = (
        LinearModel.load(store, MODEL_NAME).predict().alias("predicted_total")
    )
    upcoming = games.filter(F.isnull("total_runs"))
    predictions = upcoming.select(
        "game_pk", "game_date", "market_line", predicted_total
    )
    table = store.keyed_table("predictions", ["game_pk"], "game_date")
    table.merge(
        predictions.withColumn("edge", F.col("predicted_total") - F.col("market_line"))
    )
    return table.matching(upcoming.select("game_pk"))


def train_pregame_model(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Train and save the pregame model, and return each feature's weight in runs.

    A weight is the effect of the feature being one standard deviation above its mean.
    """
    games = _load_announced_games(spark, data_dir, only_upcoming=False)
    model = _train(Warehouse(spark, warehouse), games)
    weights = (
        zip([feature.name for feature in model.inputs], model.coefficients)
        if model
        else []
    )
    return local_table(spark, weights, "input string, weight double")


def predict_upcoming_games(
    spark: SparkSession, data_dir: str, *, warehouse: str
) -> DataFrame:
    """Score upcoming games with the model saved by ``train_pregame_model``."""
    games = _load_announced_games(spark, data_dir, only_upcoming=True)
    return _score(Warehouse(spark, warehouse), games)


def score_upcoming_games(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Train on announced games that have been played and predict totals for the upcoming ones.

    ``edge`` is the prediction minus the bookmakers' consensus line. Predictions are upserted, so a
    rerun replaces a game's row. Training and scoring can also be run separately.
    """
    store = Warehouse(spark, warehouse)
    games = _load_announced_games(spark, data_dir, only_upcoming=False)
    if _train(store, games) is None:
        return local_table(spark, [], PREDICTION_SCHEMA)
    return _score(store, games)
