"""Models that predict a game's total runs from its features and betting lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.models.evaluation import (
    hold_out_latest_season,
    log_loss,
    report_error,
    rmse,
)
from chalkline.models.linear import LinearModel, fit_linear
from chalkline.plans.backtest import grade_bets
from chalkline.plans.features import feature_names
from chalkline.plans.labels import read_labelled_games
from chalkline.session import local_table, materialize
from chalkline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LINES = ["open_ou", "close_ou"]

# Regularize more strongly when predicting against the line, which already prices in public data.
MARKET_REGULARIZATION = 5

TOTALS_SCHEMA = (
    "game_pk bigint, total_runs int, baseline double, predicted_total double"
)
OVERS_SCHEMA = (
    "game_pk bigint, close_ou double, label string, base_rate double, p_over double"
)
BETS_SCHEMA = """
    game_pk bigint, season int, train_games bigint, close_ou double, total_runs int,
    predicted_total double, bet string, profit double
"""


def total_runs_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    corrected: bool = False
) -> DataFrame:
    """Train on earlier seasons and predict total runs for every game in the latest season.

    The model is saved as ``total_runs`` and reloaded for scoring. Its RMSE is logged alongside
    that of ``baseline``, the training mean. If ``corrected`` is set, games and form features are
    built from the stored pitches with all revisions merged in.
    """
    store = Warehouse(spark, warehouse)
    games = materialize(read_labelled_games(store, data_dir, corrected))
    train_df, test_df = hold_out_latest_season(games, F.year("game_date"))
    fitted_model = fit_linear(train_df, "total_runs", feature_names(), LINES)
    if fitted_model is None:
        return local_table(spark, [], TOTALS_SCHEMA)
    fitted_model.save(store, "total_runs")
    model = LinearModel.load(store, "total_runs")
    predictions = test_df.select(
        "game_pk",
        "total_runs",
        F.lit(model.target.mean).alias("baseline"),
        model.predict().alias("predicted_total"),
    )
    report_error(predictions, rmse, F.col("total_runs"), "predicted_total", "baseline")
    return predictions


def over_probability_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    corrected: bool = False
) -> DataFrame:
    """Predict the probability that each game in the latest season goes over the closing line.

    Training uses earlier seasons and excludes pushes, which are still scored. The model is saved as
    ``over_probability``, and its log loss is logged alongside that of the training base rate.
    See :func:`total_runs_model` for ``corrected``.
    """
    went_over = F.when(F.col("label") != "push", F.col("label") == "over")
    store = Warehouse(spark, warehouse)
    games = materialize(read_labelled_games(store, data_dir, corrected))
    train_df, test_df = hold_out_latest_season(games, F.year("game_date"))
    train_df = train_df.withColumn("went_over", went_over.cast("int")).dropna(
        subset=["went_over"]
    )
    fitted_model = fit_linear(
        train_df,
        "went_over",
        feature_names(),
        LINES,
        logistic=True,
        scepticism=MARKET_REGULARIZATION,
    )
    if fitted_model is None:
        return local_table(spark, [], OVERS_SCHEMA)
    fitted_model.save(store, "over_probability")
    model = LinearModel.load(store, "over_probability")
    predictions = test_df.dropna(subset=["label"]).select(
        "game_pk",
        "close_ou",
        "label",
        F.lit(model.target.mean).alias("base_rate"),
        model.predict().alias("p_over"),
    )
    report_error(predictions, log_loss, went_over, "p_over", "base_rate")
    return predictions


def bet_on_season(games: DataFrame, season: int) -> DataFrame:
    """Train on prior seasons only, then grade bets on this season's games with a closing line."""
    train_df = games.filter(F.col("season") < season)
    model = fit_linear(train_df, "total_runs", feature_names(), LINES)
    test_df = games.filter(F.col("season") == season).dropna(subset=["close_ou"])
    graded = grade_bets(
        test_df.withColumn("predicted_total", model.predict()), "predicted_total"
    )
    train_games = F.lit(model.target.count).cast("long").alias("train_games")
    outcome_cols = ["close_ou", "total_runs", "predicted_total", "bet", "profit"]
    return graded.select("game_pk", "season", train_games, *outcome_cols)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest of the totals model, retraining before each season.

    Each season's bets are saved to ``walk_forward_bets`` in a single write, and per-season returns
    to ``walk_forward_returns``. Reruns skip a stored season unless its game count or the size of
    its training set has changed.
    """
    store = Warehouse(spark, warehouse)
    games = materialize(read_labelled_games(store, data_dir))
    games = games.withColumn("season", F.year("game_date"))
    table = store.keyed_table("walk_forward_bets", ["game_pk"], "season")
    completed = set()
    if table.exists():
        completed = set(
            map(tuple, table.read().groupBy("season", "train_games").count().collect())
        )

    train_count = 0
    season_counts = games.groupBy("season").agg(F.count("*"), F.count("close_ou"))
    for season, game_count, closing_line_count in sorted(season_counts.collect()):
        if (season, train_count, closing_line_count) in completed:
            log.info("Skipping %d, which has been graded", season)
        elif train_count and closing_line_count:
            table.replace_part(bet_on_season(games, season), F.col("season") == season)
        train_count += game_count

    bets = table.read() if table.exists() else local_table(spark, [], BETS_SCHEMA)
    returns = bets.groupBy("season").agg(
        F.count("bet").alias("bets"),
        F.sum("profit").alias("profit"),
        F.try_divide(F.sum("profit"), F.count("bet")).alias("return_per_bet"),
    )
    store.keyed_table("walk_forward_returns", ["season"]).replace(returns)
    return bets
