"""In-play pricing of totals from the distribution of remaining runs in each game state.

The model is a histogram of remaining runs for each of a fixed number of states, so training is a
single aggregation at any data volume, and scoring is a lookup.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.pitch import post_pitch_total_runs
from chalkline.models.evaluation import (
    brier,
    clip,
    hold_out_latest_season,
    report_error,
    rmse,
)
from chalkline.plans.feed import distinct_pitches
from chalkline.plans.games import get_final_scores
from chalkline.plans.quotes import enrich_in_play_quotes
from chalkline.session import local_table, materialize
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.warehouse import Warehouse

# State dimensions: half-inning (all extra innings map to the tenth), outs, whether a runner is on
# base, and, from the ninth inning on, whether the home team is behind, tied or ahead.
STATE_SHAPE = (20, 3, 2, 3)
DECIDING_INNING = 9

# The last histogram bin covers this many runs or more.
MAX_RUNS_BIN = 60

# Prior strength: at this many pitches, a state's histogram and its half-inning's have equal weight.
PRIOR_PITCHES = 300

PRICE_SCHEMA = """
    quote_id bigint, game_pk bigint, total_line double, known_runs int, final_runs int,
    predicted_total double, p_over double
"""


def game_state_index() -> Column:
    """Encode a pitch's game state as a flat index into an array of shape :data:`STATE_SHAPE`."""
    inning = F.col("inning")
    home_lead = F.col("post_home_score") - F.col("post_away_score")
    indices = [
        2 * clip(inning - 1, 0, DECIDING_INNING)
        + (F.col("inning_topbot") == "Bot").cast("int"),
        clip(F.col("outs_when_up"), 0, 2),
        F.isnotnull(F.coalesce("on_1b", "on_2b", "on_3b")).cast("int"),
        F.when(inning >= DECIDING_INNING, F.signum(home_lead)).otherwise(0).cast("int")
        + 1,
    ]
    state = F.lit(0)
    for size, index in zip(STATE_SHAPE, indices, strict=True):
        state = state * size + index
    return state.alias("state")


def fit_remaining_runs(training: DataFrame) -> dict | None:
    """Estimate the overall ``mean`` remaining runs and their per-state distribution, ``chances``."""
    pitches = distinct_pitches(
        training, game_state_index(), post_pitch_total_runs().alias("runs")
    )
    remaining_runs = F.col("total_runs") - F.col("runs")
    bins = (
        pitches.groupBy("game_pk", "state", "runs")
        .count()
        .join(get_final_scores(training), "game_pk")
        .groupBy("state", clip(remaining_runs, 0, MAX_RUNS_BIN))
        .agg(F.sum("count"), F.sum(remaining_runs * F.col("count")))
        .collect()
    )
    if not bins:
        return None
    counts = np.zeros((np.prod(STATE_SHAPE), MAX_RUNS_BIN + 1))
    for state, bin_index, count, _ in bins:
        counts[state, bin_index] = count
    probs = counts.sum(axis=0) / counts.sum()
    by_half_inning = counts.reshape(STATE_SHAPE[0], -1, MAX_RUNS_BIN + 1)
    for level_counts in (by_half_inning.sum(axis=1, keepdims=True), by_half_inning):
        sample_size = level_counts.sum(axis=2, keepdims=True)
        probs = (level_counts + PRIOR_PITCHES * probs) / (sample_size + PRIOR_PITCHES)
    mean = sum(runs for *_, runs in bins) / counts.sum()
    return {"mean": float(mean), "chances": probs.reshape(counts.shape).tolist()}


def price_quotes(quotes: DataFrame, model: dict) -> DataFrame:
    """Add ``predicted_total`` and ``p_over`` to quotes that have a ``state`` and ``known_runs``."""
    probs = np.array(model["chances"])
    tail_probs = probs[:, ::-1].cumsum(axis=1)[:, ::-1].clip(0, 1)
    rows = zip(
        range(len(probs)),
        tail_probs[:, 1:].sum(axis=1),
        tail_probs.tolist(),
        strict=True,
    )
    states = local_table(
        quotes.sparkSession, rows, "state int, more double, tail array<double>"
    )
    runs_to_line = clip(F.col("total_line") - F.col("known_runs"), -1, MAX_RUNS_BIN)
    runs_needed = F.floor(runs_to_line).cast("int") + 1
    p_over = F.when(runs_needed == 0, 1.0).otherwise(
        F.zeroifnull(F.get("tail", runs_needed))
    )
    price_cols = {
        "predicted_total": F.col("known_runs") + F.col("more"),
        "p_over": p_over,
    }
    # The lookup table is safe to broadcast: it has one row for each of a fixed number of states.
    return (
        quotes.join(F.broadcast(states), "state")
        .withColumns(price_cols)
        .drop(*states.columns)
    )


def price_live_totals(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Fit remaining runs and predict the over probability for the latest season's live quotes.

    Each quote is priced from the last pitch, in game order, published as of the quote time. Saves
    the model as ``runs_to_come`` and logs its test errors against constant baselines.
    """
    training, test = hold_out_latest_season(
        read_pitches(spark, data_dir), F.col("game_year")
    )
    empty_result = local_table(spark, [], PRICE_SCHEMA)
    fitted = fit_remaining_runs(training)
    if not fitted:
        return empty_result
    store = Warehouse(spark, warehouse)
    store.save_document("models/runs_to_come", fitted)
    model = store.load_document("models/runs_to_come")

    quotes = enrich_in_play_quotes(
        read_table(spark, data_dir, "odds_quotes"), test, state=game_state_index()
    )
    baselines = {
        "baseline_total": F.col("known_runs") + model["mean"],
        "coin": F.lit(0.5),
    }
    priced = materialize(price_quotes(quotes, model).withColumns(baselines))
    report_error(priced, rmse, F.col("final_runs"), "predicted_total", "baseline_total")
    report_error(
        priced, brier, F.col("final_runs") > F.col("total_line"), "p_over", "coin"
    )
    return priced.select(*empty_result.columns)
