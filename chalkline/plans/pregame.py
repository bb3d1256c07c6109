"""Pregame features built from announced lineups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.operators.ordering import latest_per_key
from chalkline.plans.features import pivot_features
from chalkline.plans.form import (
    LOOKBACK_DAYS,
    PLAYER_KEY,
    attach_form,
    filter_player_history,
    filter_to_lookback,
    build_player_history,
)
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.warehouse import Warehouse

STARTER_SLOT = 0
BATTING_SLOTS = 9


def get_latest_cards(cards: DataFrame) -> DataFrame:
    """Return the rows of each side's latest lineup card, which fully supersedes earlier cards.

    Out-of-range slots contribute no player but still count toward the card's timestamp, so they are
    collapsed into one null slot. This limits each window partition to eleven rows, regardless of
    how many cards are posted.
    """
    slot = F.when(F.col("slot").between(STARTER_SLOT, BATTING_SLOTS), F.col("slot"))
    rows = cards.select(
        "game_pk", "side", slot.alias("slot"), "posted_at", "game_date", "player"
    )
    latest_per_slot = latest_per_key(
        rows, ["game_pk", "side", "slot"], ["posted_at", "game_date"]
    )
    latest_posted_at = F.max("posted_at").over(Window.partitionBy("game_pk", "side"))
    flagged = latest_per_slot.withColumn(
        "is_current", F.col("posted_at") == latest_posted_at
    )
    return flagged.filter("is_current").drop("is_current")


def compute_lineup_form(cards: DataFrame, pitches: DataFrame) -> DataFrame:
    """Compute recent form as of ``game_date`` for each distinct player on a side's lineup card."""
    role = (
        F.when(F.col("slot") == STARTER_SLOT, "pitcher")
        .otherwise("batter")
        .alias("role")
    )
    lineups = cards.dropna(subset=["slot", "player"])
    players = materialize(
        lineups.select("game_pk", "side", "game_date", "player", role).distinct()
    )
    history = build_player_history(filter_to_lookback(pitches, players, LOOKBACK_DAYS))
    batted_balls = filter_player_history(players, history.dropna(subset=["xba"]))
    return attach_form(players, batted_balls, PLAYER_KEY, LOOKBACK_DAYS)


def build_pregame_features(cards: DataFrame, pitches: DataFrame) -> DataFrame:
    """Build one feature row per game with a lineup card. Postponed games use their latest date."""
    games = cards.groupBy("game_pk").agg(F.max("game_date").alias("game_date"))
    lineups = get_latest_cards(cards).drop("game_date").join(games, "game_pk")
    features = pivot_features(
        compute_lineup_form(lineups, pitches), ["game_pk"], BATTING_SLOTS
    )
    return games.join(features, "game_pk", "left")


def pregame_features(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store form features for the announced starters and batters of past and upcoming games.

    Rows are upserted by game. A side without a lineup card has all-null features.
    """
    cards = read_table(spark, data_dir, "lineup_cards")
    table = Warehouse(spark, warehouse).keyed_table(
        "pregame_features", ["game_pk"], "game_date"
    )
    table.merge(build_pregame_features(cards, read_pitches(spark, data_dir)))
    return table.read()
