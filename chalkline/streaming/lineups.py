"""Streaming job that computes lineup form features as lineups are announced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.plans.pregame import STARTER_SLOT, compute_lineup_form, get_latest_cards
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches, read_stream
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import maintain

SIDE_KEY = ["game_pk", "side"]


def _explode_cards(sides: DataFrame) -> DataFrame:
    return sides.select(*SIDE_KEY, "posted_at", "game_date", F.inline("card"))


def build_side_features(cards: DataFrame, pitches: DataFrame) -> DataFrame:
    """Return one row per game and side with its latest ``card`` and starter and batter form."""
    sides = materialize(
        get_latest_cards(cards)
        .groupBy(*SIDE_KEY)
        .agg(
            F.max("posted_at").alias("posted_at"),
            F.max("game_date").alias("game_date"),
            F.max(F.when(F.col("slot") == STARTER_SLOT, F.col("player"))).alias(
                "starter"
            ),
            F.collect_list(F.struct("slot", "player")).alias("card"),
        )
    )
    is_batter = F.col("role") == "batter"
    form_features = (
        compute_lineup_form(_explode_cards(sides), pitches)
        .groupBy(*SIDE_KEY)
        .agg(
            F.max(F.when(~is_batter, F.col("xba"))).alias("starter_xba"),
            F.count(F.when(is_batter, F.col("xba"))).alias("batters"),
            F.avg(F.when(is_batter, F.col("xba"))).alias("lineup_xba"),
        )
    )
    return sides.join(form_features, SIDE_KEY, "left").fillna(0, ["batters"])


def stream_lineup_form(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the form (xBA) of each side's announced starter and the mean form of its batters.

    The lineup card is stored in its side's row, so slots arriving in a later batch are merged into
    it and late-arriving older cards are ignored.
    """
    table = Warehouse(spark, warehouse).keyed_table(
        "live_lineup_form", SIDE_KEY, "game_pk"
    )

    def apply_batch(cards: DataFrame) -> None:
        if table.exists():
            cards = materialize(cards)
            cards = cards.unionByName(
                _explode_cards(table.matching(cards.select(*SIDE_KEY)))
            )
        table.merge(build_side_features(cards, read_pitches(spark, data_dir)))

    cards = read_stream(spark, data_dir, "lineup_cards", files_per_batch).drop("team")
    return maintain(table, cards, apply_batch, poll_seconds).drop("game_date", "card")
