"""Streaming jobs that maintain tables from the live pitch feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.pitch import (
    PITCH_KEY,
    XBA,
    decode_pitch_order,
    is_late_arriving,
    pitch_order_key,
    post_pitch_total_runs,
)
from chalkline.plans.batters import BATTER_DAY, summarize_batter_days
from chalkline.plans.odds import get_latest_lines, normalize_odds
from chalkline.plans.pitch_store import pitch_table
from chalkline.session import materialize, small_splits
from chalkline.sources.readers import read_stream, read_table
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import append_and_read_groups, maintain


def stream_pitch_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate and append pitches to the pitch store, no matter how late they arrive.

    All non-deprecated columns are stored. The result has the main columns and an ``is_late`` flag.
    """
    table = pitch_table(Warehouse(spark, warehouse))
    pitches = read_stream(spark, data_dir, "pitches", files_per_batch)
    # Set the split size here, as a micro-batch is split into tasks before it reaches the table.
    with small_splits(spark):
        stored_pitches = maintain(table, pitches, table.append_new, poll_seconds)
    output_columns = ["game_date", "batter", "pitcher", "events", XBA, "published_at"]
    return stored_pitches.select(
        *PITCH_KEY, *output_columns, is_late_arriving().alias("is_late")
    )


def stream_batter_days(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each batter's daily plate appearances and median xBA as pitches arrive.

    A median cannot be updated incrementally, so its inputs are logged and the days affected by a
    batch are recomputed from the log.
    """
    store = Warehouse(spark, warehouse)
    table = store.keyed_table("live_batter_days", BATTER_DAY, "game_date")
    log_table = store.append_table(
        "live_batter_days_log", [*PITCH_KEY, "batter"], "game_date"
    )

    def apply_batch(batch: DataFrame) -> None:
        table.merge(
            summarize_batter_days(append_and_read_groups(log_table, batch, BATTER_DAY))
        )

    # Pitches without an xBA are only needed to count plate appearances, so they get pitch number 0
    # and deduplicate to one log row per plate appearance.
    pitch_number = (
        F.when(F.isnotnull(XBA), F.col("pitch_number"))
        .otherwise(0)
        .alias("pitch_number")
    )
    pitches = read_stream(spark, data_dir, "pitches", files_per_batch)
    log_rows = pitches.select(
        "game_pk", "at_bat_number", pitch_number, *BATTER_DAY, XBA
    )
    return maintain(table, log_rows, apply_batch, poll_seconds)


def _track_totals(pitches: DataFrame) -> DataFrame:
    """Return each game's max inning and scores, and the first pitch per run total in ``totals``."""
    max_aggs = [
        F.max(name).alias(name)
        for name in ("inning", "post_home_score", "post_away_score")
    ]
    first_pitches = pitches.groupBy("game_pk", "runs").agg(
        *max_aggs, F.min("pitch").alias("pitch")
    )
    totals = F.collect_list(F.struct("runs", "pitch")).alias("totals")
    return first_pitches.groupBy("game_pk").agg(*max_aggs, totals)


def stream_game_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track each game's run total and the first pitch at which it exceeded the closing line.

    Each game's row stores its max scores and the first pitch at each total, so late or duplicate
    pitches cannot regress the state, and a line arriving after the first pitches still applies.
    """
    table = Warehouse(spark, warehouse).keyed_table(
        "live_game_totals", ["game_pk"], "game_pk"
    )

    def apply_batch(batch: DataFrame) -> None:
        games = materialize(_track_totals(batch))
        odds = read_table(spark, data_dir, "odds").join(games, "game_pk", "left_semi")
        closing_lines = get_latest_lines(normalize_odds(odds)).select(
            "game_pk", "close_ou"
        )
        if table.exists():
            existing = table.matching(games.select("game_pk")).select(*games.columns)
            games = _track_totals(games.union(existing).select("*", F.inline("totals")))
        totals_over_line = F.filter(
            "totals", lambda total: total["runs"] > F.col("close_ou")
        )
        at_bat, pitch = decode_pitch_order(F.array_min(totals_over_line["pitch"]))
        derived_columns = {
            "total_runs": post_pitch_total_runs(),
            "over_at_bat": at_bat,
            "over_pitch": pitch,
        }
        table.merge(
            games.join(closing_lines, "game_pk", "left").withColumns(derived_columns)
        )

    pitches = read_stream(spark, data_dir, "pitches", files_per_batch).select(
        "game_pk",
        "inning",
        "post_home_score",
        "post_away_score",
        post_pitch_total_runs().alias("runs"),
        pitch_order_key().alias("pitch"),
    )
    game_totals = maintain(table, pitches, apply_batch, poll_seconds)
    return game_totals.select(
        "game_pk", "inning", "total_runs", "close_ou", "over_at_bat", "over_pitch"
    )
