"""Point-in-time form as of lineup posting, compared with form computed from the final data.

Late-arriving pitches and corrections introduce look-ahead bias into backtests. Instead of replaying
the feed for each lineup card, every pitch version is assigned a validity interval.

Cards and revisions compress so well that Spark estimates them, and anything derived from them, as
small enough to broadcast. They grow with the feed, so their joins use a sort-merge hint.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import Day, in_date_range, lookback_bounds
from chalkline.functions.pitch import PITCH_KEY
from chalkline.operators.ordering import running_aggregate
from chalkline.operators.skew import find_hot_keys, salted_join, salted_join_with_dedup
from chalkline.operators.summaries import summarize
from chalkline.operators.trailing import days_before
from chalkline.plans.feed import MEDIAN_XBA
from chalkline.plans.form import (
    LOOKBACK_DAYS,
    PLAYER_KEY,
    attach_form,
    filter_player_history,
    filter_to_lookback,
    build_player_history,
)
from chalkline.plans.pitch_store import REVISED_COLUMNS, REVISION_ORDER
from chalkline.plans.pregame import STARTER_SLOT, get_latest_cards
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.warehouse import Warehouse

SLOT_KEY = ["game_pk", "side", "slot"]
AS_OF_KEY = [*PLAYER_KEY, "as_of", "posted_at"]


def build_pitch_versions(pitches: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return every version of each pitch with its validity interval, ``[since, until)``.

    Current versions have a null ``until``. Pitches that were never revised keep their duplicates.
    """
    columns = [*PITCH_KEY, *REVISED_COLUMNS, "until"]
    first_revisions = revisions.groupBy(*PITCH_KEY).agg(
        F.min("revised_at").alias("until")
    )
    published = pitches.select(*PITCH_KEY, *REVISED_COLUMNS, "published_at")
    originals = salted_join_with_dedup(
        published, first_revisions.hint("merge"), PITCH_KEY, "left"
    )
    deduped = revisions.distinct().withColumn("until", F.col("revised_at"))
    newest_first = [F.desc(name) for name in REVISION_ORDER]
    revised = running_aggregate(
        deduped, PITCH_KEY, newest_first, ["until"], F.min, inclusive=False
    )
    return originals.select(*columns, F.col("published_at").alias("since")).union(
        revised.filter(~F.col("withdrawn")).select(*columns, "revised_at")
    )


def _is_valid_at_posting(valid_from: Column, valid_to: Column) -> Column:
    posted_at = F.col("posted_at")
    return (valid_from <= posted_at) & (valid_to.isNull() | (posted_at < valid_to))


def get_point_in_time_history(targets: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each row of ``targets`` to the player's lookback pitches as of ``posted_at``."""
    lookback_dates = F.sequence(
        *lookback_bounds("as_of", LOOKBACK_DAYS), F.expr("INTERVAL 1 DAY")
    )
    exploded = targets.withColumn("game_date", F.explode(lookback_dates))
    joined = salted_join(
        versions.distinct(), exploded.hint("merge"), [*PLAYER_KEY, "game_date"]
    )
    return joined.filter(_is_valid_at_posting(F.col("since"), F.col("until")))


def _compute_point_in_time_form(slots: DataFrame, batted_balls: DataFrame) -> DataFrame:
    """Compute the point-in-time xBA count and median for each ``AS_OF_KEY`` in ``slots``.

    For non-skewed players, versions are collected into daily arrays and combined over a trailing
    window, so they are shuffled once regardless of the number of cards. Versions for hot keys are
    never collected into arrays.
    """

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        grouped = df.repartition(*PLAYER_KEY).groupBy(*df.drop("since").columns)
        deduped = grouped.agg(F.min("since").alias("since"))
        version = F.when(F.isnotnull("xba"), F.struct("xba", "since", "until"))
        daily = deduped.groupBy(*PLAYER_KEY, "game_date").agg(
            F.collect_list(version).alias("versions"),
            F.collect_list("posted_at").alias("postings"),
        )
        recent = F.flatten(
            F.collect_list("versions").over(days_before(PLAYER_KEY, LOOKBACK_DAYS))
        )
        windowed = daily.withColumns({"versions": recent, "as_of": F.col("game_date")})
        exploded = windowed.withColumn("posted_at", F.explode("postings"))
        valid = F.filter(
            "versions", lambda v: _is_valid_at_posting(v["since"], v["until"])
        )
        return MEDIAN_XBA.from_array(
            exploded.select(*AS_OF_KEY, valid["xba"].alias("known")), "known"
        )

    def aggregate_with_join(df: DataFrame) -> DataFrame:
        targets = df.filter(F.isnull("xba")).withColumnRenamed("game_date", "as_of")
        versions = df.filter(F.isnotnull("xba")).drop("posted_at")
        history = materialize(
            get_point_in_time_history(targets.select(*AS_OF_KEY).distinct(), versions)
        )
        return summarize(history, AS_OF_KEY, MEDIAN_XBA, {})

    postings = slots.select(*PLAYER_KEY, "game_date", "posted_at")
    combined = batted_balls.unionByName(postings, allowMissingColumns=True)
    return find_hot_keys(combined, PLAYER_KEY).route(
        combined, aggregate_with_window, aggregate_with_join
    )


def _join_known_and_final_form(slots: DataFrame, versions: DataFrame) -> DataFrame:
    history = build_player_history(versions, "since", "until").dropna(subset=["xba"])
    batted_balls = materialize(filter_player_history(slots, history))
    renames = {"xba_count": "known_count", "xba": "known_xba"}
    known_form = (
        _compute_point_in_time_form(slots, batted_balls)
        .withColumnsRenamed(renames)
        .hint("merge")
    )
    final_form = attach_form(
        slots, batted_balls.filter(F.isnull("until")), PLAYER_KEY, LOOKBACK_DAYS
    )
    return salted_join(
        final_form, known_form, AS_OF_KEY, "left", find_hot_keys(slots, AS_OF_KEY)
    ).select(
        *SLOT_KEY,
        "player",
        "posted_at",
        F.zeroifnull("known_count").alias("known_count"),
        "known_xba",
        F.col("xba_count").alias("final_count"),
        F.col("xba").alias("final_xba"),
    )


def point_in_time_form(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    team: str | None = None,
    game_day: Day | None = None,
) -> DataFrame:
    """Write each lineup player's form, both as of card posting and from the final data.

    ``team`` and ``game_day`` select the games to overwrite; other stored games are preserved. If
    both are set, the pitches used for point-in-time form are also written to ``known_lookback``
    by side and slot.
    """
    store = Warehouse(spark, warehouse)
    cards = read_table(spark, data_dir, "lineup_cards")
    if team is not None:
        cards = cards.join(
            cards.filter(F.col("team") == team).select("game_pk"), "game_pk", "semi"
        )
    cards = materialize(
        get_latest_cards(cards).filter(in_date_range(game_day, game_day))
    )
    role = F.when(F.col("slot") == STARTER_SLOT, "pitcher").otherwise("batter")
    filled_slots = cards.dropna(subset=["slot", "player"])
    slots = filled_slots.withColumns({"role": role, "as_of": F.col("game_date")})
    recent = filter_to_lookback(read_pitches(spark, data_dir), slots, LOOKBACK_DAYS)
    versions = build_pitch_versions(
        recent, read_table(spark, data_dir, "pitch_revisions")
    )

    games = cards.select("game_pk")
    table = store.keyed_table("point_in_time_form", SLOT_KEY, "game_pk")
    table.replace_part(_join_known_and_final_form(slots, versions), games)
    if team is not None and game_day is not None:
        history = build_player_history(
            versions, "pitch_type", "events", "since", "until"
        )
        targets = slots.withColumnRenamed("game_pk", "card_game")
        known_pitches = get_point_in_time_history(
            targets, filter_player_history(slots, history)
        ).drop("since", "until")
        lookback_table = store.keyed_table(
            "known_lookback", ["card_game", "side", "slot", *PITCH_KEY]
        )
        lookback_table.replace_part(known_pitches, games.toDF("card_game"))
    return table.matching(games)
