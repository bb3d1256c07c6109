"""Store deduplicated pitches and upsert the feed's revisions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import Day, in_date_range
from chalkline.functions.pitch import PITCH_KEY, XBA
from chalkline.operators.membership import semi_join, might_repeat
from chalkline.operators.ordering import latest_per_key
from chalkline.plans.feed import distinct_pitches
from chalkline.session import materialize
from chalkline.sources.readers import fingerprint_inputs, read_pitches, read_table
from chalkline.sources.tables import AppendTable, KeyedTable
from chalkline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REVISED_COLUMNS = ["game_date", "batter", "pitcher", "pitch_type", "events", XBA]
REVISION_ORDER = ["revised_at", "revision_id"]

# Columns that features and labels need and that revisions never change. ``played_on`` is the
# original game date from the feed. All are null for a pitch that exists only as a revision.
GAME_COLUMNS = [
    "played_on",
    "home_team",
    "away_team",
    "inning",
    "inning_topbot",
    "post_home_score",
    "post_away_score",
]


def pitch_table(store: Warehouse) -> AppendTable:
    """Return the table of pitches as originally published, without deprecated columns."""
    return store.append_table("pitches", PITCH_KEY, "game_date")


def revised_table(store: Warehouse) -> KeyedTable:
    """Return the table of revised pitches, limited to the columns used by downstream tables."""
    return store.keyed_table("revised_pitches", PITCH_KEY, "game_date")


def revision_table(store: Warehouse) -> AppendTable:
    """Return the table of revisions that have already been merged."""
    return store.append_table("merged_revisions", ["revision_id"], "game_pk")


def filter_active_pitches(revised: DataFrame) -> DataFrame:
    """Return the revised pitches that have not been withdrawn."""
    return revised.filter(~F.col("withdrawn"))


def get_played_pitches(revised: DataFrame) -> DataFrame:
    """Return the revised pitches used to build games: those in the feed, with original dates."""
    return revised.dropna(subset=["played_on"]).withColumn(
        "game_date", F.col("played_on")
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each pitch, breaking ties by highest revision id."""
    return latest_per_key(revisions, PITCH_KEY, REVISION_ORDER)


def apply_revisions(pitches: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Apply revisions and return the revisable columns. Unrevised pitches are not deduplicated."""
    columns = [*PITCH_KEY, *REVISED_COLUMNS]
    unrevised = pitches.select(*columns).join(latest_revisions, PITCH_KEY, "left_anti")
    return unrevised.unionByName(
        latest_revisions.filter(~F.col("withdrawn")).select(*columns)
    )


def insert_new_pitches(table: KeyedTable, pitches: DataFrame) -> None:
    """Insert pitches that are not stored yet, preserving any revisions that arrived before them."""
    defaults = {
        "revision_id": F.lit(None).cast("long"),
        "revised_at": F.lit(None).cast("timestamp_ltz"),
        "withdrawn": F.lit(False),
    }
    source = pitches.withColumn("played_on", F.col("game_date"))
    columns = [*REVISED_COLUMNS, *GAME_COLUMNS]
    maybe_dup = might_repeat(source.select(*PITCH_KEY))
    unique = source.filter(~maybe_dup).select(*PITCH_KEY, *columns)
    rows = unique.union(
        distinct_pitches(source.filter(maybe_dup), *columns)
    ).withColumns(defaults)
    if table.exists():
        existing = table.read()
        is_from_feed = F.isnotnull("played_on")
        new_rows = materialize(
            rows.join(existing.filter(is_from_feed), PITCH_KEY, "left_anti")
        )
        revision_only = existing.filter(~is_from_feed).drop(*GAME_COLUMNS)
        backfilled = revision_only.join(
            new_rows.select(*PITCH_KEY, *GAME_COLUMNS), PITCH_KEY
        )
        rows = new_rows.join(revision_only, PITCH_KEY, "left_anti").unionByName(
            backfilled
        )
    table.merge(rows, from_scan=True)


def _read_stored_versions(table: KeyedTable, revisions: DataFrame) -> DataFrame:
    """Read the stored rows for the pitches in ``revisions``.

    Most are in the partition for their revision's game date. The other partitions are scanned only
    if a revision changes a pitch's date or adds a new pitch.
    """
    matched = materialize(
        semi_join(table.near(revisions), revisions.select(*PITCH_KEY))
    )
    unmatched = materialize(
        revisions.select(*PITCH_KEY).join(matched, PITCH_KEY, "left_anti")
    )
    return (
        matched
        if unmatched.isEmpty()
        else matched.unionByName(table.matching(unmatched))
    )


def merge_revisions(table: KeyedTable, revisions: DataFrame) -> dict[str, int]:
    """Merge revisions newer than the stored rows and return insert, update and delete counts.

    Withdrawn pitches are kept as tombstones so that late-arriving older revisions can be detected
    as stale. The result is therefore independent of arrival order.
    """
    latest_revisions = materialize(get_latest_revisions(revisions))
    existing = _read_stored_versions(table, latest_revisions).select(
        *PITCH_KEY,
        *GAME_COLUMNS,
        F.col("game_date").alias("stored_date"),
        F.struct(*REVISION_ORDER).alias("stored_order"),
        (~F.col("withdrawn")).alias("was_live"),
    )
    is_newer = F.isnull("stored_order") | (
        F.struct(*REVISION_ORDER) > F.col("stored_order")
    )
    changes = materialize(
        latest_revisions.join(existing, PITCH_KEY, "left").filter(is_newer)
    )

    was_active = F.col("was_live").eqNullSafe(True)
    is_active = ~F.col("withdrawn")
    counts = changes.agg(
        F.count_if(~was_active & is_active).alias("inserted"),
        F.count_if(was_active & is_active).alias("updated"),
        F.count_if(was_active & ~is_active).alias("deleted"),
    ).first()
    stale_keys = changes.select(
        *PITCH_KEY, F.coalesce("stored_date", "game_date").alias("game_date")
    )
    table.replace_part(
        changes.drop("stored_date", "stored_order", "was_live"), stale_keys
    )
    log.info("Revisions inserted %d pitches, updated %d and deleted %d", *counts)
    return counts.asDict()


def store_revised_pitches(store: Warehouse, data_dir: str) -> DataFrame:
    """Incrementally update the revised pitches table and return its active rows.

    The feed is read only if its input fingerprint is new, and each revision is merged only once.
    """
    spark, table = store.spark, revised_table(store)
    pitches = read_pitches(spark, data_dir)
    revisions = read_table(spark, data_dir, "pitch_revisions")
    fingerprint = fingerprint_inputs(spark, data_dir, "pitches")
    store.once(
        "revised_pitches", fingerprint, lambda: insert_new_pitches(table, pitches)
    )
    merged = revision_table(store)
    if merged.exists():
        revisions = materialize(
            revisions.join(merged.near(revisions), "revision_id", "left_anti")
        )
    merge_revisions(table, revisions)
    merged.append_new(revisions)
    return filter_active_pitches(table.read())


def load_pitch_sources(
    store: Warehouse, data_dir: str, use_revisions: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pitches for building games and those for histories (``None`` if the same)."""
    if not use_revisions:
        return read_pitches(store.spark, data_dir), None
    revised = store_revised_pitches(store, data_dir)
    return get_played_pitches(revised), revised


def pitch_store_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Store deduplicated pitches without deprecated columns and return the requested date range."""
    table = pitch_table(Warehouse(spark, warehouse))
    table.append_new(read_pitches(spark, data_dir, first_day, last_day))
    return table.read().filter(in_date_range(first_day, last_day))


def pitch_store_upsert(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store the pitches and merge the feed's revisions: updates, inserts and soft deletes.

    Only partitions containing revised pitches are rewritten. ``revision_id`` identifies the
    currently applied revision.
    """
    revised = store_revised_pitches(Warehouse(spark, warehouse), data_dir)
    return revised.select(*PITCH_KEY, *REVISED_COLUMNS, "revision_id")
