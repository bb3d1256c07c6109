"""Propagate register releases and pitch corrections to all downstream tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import has_moved
from chalkline.functions.pitch import PITCH_KEY, XBA
from chalkline.operators.membership import semi_join, might_match
from chalkline.operators.skew import salted_join
from chalkline.plans import pitch_store, register
from chalkline.plans.batters import BATTER_DAY, build_batter_table, stored_batter_table
from chalkline.plans.build import last_build_folders, run_build
from chalkline.plans.features import (
    PITCH_COUNT,
    feature_table,
    rebuild_affected_features,
)
from chalkline.plans.games import SCORE_COLUMNS
from chalkline.plans.labels import label_table, list_unlined_games, settle_games
from chalkline.plans.odds import get_latest_lines, odds_table
from chalkline.session import materialize
from chalkline.sources.readers import read_table
from chalkline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PROGRESS_PATH = "progress/carried_changes"
_PLATE_APPEARANCE_KEY = ["game_pk", "at_bat_number"]
_DERIVED_TABLES = {
    "batter_table": stored_batter_table,
    "game_features": feature_table,
    "label_totals": label_table,
}


def count_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with the row count of ``after`` and the insert, update and delete counts."""
    value_dtypes = before.drop(*key).dtypes
    value_struct = F.struct(*[name for name, _ in value_dtypes])
    joined = before.select(*key, value_struct.alias("old")).join(
        after.select(*key, value_struct.alias("new")), list(key), "full"
    )
    old, new = F.col("old"), F.col("new")
    change_flags = [
        (
            has_moved(old[name], new[name])
            if dtype == "double"
            else ~old[name].eqNullSafe(new[name])
        )
        for name, dtype in value_dtypes
    ]
    is_updated = (
        old.isNotNull()
        & new.isNotNull()
        & F.array_contains(F.array(*change_flags), True)
    )
    return joined.agg(
        F.count(new).alias("row_count"),
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(is_updated).alias("updated"),
        F.count_if(new.isNull()).alias("deleted"),
    )


def count_sparse_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], block: Sequence[str]
) -> DataFrame:
    """Run :func:`count_changes` efficiently on large tables with few changes and no duplicate rows.

    ``block`` is a subset of the key columns. Rows are joined only for blocks whose row count or
    64-bit checksum differs between the tables.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        digest = F.xxhash64(*before.columns, *map(F.isnull, before.columns))
        return df.select(*block, digest.alias("_digest"), F.lit(sign).alias("_sign"))

    is_changed = (F.bit_xor("_digest") != 0) | (F.sum("_sign") != 0)
    blocks = hash_rows(before, -1).union(hash_rows(after, 1)).groupBy(*block)
    changed_blocks = (
        blocks.agg(is_changed.alias("_differs")).filter("_differs").select(*block)
    )
    is_candidate = might_match(after, materialize(changed_blocks))
    counts = count_changes(before.filter(is_candidate), after.filter(is_candidate), key)
    return counts.withColumn("row_count", F.lit(after.count()).cast("long"))


def _get_revised_pitch_versions(store: Warehouse, revisions: DataFrame) -> DataFrame:
    """Return the date, batter and pitcher from every version of the revised pitches."""
    games = feature_table(store).read(last_build_folders(store, "game_features"))
    originals = pitch_store.pitch_table(store).near(
        games.join(revisions, "game_pk", "left_semi")
    )
    revision_history = pitch_store.revision_table(store).near(revisions)
    columns = [*PITCH_KEY, "game_date", "batter", "pitcher"]
    versions = originals.select(*columns).union(revision_history.select(*columns))
    return materialize(semi_join(versions, revisions.select(*PITCH_KEY)))


def _refresh_batters(
    store: Warehouse, stints: DataFrame, versions: DataFrame, changed_players: DataFrame
) -> None:
    revised = pitch_store.revised_table(store)
    stale_keys = versions.select(*BATTER_DAY)
    changed_batters = materialize(
        changed_players.select(F.col("key_mlbam").alias("batter"))
    )
    if not changed_batters.isEmpty():
        batter_days = revised.read().select(*BATTER_DAY).distinct()
        stale_keys = stale_keys.union(
            batter_days.join(changed_batters, "batter", "left_semi")
        )
    stale_keys = materialize(stale_keys.distinct())
    candidates = pitch_store.filter_active_pitches(revised.near(stale_keys)).select(
        *PITCH_KEY, *BATTER_DAY, XBA
    )
    pitches = salted_join(
        candidates.filter(might_match(candidates, stale_keys)),
        stale_keys,
        BATTER_DAY,
        "left_semi",
    )
    rebuilt_df = build_batter_table(
        materialize(pitches), stints, register.register_table(store).read()
    )
    stored_batter_table(store).replace_part(rebuilt_df, stale_keys)


def _refresh_games(store: Warehouse, versions: DataFrame) -> None:
    revised = pitch_store.filter_active_pitches(pitch_store.revised_table(store).read())
    games = materialize(
        rebuild_affected_features(
            pitch_store.get_played_pitches(revised), versions, revised
        )
    )
    # Includes games whose pitches were all deleted, which are removed rather than rebuilt.
    revised_games = versions.select("game_pk", "game_date")
    feature_table(store).replace_part(games.drop(*SCORE_COLUMNS), revised_games)
    odds = odds_table(store).matching(games.select("game_pk"))
    label_table(store).replace_part(
        settle_games(games, get_latest_lines(odds)), revised_games
    )
    list_unlined_games(store, label_table(store).read())


def _propagate_changes(store: Warehouse, stints: DataFrame) -> None:
    """Incrementally refresh the derived table rows affected by unprocessed changes.

    Progress is saved last, so an interrupted run reprocesses the same changes on restart.
    """
    players = register.register_table(store)
    revisions = pitch_store.revision_table(store)
    build_folders = {job: last_build_folders(store, job) for job in _DERIVED_TABLES}
    current_state = {
        "built": build_folders,
        "register": players.folders(),
        "revisions": revisions.folders(),
    }
    processed_state = (
        store.load_document(_PROGRESS_PATH)
        if store.has_document(_PROGRESS_PATH)
        else {}
    )
    if processed_state.get("built") != build_folders:
        processed_state = {
            "register": last_build_folders(store, "register_load"),
            "revisions": [],
        }
    if processed_state == current_state:
        log.info(
            "Skipping the derived tables, which have seen all releases and revisions"
        )
        return
    pending_folders = sorted(
        set(current_state["revisions"]) - set(processed_state["revisions"])
    )
    versions = _get_revised_pitch_versions(store, revisions.read(pending_folders))
    changed_players = players.read().subtract(players.read(processed_state["register"]))
    _refresh_batters(store, stints, versions, changed_players)
    _refresh_games(store, versions)
    store.save_document(_PROGRESS_PATH, current_state)


def update_all_tables(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Apply register releases and pitch corrections to the built tables, and count the changes.

    The build is completed first if necessary. Only affected batter-days and games are recomputed,
    and a rerun skips changes that were already applied. A pitch that exists only in a revision
    counts towards batter-days and histories, but not games, lineups or scores. Change counts are
    relative to each table as written by the build.
    """
    for table in ("register_updates", "pitch_revisions"):
        read_table(spark, data_dir, table)
    store = Warehouse(spark, warehouse)
    run_build(store, data_dir)
    register.apply_releases(store, data_dir, register.merge_release, "merged")
    pitch_store.store_revised_pitches(store, data_dir)
    _propagate_changes(store, read_table(spark, data_dir, "batting_stints"))

    pitch_columns = [*PITCH_KEY, *pitch_store.REVISED_COLUMNS]
    published = pitch_store.pitch_table(store).read().select(*pitch_columns)
    revised = pitch_store.filter_active_pitches(store.read("revised_pitches"))
    initial_register = register.clean_register(spark, data_dir)
    counts = {
        "register_load": count_changes(
            initial_register, store.read("register"), register.REGISTER_KEY
        ),
        "pitch_store_load": count_sparse_changes(
            published, revised, PITCH_KEY, _PLATE_APPEARANCE_KEY
        ),
    }
    for job, open_table in _DERIVED_TABLES.items():
        table = open_table(store)
        before = table.read(last_build_folders(store, job)).drop(PITCH_COUNT)
        counts[job] = count_changes(
            before, store.read(table.path.rpartition("/")[2]), table.key
        )
    job_summaries = [
        df.select(F.lit(job).alias("job"), "*") for job, df in counts.items()
    ]
    return reduce(DataFrame.union, job_summaries)
