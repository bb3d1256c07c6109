"""Player register: a crosswalk between four ID systems, keyed by the pitch feed's MLBAM ID.

Parquet cannot enforce a primary key, so these jobs do. Conflicting records for the same key are
written to a quarantine table rather than resolved arbitrarily. Later releases are applied to the
same table that downstream jobs read.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.names import UNKNOWN_ID, is_known_id
from chalkline.operators.skew import salted_join_with_dedup
from chalkline.session import materialize
from chalkline.sources.readers import fingerprint_inputs, read_table
from chalkline.sources.schemas import schema_of
from chalkline.sources.tables import KeyedTable
from chalkline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REGISTER_KEY = ["key_mlbam"]

# Audit columns stored with each record: the date of the release that added the player, the number
# of record versions, and the date of the release that last changed the record.
AUDIT_COLUMNS = ["added_on", "versions", "changed_on"]


@dataclass(frozen=True)
class Release:
    """An incremental register release: its valid records, with accepted and rejected counts."""

    released_on: date
    records: DataFrame
    accepted: int
    rejected: int


def _records(stored_df: DataFrame, *audit_columns: str) -> DataFrame:
    return stored_df.select(*schema_of("player_register").names, *audit_columns)


def _filter_valid_ids(register: DataFrame) -> DataFrame:
    """Keep records with a known MLBAM ID. The FanGraphs ID may be null, but not the placeholder."""
    has_placeholder = F.col("key_fangraphs").eqNullSafe(UNKNOWN_ID)
    return register.filter(is_known_id("key_mlbam") & ~has_placeholder)


def _flag_key_conflicts(register: DataFrame, keys: list[str]) -> DataFrame:
    """Return one ``record`` per key, flagged ``undisputed`` if all its valid rows are identical."""
    record = F.struct(*register.columns)
    is_consistent = (F.min(record) == F.max(record)).alias("undisputed")
    return (
        _filter_valid_ids(register)
        .groupBy(*keys)
        .agg(F.max(record).alias("record"), is_consistent)
    )


def deduplicate_register(register: DataFrame) -> DataFrame:
    """Return one valid record per MLBAM ID, dropping IDs that have conflicting records."""
    return (
        _flag_key_conflicts(register, REGISTER_KEY)
        .filter("undisputed")
        .select("record.*")
    )


def _split_valid_and_conflicting(
    register: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records and the distinct records that conflict on ``keys``."""
    flagged = materialize(_flag_key_conflicts(register, keys))
    conflicting_keys = flagged.filter(~F.col("undisputed")).select(*keys)
    rejected = salted_join_with_dedup(
        _filter_valid_ids(register), conflicting_keys, keys, "left_semi"
    ).distinct()
    return flagged.filter("undisputed").select("record.*"), rejected


def register_table(store: Warehouse, name: str = "register") -> KeyedTable:
    return store.keyed_table(name, REGISTER_KEY)


def store_register(
    store: Warehouse, data_dir: str, name: str = "register"
) -> KeyedTable:
    """Insert new valid records from the raw register, once per input fingerprint."""
    table = register_table(store, name)

    def load() -> None:
        valid, rejected = _split_valid_and_conflicting(
            scan_register(store.spark, data_dir), REGISTER_KEY
        )
        store.keyed_table("register_quarantine", REGISTER_KEY).replace(rejected)
        if (
            table.name
            and not table.exists()
            and store.spark.catalog.tableExists(table.name)
        ):
            # The target table was created externally. Copy its rows without modifying its files.
            table.replace(
                _build_new_records(table, _records(store.spark.table(table.name)), None)
            )
        table.merge(_build_new_records(table, valid, None))

    store.once(
        f"{name}_records",
        fingerprint_inputs(store.spark, data_dir, "player_register"),
        load,
    )
    return table


def _build_new_records(
    table: KeyedTable, records: DataFrame, released_on: date | None
) -> DataFrame:
    release_date = F.lit(released_on).cast("date")
    new_records = (
        records.join(table.read(), REGISTER_KEY, "left_anti")
        if table.exists()
        else records
    )
    return new_records.select(*records.columns).withColumns(
        dict(zip(AUDIT_COLUMNS, [release_date, F.lit(1), release_date]))
    )


def append_release(table: KeyedTable, release: Release) -> None:
    """Insert a release's new players in one atomic write."""
    new_records = materialize(
        _build_new_records(table, release.records, release.released_on)
    )
    added_count = new_records.count()
    table.merge(new_records)
    counts = added_count, release.accepted - added_count, release.rejected
    log.info(
        "Release %s: %d added, %d skipped, %d rejected", release.released_on, *counts
    )


def merge_release(table: KeyedTable, release: Release) -> None:
    """Upsert a release's new and changed players in one atomic write.

    A record is only updated by a release newer than its last change, so replays are idempotent.
    """
    record = F.struct(*release.records.columns)
    release_date = F.lit(release.released_on)
    stored_df = table.read().select(
        *REGISTER_KEY, record.alias("stored"), *AUDIT_COLUMNS
    )
    is_newer = F.isnull("changed_on") | (F.col("changed_on") < release_date)
    changed_df = release.records.join(stored_df, REGISTER_KEY, "left").filter(
        is_newer & ~record.eqNullSafe(F.col("stored"))
    )
    added_on = F.when(F.isnull("stored"), release_date).otherwise(F.col("added_on"))
    audit_values = dict(
        zip(AUDIT_COLUMNS, [added_on, F.zeroifnull("versions") + 1, release_date])
    )
    table.merge(changed_df.withColumns(audit_values).drop("stored"))
    counts = release.accepted, release.rejected
    log.info("Release %s: %d records merged, %d rejected", release.released_on, *counts)


def apply_releases(
    store: Warehouse,
    data_dir: str,
    apply_release: Callable[[KeyedTable, Release], None],
    operation: str,
    name: str = "register",
) -> None:
    """Validate each new release independently and apply it to the stored register, oldest first.

    Progress is tracked per ``operation``. An applied release is skipped unless its row count has
    changed.
    """
    updates = read_table(store.spark, data_dir, "register_updates")
    table = store_register(store, data_dir, name)
    progress_path = f"progress/{name}_{operation}_releases"
    progress = (
        store.load_document(progress_path) if store.has_document(progress_path) else {}
    )
    row_counts = dict(updates.groupBy("released_on").count().collect())
    pending_dates = sorted(
        day for day, count in row_counts.items() if progress.get(str(day)) != count
    )
    if not pending_dates:
        return
    is_pending = F.col("released_on").isin(pending_dates)
    keys = [*REGISTER_KEY, "released_on"]
    valid, conflicting = _split_valid_and_conflicting(updates.filter(is_pending), keys)
    quarantine = store.keyed_table("release_quarantine", keys)
    quarantine.replace_part(conflicting, is_pending)
    accepted_counts, rejected_counts = (
        dict(df.groupBy("released_on").count().collect())
        for df in (valid, quarantine.read())
    )
    for day in pending_dates:
        records = valid.filter(F.col("released_on") == day).drop("released_on")
        apply_release(
            table,
            Release(
                day, records, accepted_counts.get(day, 0), rejected_counts.get(day, 0)
            ),
        )
        progress[str(day)] = row_counts[day]
        store.save_document(progress_path, progress)


def scan_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw register with its schema applied, keeping placeholder IDs and duplicates."""
    return read_table(spark, data_dir, "player_register")


def clean_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what ``register_load`` would store, without writing anything."""
    return deduplicate_register(scan_register(spark, data_dir))


def register_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    table: str = "register",
) -> DataFrame:
    """Clean the raw register and publish it as a catalog table with one row per MLBAM ID.

    ``table`` may include a namespace, as in ``players.register``. Existing IDs are skipped, so the
    job is idempotent and an interrupted run can safely be restarted.
    """
    store = Warehouse(spark, warehouse)
    store_register(store, data_dir, table)
    stored_df = _records(store.read(table))
    log.info("%s holds %d players", table, stored_df.count())
    return stored_df


def register_append(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    table: str = "register",
) -> DataFrame:
    """Append new players from each incremental release, leaving existing records unchanged.

    ``added_on`` is the date of the release that added the row, or null for the initial load.
    """
    store = Warehouse(spark, warehouse)
    apply_releases(store, data_dir, append_release, "appended", table)
    return _records(store.read(table), "added_on")


def register_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    table: str = "register",
) -> DataFrame:
    """Upsert new and changed players from each incremental release into the register.

    ``versions`` counts a player's successive record versions, and ``changed_on`` is the date of the
    release that produced the latest one. Players are never deleted.
    """
    store = Warehouse(spark, warehouse)
    apply_releases(store, data_dir, merge_release, "merged", table)
    return _records(store.read(table), "versions", "changed_on")
