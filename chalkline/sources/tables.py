"""Partitioned Parquet tables with atomic commits, so an interrupted run cannot corrupt them.

Every write goes to a new folder and is then committed by a small manifest listing the table's
current folders. Uncommitted data is invisible, so orphan files from a failed write are never read.
Nothing is overwritten or deleted, so a DataFrame that is already reading a table keeps a valid
snapshot. Each table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.membership import semi_join, might_match, might_repeat
from chalkline.session import materialize, small_splits, unsorted_writes
from chalkline.sources import catalog, files

# Partition granularity for new tables: a date period (year, month, week or day) or id hash buckets.
# An update rewrites every affected partition, so large warehouses should use finer partitions.
PERIOD_SETTING = "spark.chalkline.tablePeriod"
DEFAULT_PERIOD = "month"
BUCKETS_SETTING = "spark.chalkline.tableBuckets"
DEFAULT_BUCKETS = "16"

# With at least this many columns, scanning the keys is cheaper than shuffling full rows.
WIDE_COLUMNS = 20

# Partitions whose files hold fewer rows than this on average are compacted when next rewritten.
FEWEST_ROWS_PER_FILE = 10_000

_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"


class KeyViolation(ValueError):
    """Raised when a table has a null or duplicate key."""


def check_key(df: DataFrame, key: Sequence[str]) -> int:
    """Return the row count, or raise :class:`KeyViolation` if any key is null or duplicated."""
    has_null = F.greatest(F.lit(False), *[F.col(name).isNull() for name in key])
    key_counts = df.groupBy(*key).count()
    row_count, null_count, duplicate_count = key_counts.agg(
        F.sum("count"), F.count_if(has_null), F.count_if(F.col("count") > 1)
    ).first()
    if null_count or duplicate_count:
        raise KeyViolation(
            f"Key {list(key)}: {null_count} values are null and {duplicate_count} are repeated"
        )
    return row_count or 0


class Table:
    """A table with a key, optionally partitioned by ``game_date`` or by hash buckets of an id.

    If ``name`` is set, every write also registers the table in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = partition_by
        self.name = name
        self._published = f"{path}/_published"

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return files.has_document(self.spark, self._published)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's current Parquet folders, optionally limited to ``partitions``."""
        current_folders = self._description()["folders"]
        selected = current_folders if partitions is None else sorted(partitions)
        return [
            f"{self.path}/{folder}"
            for partition in selected
            for folder in current_folders.get(partition, [])
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or the given current or historical ``folders``."""
        reader = self.spark.read.schema(self._description()["columns"])
        return reader.parquet(*(self.folders() if folders is None else folders))

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions and ``partition_by`` value range of ``rows``."""
        if self.partition_by not in rows.columns:
            return self.read()
        column = F.col(self.partition_by)
        non_null_rows = rows.filter(column.isNotNull())
        bounds = non_null_rows.groupBy(F.expr(self._partitioning())).agg(
            F.min(column), F.max(column)
        )
        partitions, min_values, max_values = zip(
            *bounds.collect() or [(_DEFAULT_PARTITION, None, None)]
        )
        return self.read(self.folders(partitions)).filter(
            column.between(min(min_values), max(max_values))
        )

    def matching(self, join_keys: DataFrame) -> DataFrame:
        """Semi-join the stored rows with ``join_keys`` on all of its columns."""
        return semi_join(self.near(join_keys), join_keys.distinct())

    def register(self) -> None:
        """Point the table's catalog entry at its current folders."""
        manifest = self._description()
        if manifest["partitioning"]:
            catalog.publish_view(
                self.spark, self.name, manifest["columns"], self.folders()
            )
        else:
            catalog.publish_table(
                self.spark, self.name, manifest["columns"], *self.folders()
            )

    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return files.load_document(self.spark, self._published)

    def _partitioning(self) -> str | None:
        """Return the SQL partition expression, which is fixed when the table is created."""
        if self.exists():
            return self._description()["partitioning"]
        if self.partition_by is None:
            return None
        if self.partition_by != "game_date":
            num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS))
            return f"string(pmod(xxhash64(bigint({self.partition_by})), {num_buckets}))"
        period = self.spark.conf.get(PERIOD_SETTING, DEFAULT_PERIOD)
        if period not in ("year", "month", "week", "day"):
            raise ValueError(
                f"{PERIOD_SETTING} must be year, month, week or day, not {period}."
            )
        period_start = (
            "game_date" if period == "day" else f"trunc(game_date, '{period}')"
        )
        return f"coalesce(string({period_start}), 'undated')"

    def _write(
        self,
        rows: DataFrame,
        replaced: Collection[str],
        validate: Callable[[DataFrame], object] | None = None,
        *,
        sort: bool = True,
    ) -> None:
        """Write ``rows`` to a new folder and commit it in place of the ``replaced`` partitions."""
        folder = uuid4().hex
        partition_expr = self._partitioning()
        target_path = f"{self.path}/{folder}"
        schema_ddl = rows.schema.toNullable().toDDL()
        if partition_expr:
            with_partition = rows.withColumn(_PARTITION_COLUMN, F.expr(partition_expr))
            if sort:
                with_partition = with_partition.sortWithinPartitions(
                    _PARTITION_COLUMN, self.partition_by
                )
            with_partition.write.partitionBy(_PARTITION_COLUMN).parquet(target_path)
            partition_dirs = [
                name
                for name in files.list_names(self.spark, target_path)
                if "=" in name
            ]
            new_folders = {
                name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs
            }
        else:
            rows.write.parquet(target_path)
            new_folders = {_DEFAULT_PARTITION: folder}
        if validate:
            validate(
                self.spark.read.schema(schema_ddl)
                .parquet(target_path)
                .drop(_PARTITION_COLUMN)
            )
        current_folders = self._folders_by_part()
        folders = {
            partition: paths
            for partition, paths in current_folders.items()
            if partition not in replaced
        }
        for partition, new_folder in new_folders.items():
            folders.setdefault(partition, []).append(new_folder)
        manifest = {
            "columns": schema_ddl,
            "partitioning": partition_expr,
            "folders": folders,
        }
        files.save_document(self.spark, self._published, manifest)
        if self.name:
            self.register()

    def _write_as_scanned(self, rows: DataFrame, replaced: Collection[str]) -> None:
        """Write ``rows`` in scan order by calling :meth:`_write` without sorting.

        A task reads whole row groups, however large, so a sort could spill every row to disk.
        """
        # A streaming micro-batch has its own SparkSession, whose config governs the write.
        with small_splits(self.spark), unsorted_writes(rows.sparkSession):
            self._write(rows, replaced, sort=False)

    def _folders_by_part(self) -> dict[str, list[str]]:
        return self._description()["folders"] if self.exists() else {}


class AppendTable(Table):
    """A partitioned, append-only table with unique keys."""

    def append_new(self, rows: DataFrame) -> None:
        """Deduplicate and append rows with new keys. Rows sharing a key are assumed identical.

        Wide rows are shuffled only if their key may be duplicated or already stored; the rest are
        written directly from the scan. ``rows`` is read more than once and must be deterministic.
        """
        identity = list(dict.fromkeys([self.partition_by, *self.key]))
        existing = self.near(rows) if self.exists() else None
        if len(rows.columns) < WIDE_COLUMNS:
            self._write(_find_new_rows(rows, identity, existing), replaced=())
            return
        keys = rows.select(*identity)
        maybe_duplicate = might_repeat(
            keys if existing is None else keys.union(existing.select(*identity))
        )
        deduplicated = _find_new_rows(rows.filter(maybe_duplicate), identity, existing)
        unique_rows = rows.filter(~maybe_duplicate).select(*deduplicated.columns)
        self._write_as_scanned(deduplicated.union(unique_rows), replaced=())


def _find_new_rows(
    rows: DataFrame, identity: list[str], existing: DataFrame | None
) -> DataFrame:
    """Deduplicate on ``identity``, then anti-join ``existing``, if given, and match its columns."""
    # Pack the non-key columns into one struct for the shuffle. On rows as wide as the feed's, this
    # is several times faster than a distinct over all columns.
    payload = F.expr(f"struct({', '.join(rows.drop(*identity).columns)})")
    deduplicated = (
        rows.groupBy(*identity)
        .agg(F.first(payload).alias("_row"))
        .select(*identity, "_row.*")
    )
    if existing is None:
        return deduplicated.selectExpr(*rows.columns)
    return deduplicated.join(existing, identity, "left_anti").selectExpr(
        *existing.columns
    )


class KeyedTable(Table):
    """A copy-on-write table that supports upserts and deletes by rewriting affected partitions."""

    def replace(
        self, rows: DataFrame, validate: Callable[[DataFrame], object] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back.

        ``validate`` runs on the written rows before commit; if it raises, the table is unchanged.
        """
        self._write(self._gathered(rows), self._folders_by_part(), validate)
        return self.read()

    def merge(self, rows: DataFrame, *, from_scan: bool = False) -> None:
        """Upsert ``rows``, which must contain one row per key.

        With ``from_scan``, a new table is written directly by the scan tasks, with no shuffle.
        """
        if self.exists():
            rows = materialize(rows)
            self._rewrite(rows, self._holding(rows.select(*self.key)), F.lit(False))
        elif from_scan:
            self._write_as_scanned(rows, replaced=())
        else:
            self.replace(rows)

    def replace_part(self, rows: DataFrame, part: Column | DataFrame) -> None:
        """Overwrite the subset of the table selected by ``part`` with ``rows``.

        ``part`` is a predicate, or a DataFrame of join keys as in :meth:`matching`. It must cover
        every key in ``rows`` that is already stored. Selected rows not in ``rows`` are deleted.
        """
        if not self.exists():
            self.replace(rows)
        elif isinstance(part, Column):
            self._rewrite(materialize(rows), self.read().filter(part), part)
        else:
            join_keys = materialize(part.distinct())
            self._rewrite(materialize(rows), self._holding(join_keys), join_keys)

    def _holding(self, join_keys: DataFrame) -> DataFrame:
        """Return rows covering every partition in which stored rows match ``join_keys``."""
        return (
            join_keys
            if self.partition_by in join_keys.columns
            else self.matching(join_keys)
        )

    def _rewrite(
        self, rows: DataFrame, stale_rows: DataFrame, part: Column | DataFrame
    ) -> None:
        """Rewrite the partitions of ``rows`` and ``stale_rows``, replacing ``part`` with ``rows``.

        Rows known to be unaffected are copied without a shuffle, unless the files need compaction.
        """
        affected_partitions = [_DEFAULT_PARTITION]
        if self.partition_by:
            partition_values = rows.select(self.partition_by).union(
                stale_rows.select(self.partition_by)
            )
            affected_partitions = [
                row[0]
                for row in partition_values.selectExpr(self._partitioning())
                .distinct()
                .collect()
            ]
        if not affected_partitions:
            return
        existing, delete_keys = self.read(self.folders(affected_partitions)), [
            rows.select(*self.key)
        ]
        needs_compaction = existing.count() <= FEWEST_ROWS_PER_FILE * len(
            existing.inputFiles()
        )
        if isinstance(part, Column):
            existing = existing.filter(~part.eqNullSafe(True))
        else:
            delete_keys.append(part)

        def apply_changes(target: DataFrame) -> DataFrame:
            for keys in delete_keys:
                target = target.join(keys, keys.columns, "left_anti")
            merged = target.unionByName(rows.select(*existing.columns)).select(
                *existing.columns
            )
            return self._gathered(merged)

        if needs_compaction:
            self._write(apply_changes(existing), affected_partitions)
            return
        maybe_affected = reduce(
            or_, [might_match(existing, keys) for keys in delete_keys]
        )
        unaffected = existing.filter(~maybe_affected)
        self._write_as_scanned(
            unaffected.union(apply_changes(existing.filter(maybe_affected))),
            affected_partitions,
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by table partition to avoid small files. Spark splits large partitions."""
        if not self.partition_by:
            return rows.hint("rebalance", self.key[0])
        with_partition = rows.withColumn(
            _PARTITION_COLUMN, F.expr(self._partitioning())
        )
        return with_partition.hint("rebalance", _PARTITION_COLUMN).drop(
            _PARTITION_COLUMN
        )
