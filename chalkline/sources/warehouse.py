"""The warehouse folder where jobs store their tables, models and streaming checkpoints."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.session import new_scratch_path
from chalkline.sources import catalog, files
from chalkline.sources.tables import AppendTable, KeyedTable, Table


class Warehouse:
    """Named tables under one ``root``. Runs with the same root share persisted state.

    Tables are registered in the Spark catalog under ``namespace``, unless their name is already
    qualified. Without a root, the run gets its own scratch warehouse in the application's shared
    folder, and writes to unqualified tables are not registered in the catalog.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root) if root else new_scratch_path(spark)
        self.namespace = (
            f"chalkline_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._is_scratch = not root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Register a stored table in the catalog and read it from there."""
        table = Table(self.spark, self._folder(name), name=self._catalog_name(name))
        table.register()
        return self.spark.table(table.name)

    def keyed_table(
        self, name: str, key: Sequence[str], partition_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self._folder(name), key, partition_by, self._listed(name)
        )

    def append_table(
        self, name: str, key: Sequence[str], partition_by: str
    ) -> AppendTable:
        return AppendTable(
            self.spark, self._folder(name), key, partition_by, self._listed(name)
        )

    def save_document(self, name: str, document: dict) -> None:
        """Store a new version of a small JSON document, such as a model's parameters."""
        files.save_document(self.spark, self.path(name), document)

    def has_document(self, name: str) -> bool:
        return files.has_document(self.spark, self.path(name))

    def load_document(self, name: str) -> dict:
        """Load the latest version of a JSON document."""
        return files.load_document(self.spark, self.path(name))

    def once(self, step: str, inputs: list, run: Callable[[], object]) -> bool:
        """Run a step unless it last completed with the same ``inputs``. Return whether it ran."""
        progress_marker = f"progress/{step}"
        if self.has_document(progress_marker) and self.load_document(
            progress_marker
        ) == {"inputs": inputs}:
            return False
        run()
        self.save_document(progress_marker, {"inputs": inputs})
        return True

    def _folder(self, name: str) -> str:
        """Return a table's location. Qualified tables must persist, so never use scratch space."""
        if self._is_scratch and "." in name:
            return f"{catalog.ensure_namespace(self.spark, name)}/{name.rpartition('.')[2]}"
        return self.path(name)

    def _listed(self, name: str) -> str | None:
        return (
            None if self._is_scratch and "." not in name else self._catalog_name(name)
        )

    def _catalog_name(self, name: str) -> str:
        qualified_name = name if "." in name else f"{self.namespace}.{name}"
        catalog.ensure_namespace(self.spark, qualified_name, self.root)
        return qualified_name
