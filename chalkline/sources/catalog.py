"""Register fully written Parquet directories in the Spark catalog so they can be queried with SQL.

Names have the form ``namespace.table``. A single statement repoints a name to its new directories,
so readers never see a mix of old and new data.
"""

from os.path import commonprefix

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chalkline.sources import files


def ensure_namespace(
    spark: SparkSession, table_name: str, default_location: str | None = None
) -> str:
    """Create the table's namespace if it does not exist, and return the namespace location."""
    namespace = table_name.rpartition(".")[0]
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?) {_location_clause(default_location)}",
        [namespace],
    )
    metadata = spark.sql("DESCRIBE NAMESPACE IDENTIFIER(?)", [namespace]).collect()
    return files.qualify_path(spark, dict(metadata)["Location"])


def publish_table(
    spark: SparkSession, table_name: str, schema_ddl: str, path: str
) -> None:
    """Create or update ``table_name`` as an external Parquet table at ``path``."""
    table = "IDENTIFIER(?)"
    location = _location_clause(path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet {location}",
        [table_name],
    )
    spark.sql(f"ALTER TABLE {table} SET {location}", [table_name])
    existing_columns = {column.lower() for column in spark.table(table_name).columns}
    missing_fields = [
        field
        for field in StructType.fromDDL(schema_ddl)
        if field.name not in existing_columns
    ]
    if missing_fields:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({StructType(missing_fields).toDDL()})",
            [table_name],
        )


def publish_view(
    spark: SparkSession, view_name: str, schema_ddl: str, paths: list[str]
) -> None:
    """Create or replace a view over all rows in the given Parquet directories."""
    if paths:
        parent = commonprefix(paths).rpartition("/")[0]
        pattern = ",".join(path.removeprefix(f"{parent}/") for path in paths)
        source = f"parquet.{_quote_identifier(f'{parent}/{{{pattern}}}')}"
    else:
        source = f"inline(CAST(array() AS ARRAY<STRUCT<{schema_ddl}>>))"
    quoted_name = ".".join(map(_quote_identifier, view_name.split(".")))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM {source}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _location_clause(path: str | None) -> str:
    """Build an escaped ``LOCATION`` clause, which unlike an identifier cannot be parameterized."""
    if path is None:
        return ""
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
