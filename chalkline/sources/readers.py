"""Batch and streaming readers that apply the input tables' declared schemas.

An input folder holds each table as ``<name>.parquet`` or ``<name>.csv``: one file or a folder of
files. NaN is converted to null on read, so jobs only have to handle one kind of missing value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from chalkline.functions.dates import Day, in_date_range
from chalkline.sources import files
from chalkline.sources.schemas import check_schema, is_deprecated, schema_of

# Quotes are escaped by doubling them, as in spreadsheet exports.
_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}

# Split a backlog into micro-batches of this size, so an interruption loses at most one batch's work.
BYTES_PER_BATCH = 256 * 2**30


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return an input table's path, preferring Parquet if both formats exist."""
    for extension in ("parquet", "csv"):
        path = f"{data_dir}/{table}.{extension}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {table}.parquet nor {table}.csv")


def fingerprint_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Return a fingerprint of each input table's files, which changes with every delivery."""
    return [
        files.fingerprint_path(spark, resolve_table_path(spark, data_dir, table))
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table's declared columns, failing fast on a missing column or type mismatch."""
    path = resolve_table_path(spark, data_dir, table)
    if path.endswith(".csv"):
        # multiLine makes files unsplittable, and only play descriptions contain line breaks.
        raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=table == "pitches").csv(
            path
        )
        check_schema(table, raw_df.schema, typed=False)
        return conform(raw_df, table)
    check_schema(table, spark.read.parquet(path).schema)
    return conform(spark.read.schema(schema_of(table)).parquet(path), table)


def read_pitches(
    spark: SparkSession,
    data_dir: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Read the pitch feed, duplicates included, optionally filtered to an inclusive date range."""
    pitches = read_table(spark, data_dir, "pitches")
    if first_day is None and last_day is None:
        return pitches
    return pitches.filter(in_date_range(first_day, last_day, season="game_year"))


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the declared columns from Parquet files arriving in ``<table>.parquet``."""
    path = f"{data_dir}/{table}.parquet"
    if spark.read.schema(schema_of(table)).parquet(path).inputFiles():
        check_schema(table, spark.read.parquet(path).schema)
    if not files.is_folder(spark, path):
        # The streaming file source only accepts a single file as a glob pattern.
        path = f"{data_dir}/{{{table}.parquet}}"
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return conform(reader.parquet(path), table)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select non-deprecated columns, cast them to their declared types and convert NaN to null."""
    columns = []
    for field in schema_of(table):
        if is_deprecated(field.name):
            continue
        expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if field.dataType == DoubleType():
            expr = f"nanvl({expr}, NULL)"
        columns.append(f"{expr} AS {field.name}")
    return df.selectExpr(*columns)
