"""Read exported season sheets of betting lines into the layout of the ``odds`` table.

Sheets head their lines "OpenOU" and "CloseOU", "Open OU" and "Close OU", or as the table does, and
need not agree on the order of columns. All sheets of a format are read together.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from chalkline.operators.skew import salted_join
from chalkline.session import materialize
from chalkline.sources import files
from chalkline.sources.readers import conform
from chalkline.sources.schemas import SchemaError, schema_of
from chalkline.sources.tables import check_key

# Maps odds table columns to their space-separated header aliases.
SPACED_HEADERS = {"open_ou": "open ou", "close_ou": "close ou"}

Headers = list[list[str]]

# Headers required to read closing lines and to store entries. A sheet needs one alias per group.
CLOSING_HEADERS = [
    ["game_date"],
    ["home_team"],
    ["away_team"],
    ["closeou", "close ou", "close_ou"],
]
ENTRY_HEADERS = [["odds_id"], *CLOSING_HEADERS, ["openou", "open ou", "open_ou"]]


def read_odds_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV and Parquet sheets under ``folder``; ``source_file`` is the relative path.

    Every entry needs a unique ``odds_id`` that increases in entry order across all sheets.
    """
    entries = _read_sheets(spark, folder, ENTRY_HEADERS)
    check_key(entries, ["odds_id"])
    return entries


def read_closing_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw exported sheets like :func:`read_odds_sheets`, without requiring ids."""
    return _read_sheets(spark, folder, CLOSING_HEADERS)


def _read_sheets(spark: SparkSession, folder: str, required: Headers) -> DataFrame:
    root = files.qualify_path(spark, folder)
    csv_df, parquet_df = (
        _conform_odds(read(spark, root, required))
        for read in (_read_csv_sheets, _read_parquet_sheets)
    )
    return materialize(csv_df.unionByName(parquet_df))


def _get_header_types() -> dict[str, DataType]:
    """Map each supported lowercase header to its data type."""
    types = {field.name: field.dataType for field in schema_of("odds")}
    del types["source_file"]
    return types | {alias: types[name] for name, alias in SPACED_HEADERS.items()}


def _conform_odds(sheets: DataFrame) -> DataFrame:
    line_columns = {
        name: F.coalesce(name, alias) for name, alias in SPACED_HEADERS.items()
    }
    return conform(sheets.withColumns(line_columns), "odds")


def _create_reader(spark: SparkSession, extension: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*.{extension}")


def _scan_sheets(
    spark: SparkSession, root: str, extension: str, schema: StructType
) -> DataFrame:
    reader = _create_reader(spark, extension).options(
        escape='"', maxColumns=len(schema) + 1
    )
    sheets = reader.schema(schema).load(root, format=extension)
    # The path is percent-encoded. Escape literal plus signs so they are not decoded as spaces.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return sheets.withColumn("source_file", F.substr(path, F.lit(len(root) + 2)))


def _read_parquet_sheets(
    spark: SparkSession, root: str, required: Headers
) -> DataFrame:
    """Read Parquet sheets and validate their required columns.

    Missing columns read as null, so only files with an all-null required column are inspected.
    """
    schema = StructType([StructField(*field) for field in _get_header_types().items()])
    sheets = _scan_sheets(spark, root, "parquet", schema)
    min_non_null_count = F.least(
        *[F.count(F.coalesce(*aliases)) for aliases in required]
    )
    suspect_files = (
        sheets.groupBy("source_file")
        .agg(min_non_null_count.alias("filled"))
        .filter("filled = 0")
    )
    for source_file, _ in suspect_files.toLocalIterator():
        headers = {
            header.lower()
            for header in spark.read.parquet(f"{root}/{source_file}").columns
        }
        if any(headers.isdisjoint(aliases) for aliases in required):
            raise _missing_headers_error(source_file, required)
    return sheets


def _read_csv_sheets(spark: SparkSession, root: str, required: Headers) -> DataFrame:
    """Read CSV cells by position, then resolve column names from each file's header row."""
    max_commas = (
        _create_reader(spark, "csv")
        .text(root)
        .agg(F.max(F.regexp_count("value", F.lit(","))))
    )
    cell_columns = [
        f"cell{position}" for position in range((max_commas.first()[0] or 0) + 1)
    ]
    raw_rows = _scan_sheets(
        spark,
        root,
        "csv",
        StructType([StructField(c, StringType()) for c in cell_columns]),
    )
    raw_rows = raw_rows.select("source_file", F.array(*cell_columns).alias("cells"))
    normalized_cells = F.transform("cells", lambda cell: F.lower(F.trim(cell)))
    is_header = F.array_position(normalized_cells, "game_date") > 0

    headers = raw_rows.groupBy("source_file").agg(
        F.max(F.when(is_header, normalized_cells)).alias("header")
    )
    headers = materialize(headers)
    header_checks = [F.arrays_overlap("header", F.lit(aliases)) for aliases in required]
    invalid_sheet = headers.filter(
        ~F.least(*[check.eqNullSafe(True) for check in header_checks])
    ).first()
    if invalid_sheet:
        raise _missing_headers_error(invalid_sheet.source_file, required)

    def get_cell_by_header(header: str) -> Column:
        return F.get("cells", F.array_position("header", header).cast("int") - 1).alias(
            header
        )

    is_blank = F.size(F.array_compact("cells")) == 0
    data_rows = salted_join(
        raw_rows.filter(~is_header & ~is_blank), headers, ["source_file"]
    )
    return data_rows.select(
        "source_file", *map(get_cell_by_header, _get_header_types())
    )


def _missing_headers_error(source_file: str, required: Headers) -> SchemaError:
    expected_headers = ", ".join(" or ".join(aliases) for aliases in required)
    return SchemaError(f"{source_file} needs the columns {expected_headers}")
