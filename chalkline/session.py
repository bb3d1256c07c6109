"""Spark session setup and the shared checkpoint directory for intermediate results."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Full-width pitch rows take about 30 times more space in memory than in Parquet.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = 16 * 2**20

# Each open file writer uses memory. At this limit, a task falls back to sorting its remaining rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 48

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce overhead for streams and parameter sweeps, which repeatedly build the same plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The default settings do not affect results."""
    builder = SparkSession.builder.appName("chalkline")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="chalkline-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/chalkline-{uuid4().hex}"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size to limit task memory when writing wide rows."""
    original_value = spark.conf.get(SPLIT_SETTING)
    java_utils = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    )
    if java_utils.byteStringAsBytes(original_value) <= SMALL_SPLIT_BYTES:
        yield
        return
    spark.conf.set(SPLIT_SETTING, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SETTING, original_value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so partitioned writes can skip the sort."""
    original_value = spark.conf.get(OPEN_FILES_SETTING)
    if int(original_value) > 0:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, MOST_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, original_value)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    # toDF assigns new expression IDs to the columns. Without them, Spark can fail to resolve a join
    # between the checkpoint and its own source.
    return df.toDF(*df.columns).checkpoint()


def materialize_sized(df: DataFrame) -> DataFrame:
    """Materialize as Parquet: slower than :func:`materialize`, but gives the planner its size."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, whose size is known to the planner."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
