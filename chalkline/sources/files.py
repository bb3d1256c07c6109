"""Directory and small text file utilities for any Hadoop file system. Nothing is ever deleted."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path via the JVM, as PySpark has no API for them."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files at ``path`` are added, removed or replaced."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    stats = [summary.getFileCount(), summary.getLength(), status.getModificationTime()]
    return f"{status.getPath().toString()} {stats}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _get_fs_and_path(
        spark, f"{target_path.getParent().toString()}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def save_document(spark: SparkSession, folder: str, document: dict) -> None:
    """Store a small JSON document as the next numbered version in ``folder``."""
    versions = _list_document_versions(spark, folder)
    next_version = int(versions[-1].removesuffix(".json")) + 1 if versions else 1
    write_text(spark, f"{folder}/{next_version:08d}.json", json.dumps(document))


def has_document(spark: SparkSession, folder: str) -> bool:
    return bool(_list_document_versions(spark, folder))


def load_document(spark: SparkSession, folder: str) -> dict:
    """Load the latest version of a JSON document."""
    versions = _list_document_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"Nothing has been saved at {folder}")
    return json.loads(read_text(spark, f"{folder}/{versions[-1]}"))


def _list_document_versions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.endswith(".json")]
