"""File metadata and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or folder."""

    name: str
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's entries sorted by name. Returns one entry for a file and none for a missing path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        FileEntry(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
    )


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a fingerprint that changes when a file at or under ``paths`` is added, removed, moved or rewritten.

    Tasks hash each file's path, length and modification time without opening it, and only the aggregates
    are collected. Missing paths are ignored, as are files Spark skips: empty or hidden ones such as ``_SUCCESS``.
    """
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return "0-0-0"
    files_df = spark.read.format("binaryFile").load(
        existing_paths, recursiveFileLookup=True
    )
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, path, length, modificationTime) AS DECIMAL(28, 0)))"
        for seed in (1, 2)
    )
    # Coalesce because Spark partitions the scan by file size, even though the contents are never read.
    totals = (
        files_df.coalesce(spark.sparkContext.defaultParallelism)
        .selectExpr("count(*)", *hash_sums)
        .first()
    )
    return "-".join(str(total or 0) for total in totals)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if ``new_path`` already exists."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI in the format returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, _java_class(spark, "java.net.URI")(uri)
    )
    return fs.getFileStatus(hadoop_path).getLen()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
