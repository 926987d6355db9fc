"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import hashlib
import re
from collections.abc import Mapping
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape a path for use where a glob pattern is expected."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def derive_unique_name(*parts: object) -> str:
    """Hash the values into a short, deterministic identifier for use in file or table names."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return the modification time reported by the file system, or None if the path is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not matches:
        return []
    # Concatenate in the JVM, since fetching each path would cost a Py4J call per table batch.
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(matches)
    return sorted(paths.mkString("\n").split("\n"))


def get_folder_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components in a folder, or in a file's parent folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getPath().depth() - status.isFile()


def build_partition_path(
    spark: SparkSession, partition_values: Mapping[str, str | None]
) -> str:
    """Return the relative path that Spark's writers use for the given partition values."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return "/".join(
        catalog_utils.getPartitionPathString(name, value)
        for name, value in partition_values.items()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file if absent. Return True only to the caller that created it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    try:
        if uri.getScheme() == "file":
            # Hadoop's local file system does a check-then-create, which is not atomic.
            local_path = Path(uri.getPath())
            local_path.parent.mkdir(parents=True, exist_ok=True)
            local_path.touch(exist_ok=False)
        else:
            fs.create(hadoop_path, False).close()
    except (FileExistsError, Py4JJavaError):
        if not fs.exists(hadoop_path):
            raise
        return False
    return True


def write(spark: SparkSession, path: str, content: bytes, again: bool = False) -> None:
    """Write a small file; fail if it exists, unless ``again`` is set to overwrite it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, again)
    try:
        stream.write(content)
    finally:
        stream.close()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
