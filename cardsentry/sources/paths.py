"""File-system checks through Hadoop's FileSystem API, so they work on any cluster store.

Local paths, HDFS and object stores all go through the session's Hadoop
configuration, exactly as Spark's own readers and writers do.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, or leave the one that is there."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the caller wrote itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder that the caller wrote itself a new place, beside others that are there."""
    fs, hpath = _fs_and_path(spark, path)
    new = _fs_and_path(spark, target)[1]
    fs.mkdirs(new.getParent())
    if not fs.rename(hpath, new):
        raise OSError(f"cannot move {path} to {target}")
