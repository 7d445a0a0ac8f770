"""File operations on the cluster file system (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def move_into(spark: SparkSession, path: str, folder: str) -> str:
    """Move the file ``path`` into ``folder`` (created when absent); returns the new path."""
    fs, p = _fs_path(spark, path)
    target_dir = _fs_path(spark, folder)[1]
    fs.mkdirs(target_dir)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target_dir, p.getName())
    if not fs.rename(p, target):
        raise OSError(f"could not move {path} into {folder}")
    return target.toString()


def committed_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` that start with ``prefix`` and hold a
    ``_SUCCESS`` marker (a completed Spark write); empty when ``path`` is absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return names
