"""File-system checks shared by the sinks, through Hadoop's FileSystem API.

They work for any Hadoop URI (HDFS, object stores, local disk) and only touch
metadata on the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme, authority, no trailing slash)."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path equals or lies inside the other."""
    qa, qb = qualified(spark, a) + "/", qualified(spark, b) + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]


def count_files(spark: SparkSession, path: str, suffix: str = "") -> int:
    """Data files directly in ``path`` (names not starting with ``_`` or ``.``)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return 0
    names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()]
    return sum(1 for n in names if not n.startswith(("_", ".")) and n.endswith(suffix))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when the path exists and is a file."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def has_matches(spark: SparkSession, pattern: str) -> bool:
    """True when a glob pattern matches at least one path."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0
