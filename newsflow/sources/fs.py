"""Small file-system checks through Spark's Hadoop client, so paths may be
local folders or shared cluster storage alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one committed data file."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds.  Only for folders that the caller has made itself."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
