"""Small tables that are replaced as a whole while others read them.

A table is a folder of numbered versions, and the greatest finished one counts.
A new version is written beside the old ones, so readers find the old table or
the new one, never a mixture, and a writer that stops half way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from newsflow.sources import fs


def _number(name: str) -> int:
    return int(name.split("-")[0])


def latest(spark: SparkSession, path: str, below: int | None = None) -> str | None:
    """The folder of the greatest finished version, of those with a number ``below`` if that is given."""
    names = [name for name in fs.child_names(spark, path) if name[:1].isdigit() and (below is None or _number(name) < below)]
    for name in sorted(names, reverse=True):
        if fs.exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def write(rows: DataFrame, path: str, number: int | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write a version and return its folder.  Its number follows the greatest one unless it is given."""
    if number is None:
        current = latest(rows.sparkSession, path)
        number = _number(current.rsplit("/", 1)[1]) + 1 if current else 0
    folder = f"{path}/{number:012d}-{uuid.uuid4().hex[:8]}"
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    return folder


def read(spark: SparkSession, path: str, schema, below: int | None = None) -> DataFrame:
    """The rows of the version that counts; none if there is no version."""
    folder = latest(spark, path, below)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


class Superseded:
    """Removes versions that this process wrote and that two later ones have replaced.

    The last but one stays for those who are still reading it.
    """

    def __init__(self, spark: SparkSession, keep: int = 2):
        self._spark, self._keep = spark, keep
        self._written: list[str] = []

    def add(self, folder: str) -> None:
        self._written.append(folder)
        for old in self._written[:-self._keep]:
            fs.remove(self._spark, old)
        self._written = self._written[-self._keep:]
