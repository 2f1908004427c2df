"""The article store: a Parquet table partitioned by publication date.

Every write also carries a ``batch_id`` partition below the date, and writes
use dynamic partition overwrite: a replayed batch replaces exactly the
folders it wrote the first time, so replays never add copies.  Readers see
the eleven article columns; the batch folder is an internal detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from newsflow.schemas import STORED_ARTICLE, STORE_COLUMNS
from newsflow.sources import fs

BATCH_COLUMN = "batch_id"
_ON_DISK = T.StructType(STORED_ARTICLE.fields + [T.StructField(BATCH_COLUMN, T.StringType())])


def create(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty store at ``path`` unless one exists; return its rows.
    An existing store is left exactly as it is."""
    if not fs.exists(spark, path):
        empty = spark.createDataFrame([], _ON_DISK)
        empty.write.mode("errorifexists").partitionBy("published_date", BATCH_COLUMN).parquet(path)
    return read(spark, path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored articles (all batches)."""
    if not fs.has_data(spark, path):
        return spark.createDataFrame([], STORED_ARTICLE)
    return (spark.read.schema(_ON_DISK).option("basePath", path).parquet(path)
            .select(*STORE_COLUMNS))


def append(articles: DataFrame, path: str, batch_id) -> None:
    """Append one batch of articles (with their ids) to the store.  Writing
    the same ``batch_id`` again replaces that batch instead of adding to it."""
    out = articles.select(*STORE_COLUMNS).withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
    (out.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("published_date", BATCH_COLUMN).parquet(path))


def merge(target: DataFrame, batch: DataFrame, key: str = "article_id") -> DataFrame:
    """Upsert: target rows whose key is not in the batch, plus every batch
    row (one anti join and a union; no per-row lookups)."""
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(batch.select(*STORE_COLUMNS))


def scan(store: DataFrame, publisher: str, date_from, date_to) -> DataFrame:
    """One publisher's articles over an inclusive range of publication
    dates; the date predicate prunes partitions of a stored table."""
    return store.where((F.col("source.id") == publisher)
                       & (F.col("published_date") >= F.lit(date_from).cast("date"))
                       & (F.col("published_date") <= F.lit(date_to).cast("date")))
