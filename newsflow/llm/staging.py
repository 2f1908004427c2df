"""Preparing workers, and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from newsflow.session import scratch_path, ship_package

_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Documents in one Arrow batch.  Texts are long rows, and each task holds a few batches at once.
_DOCUMENTS = 2_000


def prepare_workers(spark: SparkSession, documents: int = _DOCUMENTS) -> None:
    """Make this package importable in Python workers and keep their batches small: ``documents`` rows, or fewer if set before."""
    ship_package(spark)
    if int(spark.conf.get(_BATCH)) > documents:
        spark.conf.set(_BATCH, str(documents))


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as Parquet and read them back.

    Cuts the lineage and keeps an expensive step from running once per
    consumer.  The files lie in the folder that all executors share, so a lost
    executor costs a re-read, not the step.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nobody holds any more.

    It does so when the JVM collects garbage, which a driver with much free
    memory may put off for long.  Meant for between the stages of a long job.
    """
    gc.collect()
    spark._jvm.System.gc()
