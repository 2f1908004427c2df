"""Reading the landed tables of a news data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.session import use_utc


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; column pruning and filters reach
    the Parquet scan because the plan stays declarative."""
    use_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
