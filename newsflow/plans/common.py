"""Inputs shared by the batch jobs: the topics, read once per offset and
decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.sources.tables import read_table
from newsflow.sources.topics import decode_parsed, decode_raw, distinct_messages


def raw_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw topic, one row per offset, decoded."""
    return decode_raw(distinct_messages(read_table(spark, base_dir, "raw_news")))


def parsed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed topic, one row per offset, decoded with paragraph lists."""
    return decode_parsed(distinct_messages(read_table(spark, base_dir, "parsed_news")))


def latest_ingest_micros(spark: SparkSession, base_dir: str, table: str = "parsed_news"):
    """The greatest arrival time on a topic in microseconds since the epoch:
    one scalar, read from the ``ingest_ts`` column alone."""
    return read_table(spark, base_dir, table).agg(F.unix_micros(F.max("ingest_ts"))).first()[0]
