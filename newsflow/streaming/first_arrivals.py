"""Letting the first message of every key through a stream, once and for ever.

The keys seen are Spark's own streaming state: one small entry for each key, kept
by RocksDB on the workers' disks and saved with the checkpoint.  A batch looks up
its own keys only, and a restart goes on with the state of the last finished batch.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started within keep their state in RocksDB instead of the workers' memory."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def for_first_of_each_key(messages: DataFrame, key: Column, per_batch: Callable[[DataFrame, int], None]):
    """A stream's writer that calls ``per_batch`` with the message with the lowest
    ``msg_offset`` of every ``key`` that no earlier batch had.

    The state holds no messages, only each key's lowest offset and the times of its first
    and its latest batch, which are the same for a new key.  A batch has its messages and,
    beside them, the offsets that are first; they meet by offset, which also drops copies.
    """
    # the current time is the same throughout a batch, also when the batch is repeated
    firsts = (messages.select("msg_offset", key.alias("_key"), F.current_timestamp().alias("_at")).groupBy("_key")
              .agg(F.min("msg_offset").alias("msg_offset"), F.min("_at").alias("_since"), F.max("_at").alias("_latest"))
              .where("_since = _latest").select("msg_offset", F.lit(True).alias("_first")))
    both = messages.select("msg_offset", F.struct("*").alias("_message")).unionByName(firsts, allowMissingColumns=True)

    def only_firsts(batch: DataFrame, batch_id: int) -> None:
        met = batch.groupBy("msg_offset").agg(F.first("_message", ignorenulls=True).alias("_message"), F.max("_first").alias("_first"))
        per_batch(met.where("_first").select("_message.*"), batch_id)

    return both.writeStream.outputMode("update").foreachBatch(only_firsts)
