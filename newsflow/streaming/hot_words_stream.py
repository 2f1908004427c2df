"""The hot-word dashboard as a stream.

The snapshot shows the latest window with more than ten different words.  More
messages can only bring a later such window or change its counts, so messages
that are older than the window shown never matter again.  The stream's state is
therefore the word counts of the messages since that window began.  Each
micro-batch adds its messages to them, drops what is too old, looks for the
latest full window and replaces the snapshot with its ranks 11 to 50.  However a
topic is cut into batches, the last snapshot is the same.

A message that comes again is known by its offset, which the state holds as long
as the message can matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.operators import trends
from newsflow.sources import versions
from newsflow.sources.topics import decode_parsed, distinct_messages
from newsflow.streaming.runner import drain, read_topic_stream

_STEP = trends.SLIDE_SECONDS * 1_000_000
_SPAN = trends.WINDOW_SECONDS * 1_000_000
_WORDS = "msg_offset bigint, ingest_ts timestamp, word string, count bigint"
#: The latest arrival so far and the end of the window shown, in microseconds.
_MARKS = "newest bigint, shown bigint"
_SNAPSHOT = "window_end timestamp, labels array<string>, count array<bigint>"


def run(spark: SparkSession, topic_path: str, state_dir: str, snapshot_dir: str, checkpoint_dir: str,
        trigger: str = "1 second", until=drain):
    """Keep the published ranking current.  Stops at the end of the topic, or keeps running with ``until=start``."""
    words_dir, marks_dir = f"{state_dir}/words", f"{state_dir}/marks"
    superseded = {path: versions.Superseded(spark) for path in (words_dir, marks_dir, snapshot_dir)}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = batch.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
        if arrived is None:
            return
        newest, shown = versions.read(session, marks_dir, _MARKS, below=batch_id).first() or (arrived, None)
        newest = max(newest, arrived)
        state = versions.read(session, words_dir, _WORDS, below=batch_id)
        messages = decode_parsed(distinct_messages(batch)).join(state.select("msg_offset").distinct(), "msg_offset", "left_anti")
        words = state.unionByName(words_of_messages(messages))
        if shown is not None:
            words = words.where(F.unix_micros("ingest_ts") >= shown - _SPAN)
        folder = versions.write(words, words_dir, batch_id)
        superseded[words_dir].add(folder)
        panes = trends.pane_counts(session.read.schema(_WORDS).parquet(folder), F.sum("count"))
        end = trends.latest_full_window(panes, upto=(newest // _STEP + 1) * _STEP)
        if end is not None:
            start = F.unix_micros("pane_start")
            counts = panes.where((start >= end - _SPAN) & (start < end)).groupBy("word").agg(F.sum("count").alias("count"))
            ranked = trends.ranks_between(counts).withColumn("window_end", F.timestamp_micros(F.lit(end)))
            superseded[snapshot_dir].add(publish_snapshot(trends.as_series(ranked), snapshot_dir))
        superseded[marks_dir].add(versions.write(session.createDataFrame([(newest, end)], _MARKS), marks_dir, batch_id))

    return until(read_topic_stream(spark, topic_path).writeStream.foreachBatch(per_batch), checkpoint_dir, trigger)


def words_of_messages(messages: DataFrame) -> DataFrame:
    """``(msg_offset, ingest_ts, word, count)`` with a row for every occurrence.

    Counts per message would need nearly as many rows and hold them all in
    memory; words are counted when panes are.
    """
    return trends.words(messages, keep=("ingest_ts",)).select("msg_offset", "ingest_ts", "word", F.lit(1).cast("long").alias("count"))


def publish_snapshot(series: DataFrame, snapshot_dir: str) -> str | None:
    """Replace the published ranking by ``series``, one row of at most forty words.

    An empty ranking changes nothing.  Returns the folder that was written.
    """
    row = series.first()
    if row is None:
        return None
    return versions.write(series.sparkSession.createDataFrame([row], _SNAPSHOT), snapshot_dir)


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The ranking published last, as one row; none if there is none yet."""
    return versions.read(spark, snapshot_dir, _SNAPSHOT)
