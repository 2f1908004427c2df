"""Reading the parsed topic continuously.

Each one-second micro-batch is decoded into parsed articles.  Repeated
messages (a replayed segment carries the same offsets) are dropped with
state keyed by offset, kept in the checkpoint, so a restart neither skips
nor repeats a message.  The file sink commits each batch in its log, so a
replayed batch is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.sources.topics import decode_parsed
from newsflow.streaming.runner import drain, read_topic_stream

COLUMNS = ("msg_offset", "ingest_ts", "decoded", "source", "author", "title", "description",
           "url", "urlToImage", "publishedAt", "content")


def decoded_stream(spark: SparkSession, topic_path: str) -> DataFrame:
    stream = read_topic_stream(spark, topic_path).dropDuplicates(["msg_offset"])
    return decode_parsed(stream).select(*COLUMNS)


def run(spark: SparkSession, topic_path: str, out_dir: str, checkpoint_dir: str,
        trigger: str = "1 second") -> DataFrame:
    """Decode the topic into ``out_dir`` (Parquet, exactly once) and return
    everything the sink holds."""
    writer = decoded_stream(spark, topic_path).writeStream.format("parquet").option("path", out_dir)
    drain(writer, checkpoint_dir, trigger)
    return spark.read.parquet(out_dir).select(*COLUMNS)
