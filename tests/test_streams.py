"""Streaming jobs against their batch definitions, across restarts."""

from pyspark.sql import functions as F

from newsflow.plans import ingest, trends
from newsflow.sources.tables import read_table
from newsflow.streaming import hot_words_stream, topic_stream


def _split_topic(spark, src, dest, parts=3):
    """Land a topic as several files so a stream sees several batches."""
    msgs = spark.read.parquet(src).withColumn("_p", F.col("msg_offset") % parts)
    for p in range(parts):
        msgs.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{dest}/part={p}")


def test_topic_stream_has_every_offset_once(spark, sf001, work_dir):
    _split_topic(spark, sf001 + "/parsed_news.parquet", work_dir + "/parsed")
    out = topic_stream.run(spark, work_dir + "/parsed", work_dir + "/out", work_dir + "/cp")
    n = read_table(spark, sf001, "parsed_news").select("msg_offset").distinct().count()
    assert out.count() == n and out.select("msg_offset").distinct().count() == n


def test_hot_words_stream_equals_batch_snapshot(spark, sf001, work_dir):
    _split_topic(spark, sf001 + "/parsed_news.parquet", work_dir + "/parsed")
    hot_words_stream.run(spark, work_dir + "/parsed", work_dir + "/state", work_dir + "/snap", work_dir + "/cp")
    streamed = hot_words_stream.read_snapshot(spark, work_dir + "/snap").collect()
    # the window ending at the first slide boundary after the newest message
    batch = trends.hot_words_series(spark, sf001).collect()
    assert len(batch) == 1
    assert streamed == batch
