"""Feed responses that land as files, published to the raw topic as they arrive.

A landed file holds one response per line.  Every file is read once: the
checkpoint remembers it.  Under one output folder the job keeps

* ``raw_topic``: a message for each article, numbered on from the batch before;
* ``articles``: the same articles with the response they came in;
* ``unparsed``: lines that are not a response, with their text and file.

A batch that is repeated after a stop gets the same numbers and writes only what
it had not finished, so no article is published under two offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.sources import feeds, fs, topics, versions
from newsflow.streaming.runner import drain

_LAST = "last_seq long"


def write_once(rows: DataFrame, folder: str) -> None:
    """Write a batch's folder unless an earlier try has finished it."""
    if not fs.exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        rows.write.mode("append").parquet(folder)


def read_articles(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All published articles with their response; None if there is no batch yet.

    A write that was cut off and repeated may hold copies of rows.
    """
    folder = f"{out_dir}/articles"
    return spark.read.parquet(folder).drop("batch_id").distinct() if fs.has_data(spark, folder) else None


def run(spark: SparkSession, feed_dir: str, out_dir: str, trigger: str = "1 second", until=drain):
    """Publish the responses below ``feed_dir``.

    Stops when all files are read; with ``until=start`` (:func:`newsflow.streaming.runner.start`)
    it goes on waiting for new ones, and the running query is returned.
    """
    last_dir = f"{out_dir}/last_seq"
    superseded = versions.Superseded(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        responses, unparsed = feeds.parse_responses(batch)
        write_once(unparsed, f"{out_dir}/unparsed/batch_id={batch_id}")
        before = versions.read(session, last_dir, _LAST, below=batch_id).first()
        last = before["last_seq"] if before else 0
        articles = feeds.ingest(responses).withColumn("seq", F.col("seq") + last)
        folder = f"{out_dir}/articles/batch_id={batch_id}"
        write_once(articles, folder)
        written = session.read.schema(articles.schema).parquet(folder).distinct()
        write_once(topics.to_messages(written, "raw"), f"{out_dir}/raw_topic/batch={batch_id}")
        superseded.add(versions.write(session.createDataFrame([(last + written.count(),)], _LAST), last_dir, batch_id))

    lines = (spark.readStream.option("recursiveFileLookup", "true").text(feed_dir)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")))
    return until(lines.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint", trigger)
