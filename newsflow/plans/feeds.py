"""Feed ingestion jobs: unnest landed responses and publish raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.functions.timefmt import parse_published_at, utc_date
from newsflow.schemas import FEED_RESPONSE
from newsflow.session import scratch_path
from newsflow.sources import feeds, topics
from newsflow.sources.tables import read_table
from newsflow.streaming import feed_files

# The publishers the enrichment job has extraction rules for.
SUPPORTED_PUBLISHERS = ("fox-news", "techcrunch", "reuters")


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article of every ok feed response, numbered in arrival order."""
    return feeds.ingest(read_table(spark, base_dir, "feed_responses")).drop("fetched_at")


def feed_files_ingest(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every article of the response files below ``feed_dir``, published to the
    raw topic on the way.  The same ``out_dir`` again reads only new files."""
    out_dir = out_dir or scratch_path(spark, "feed-files")
    feed_files.run(spark, feed_dir, out_dir)
    articles = feed_files.read_articles(spark, out_dir)
    if articles is None:
        articles = feeds.ingest(spark.createDataFrame([], FEED_RESPONSE))
    return articles.drop("fetched_at")


def feed_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All publishers' articles as one sequence, duplicates kept."""
    return feeds.unnest(read_table(spark, base_dir, "feed_responses")).select(
        "response_id", "pos", "publisher_id", "fetched_at", "title", "url")


def feed_select(spark: SparkSession, base_dir: str, day=None,
                publishers=SUPPORTED_PUBLISHERS, language: str = "en") -> DataFrame:
    """English articles of one UTC publication day from the supported
    publishers (default day: the date of the latest fetch)."""
    responses = read_table(spark, base_dir, "feed_responses")
    if day is None:
        day = responses.agg(F.date_format(F.max("fetched_at"), "yyyy-MM-dd")).first()[0]
    rows = feeds.ingest(responses)
    published_day = utc_date(parse_published_at(F.col("publishedAt")))
    keep = ((F.col("request_language") == language)
            & F.col("source.id").isin(list(publishers))
            & (published_day == F.lit(day).cast("date")))
    return rows.where(F.coalesce(keep, F.lit(False))).select(
        "response_id", "pos", "source", "title", "url", "publishedAt")


def raw_topic_publish(spark: SparkSession, base_dir: str, topic_dir: str | None = None,
                      batch_id: str = "feed") -> DataFrame:
    """Ingested articles published to the raw topic (key ``raw``, JSON value
    with nulls kept), then read back from the topic folder."""
    rows = feeds.ingest(read_table(spark, base_dir, "feed_responses"))
    messages = topics.to_messages(rows, "raw")
    topic_dir = topic_dir or scratch_path(spark, "raw-topic")
    topics.publish(messages, topic_dir, batch_id)
    return (topics.distinct_messages(topics.read_topic(spark, topic_dir))
            .select(F.col("msg_offset").alias("seq"), F.col("msg_key").alias("key"), "value"))


# DuckDB statement of the same result, over the tables as views.
FEED_UNION_SQL = """
    SELECT response_id, CAST(pos - 1 AS INTEGER) AS pos, publisher_id, fetched_at, a.title AS title, a.url AS url
    FROM (SELECT response_id, publisher_id, fetched_at,
                 unnest(articles) AS a, generate_subscripts(articles, 1) AS pos
          FROM feed_responses WHERE status = 'ok')
"""
