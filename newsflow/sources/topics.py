"""The raw and parsed article topics.

A topic is a table of messages ``(msg_offset, msg_key, value, ingest_ts)``.
It may hold exact repeats (a replayed segment): rows equal in ``msg_offset``
are copies, so every reader keeps one row per offset first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from newsflow.functions.jsoncodec import decode_fields
from newsflow.functions.hashing import title_md5

PARAGRAPHS = T.ArrayType(T.StringType())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_offset``.  Rows that share an offset are exact
    copies, so a plain ``distinct`` keeps one: a hash aggregate keyed by the
    whole row (no sort), and copies collapse in the map-side partial
    aggregation before any shuffle."""
    return messages.distinct()


def decode_raw(messages: DataFrame) -> DataFrame:
    """Raw-topic messages with the eight article fields; ``content`` is the
    raw snippet string.  ``decoded`` tells whether the value was one
    complete JSON object."""
    return decode_fields(messages, "value", T.StringType())


def decode_parsed(messages: DataFrame) -> DataFrame:
    """Parsed-topic messages with ``content`` as a list of paragraphs (null
    when absent or not an array)."""
    return decode_fields(messages, "value", PARAGRAPHS)


def with_title_md5(df: DataFrame) -> DataFrame:
    return df.withColumn("title_md5", title_md5(F.col("title")))


def to_messages(articles: DataFrame, key: str, offset_col: str = "seq",
                ts_col: str = "fetched_at", fields=None) -> DataFrame:
    """Articles as topic messages: a constant UTF-8 key and a JSON value
    that keeps null fields."""
    from newsflow.functions.jsoncodec import encode_json
    from newsflow.schemas import ARTICLE_FIELDS
    fields = fields or ARTICLE_FIELDS
    return articles.select(
        F.col(offset_col).alias("msg_offset"), F.lit(key).alias("msg_key"),
        encode_json(F.struct(*[F.col(c) for c in fields])).alias("value"),
        F.col(ts_col).alias("ingest_ts"))


def publish(messages: DataFrame, topic_dir: str, batch_id) -> str:
    """Write one batch of messages into a topic folder.

    Each batch lands in its own ``batch=<id>`` folder and a replay of the
    same batch id overwrites it, so re-running a publish adds no copies.
    Readers take the whole folder and keep one row per offset."""
    target = f"{topic_dir.rstrip('/')}/batch={batch_id}"
    messages.write.mode("overwrite").parquet(target)
    return target


def read_topic(spark, topic_dir: str) -> DataFrame:
    """All messages of a topic folder (every published batch)."""
    from newsflow.schemas import TOPIC_MESSAGE
    return spark.read.schema(TOPIC_MESSAGE).parquet(topic_dir).select(*TOPIC_MESSAGE.fieldNames())
