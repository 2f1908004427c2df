"""Turning decoded parsed-topic messages into store rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newsflow.functions.hashing import title_md5
from newsflow.functions.timefmt import parse_published_at, utc_date
from newsflow.schemas import STORE_COLUMNS

_FIELDS = ("source", "author", "title", "description", "url", "urlToImage", "publishedAt", "content")


def store_rows(decoded: DataFrame, label=None) -> DataFrame:
    """One store row per article id (the MD5 of the title): the message with
    the highest offset wins.  ``decoded`` holds decodable parsed messages
    with a title.  The winner is picked by ``max_by`` in a partial/final
    aggregate, so a title repeated across the whole topic is combined within
    each partition before it is shuffled."""
    latest = (decoded.withColumn("article_id", title_md5(F.col("title")))
              .groupBy("article_id")
              .agg(F.max_by(F.struct(*[F.col(c) for c in _FIELDS]), F.col("msg_offset")).alias("m")))
    published = parse_published_at(F.col("m.publishedAt"))
    out = latest.select(
        "article_id", *[F.col(f"m.{c}").alias(c) for c in _FIELDS if c != "publishedAt"],
        published.alias("publishedAt"),
        (F.lit(None).cast("string") if label is None else label).alias("label"),
        utc_date(published).alias("published_date"))
    return out.select(*STORE_COLUMNS)
