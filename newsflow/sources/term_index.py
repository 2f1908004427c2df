"""The stored inverted index of article bodies, which grows by segments.

Each batch of new or changed articles adds a segment, which is files of two tables:
``postings`` ``(term, article_id, msg_offset, tf)``, sorted by term so that a lookup
skips the parts of files whose term range cannot hold it, and ``articles``
``(article_id, msg_offset)``.  Segments are never changed.  A changed article is in
several of them, and only the entries of its newest message count.  A batch that is
repeated after a stop adds copies of its entries, which change no answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.operators import search
from newsflow.sources import fs

_POSTINGS = "term string, article_id string, msg_offset long, tf long"
_ARTICLES = "article_id string, msg_offset long"


def add_segment(articles: DataFrame, index_dir: str) -> None:
    """Index ``articles`` (``article_id, msg_offset, content``; one row per id)."""
    terms = search.term_index(articles).join(articles.select("article_id", "msg_offset"), "article_id")
    (terms.select("term", "article_id", "msg_offset", "tf").repartitionByRange("term").sortWithinPartitions("term", "article_id")
     .write.mode("append").parquet(f"{index_dir}/postings"))
    articles.select("article_id", "msg_offset").write.mode("append").parquet(f"{index_dir}/articles")


def find(spark: SparkSession, index_dir: str, query: str | None) -> DataFrame:
    """``(article_id, matched)``: articles whose body holds any term of ``query``,
    and how many of its terms.  No body is read."""
    terms = search.query_terms(query)
    if not terms or not fs.has_data(spark, f"{index_dir}/postings"):
        return spark.createDataFrame([], "article_id string, matched int")
    postings = spark.read.schema(_POSTINGS).parquet(f"{index_dir}/postings")
    hits = (postings.where(F.col("term").isin(terms)).groupBy("article_id", "msg_offset")
            .agg(F.count_distinct("term").cast("int").alias("matched")))
    versions = spark.read.schema(_ARTICLES).parquet(f"{index_dir}/articles")
    newest = (versions.join(hits.select("article_id"), "article_id", "left_semi")
              .groupBy("article_id").agg(F.max("msg_offset").alias("msg_offset")))
    return hits.join(newest, ["article_id", "msg_offset"]).select("article_id", "matched")
