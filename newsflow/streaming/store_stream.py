"""Draining the parsed topic into the article store.

Each micro-batch becomes store rows keyed by the title's MD5, written as
that batch's folder under ``published_date=D/batch_id=N`` with dynamic
partition overwrite (a replay rewrites the same folders).  Alongside each
row travels the offset of its message; the store is read merge-on-read:
the row with the highest offset wins for every article id, so a later
message for the same title replaces the earlier one without rewriting old
files.

Each batch also adds a segment to the store's term index
(:mod:`newsflow.sources.term_index`), so that a search finds what has just
been stored.

``index`` applies the strict schema first and rejects failures with their
reason; ``label`` adds the topic predicted by a model loaded once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from newsflow.functions.hashing import title_md5
from newsflow.operators import validate
from newsflow.operators.articles import store_rows
from newsflow.schemas import STORE_COLUMNS, STORED_ARTICLE
from newsflow.sources import term_index
from newsflow.sources.topics import decode_parsed, distinct_messages
from newsflow.streaming.dedup_stream import write_batch
from newsflow.streaming.runner import drain, read_topic_stream

NO_ID = "no_id"


def _rows_with_offset(msgs: DataFrame, label=None) -> DataFrame:
    rows = store_rows(msgs, label)
    offsets = (msgs.withColumn("article_id", title_md5(F.col("title")))
               .groupBy("article_id").agg(F.max("msg_offset").alias("msg_offset")))
    return rows.join(offsets, "article_id")


def write_changes(rows: DataFrame, store_dir: str, batch_id: int, index_dir: str | None = None) -> None:
    if index_dir:
        # decoded once for both; a lost executor's part is decoded again
        rows = rows.persist()
        term_index.add_segment(rows, index_dir)
    (rows.withColumn("batch_id", F.lit(batch_id))
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("published_date", "batch_id").parquet(store_dir))
    if index_dir:
        rows.unpersist()


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current store: for every article id, the row of its newest
    message (a partial/final ``max_by`` aggregate)."""
    # declared, as a store without any row has no file to take it from
    schema = T.StructType([*STORED_ARTICLE.fields, T.StructField("msg_offset", T.LongType()),
                           T.StructField("batch_id", T.LongType())])
    changes = spark.read.schema(schema).option("basePath", store_dir).parquet(store_dir)
    fields = [c for c in STORE_COLUMNS if c != "article_id"]
    latest = changes.groupBy("article_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in fields]), F.col("msg_offset")).alias("r"))
    return latest.select("article_id", *[F.col(f"r.{c}").alias(c) for c in fields])


def index(spark: SparkSession, topic_path: str, store_dir: str, rejects_dir: str,
          checkpoint_dir: str, trigger: str = "1 second", until=drain, index_dir: str | None = None):
    """Strictly validated, unlabelled indexing of the parsed topic.  Stops at its
    end, or keeps running with ``until=start``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        msgs = validate.validate(distinct_messages(batch))
        msgs = decode_parsed(msgs)
        bad = msgs.where(~F.col("valid") | F.col("title").isNull()).select(
            "msg_offset", F.coalesce(F.col("reason"), F.lit(NO_ID)).alias("reason"), "value")
        good = msgs.where(F.col("valid") & F.col("title").isNotNull())
        write_batch(bad, rejects_dir, batch_id)
        write_changes(_rows_with_offset(good), store_dir, batch_id, index_dir)

    return until(read_topic_stream(spark, topic_path).dropDuplicates(["msg_offset"]).writeStream.foreachBatch(per_batch), checkpoint_dir, trigger)


def label(spark: SparkSession, topic_path: str, store_dir: str, checkpoint_dir: str, model,
          topic_names: DataFrame, trigger: str = "1 second", index_dir: str | None = None) -> None:
    """Every decodable, titled article of the parsed topic, labelled by
    ``model`` (loaded once by the caller) and stored."""
    from newsflow.operators.topic_model import label_articles

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        msgs = decode_parsed(distinct_messages(batch)).where(F.col("decoded") & F.col("title").isNotNull())
        rows = _rows_with_offset(msgs)
        labelled = label_articles(model, rows, topic_names)
        write_changes(labelled, store_dir, batch_id, index_dir)

    drain(read_topic_stream(spark, topic_path).writeStream.foreachBatch(per_batch), checkpoint_dir, trigger)

