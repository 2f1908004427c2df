from pyspark.sql import functions as F

from newsflow.plans import feeds
from newsflow.schemas import RAW_ARTICLE
from newsflow.sources import feeds as feed_source


def test_ingest_sequence_is_dense_and_ordered(spark, sf001):
    rows = feeds.feed_ingest(spark, sf001)
    seqs = sorted(r.seq for r in rows.select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))
    responses = spark.read.parquet(sf001 + "/feed_responses.parquet")
    ok = responses.where("status = 'ok'").select(F.sum(F.size("articles"))).first()[0]
    assert len(seqs) == ok
    ordered = feed_source.ingest(responses).orderBy("seq").select("fetched_at", "response_id", "pos").collect()
    assert ordered == sorted(ordered)


def test_published_values_decode_to_the_articles(spark, sf001, work_dir):
    first = feeds.raw_topic_publish(spark, sf001, topic_dir=work_dir).collect()
    # publishing the same batch again replaces it instead of adding copies
    published = feeds.raw_topic_publish(spark, sf001, topic_dir=work_dir)
    assert published.count() == len(first)
    decoded = published.select("seq", F.from_json("value", RAW_ARTICLE).alias("a")).select("seq", "a.*")
    source = feeds.feed_ingest(spark, sf001).select("seq", *RAW_ARTICLE.fieldNames())
    assert decoded.exceptAll(source).count() == 0 and source.exceptAll(decoded).count() == 0
    assert all('"author":' in r.value for r in published.collect())
