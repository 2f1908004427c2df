"""Jobs that leave tables behind: what they write, and what a second run does.

All messages are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from newsflow.plans import ingest, store as store_jobs, trends
from newsflow.schemas import STORED_ARTICLE
from topics_made_up import messages

GOOD = {"source": {"id": "reuters", "name": "R"}, "title": "Rates rise", "publishedAt": "2020-10-18T00:00:00Z"}


@pytest.fixture()
def landed(spark, work_dir):
    """A folder with a raw topic: two good messages, an untitled, a broken and one with an extra field."""
    values = [json.dumps(GOOD), json.dumps({**GOOD, "title": None}), '{"title": "Rates', json.dumps({**GOOD, "x": 1}),
              json.dumps({**GOOD, "title": "Rain"})]
    topic = messages(spark, values)
    topic.union(topic.where("msg_offset = 1")).write.parquet(f"{work_dir}/raw_news.parquet")
    return work_dir


def test_untitled_messages_are_written_as_rejects(spark, landed):
    firsts = ingest.dedup_titles(spark, landed, rejects_dir=f"{landed}/untitled")
    assert sorted((r.title, r.msg_offset) for r in firsts.collect()) == [("Rain", 4), ("Rates rise", 0)]
    rejects = spark.read.parquet(f"{landed}/untitled").collect()
    assert [(r.msg_offset, r.reason) for r in rejects] == [(1, "no_title")]


def test_validation_writes_valid_and_rejected_messages(spark, landed):
    out = ingest.schema_validate(spark, landed, work_dir=f"{landed}/checked")
    assert sorted((r.msg_offset, r.valid, r.reason) for r in out.collect()) == [
        (0, True, None), (1, True, None), (2, False, "malformed"), (3, False, "undeclared_field"), (4, True, None)]
    rejects = spark.read.parquet(f"{landed}/checked/rejects").collect()
    assert {r.msg_offset: r.value for r in rejects} == {2: '{"title": "Rates', 3: json.dumps({**GOOD, "x": 1})}
    assert spark.read.parquet(f"{landed}/checked/valid").count() == 3


def test_replay_goes_on_after_the_last_offset(spark, landed):
    first = ingest.raw_topic_replay(spark, landed, state_dir=f"{landed}/replay").collect()
    assert sorted((r.msg_offset, r.decoded) for r in first) == [(0, True), (1, True), (2, False), (3, True), (4, True)]
    assert ingest.raw_topic_replay(spark, landed, state_dir=f"{landed}/replay").count() == 0
    messages(spark, [json.dumps(GOOD)], start=5).write.mode("append").parquet(f"{landed}/raw_news.parquet")
    more = ingest.raw_topic_replay(spark, landed, state_dir=f"{landed}/replay").collect()
    assert [(r.msg_offset, r.title) for r in more] == [(5, "Rates rise")]


def test_merged_store_is_written_and_a_rerun_changes_nothing(spark, sf001, work_dir):
    once = store_jobs.store_upsert(spark, sf001, store_dir=f"{work_dir}/merged").collect()
    again = store_jobs.store_upsert(spark, sf001, store_dir=f"{work_dir}/merged").collect()
    assert len(once) == len({r.article_id for r in once})
    assert {r.article_id: r for r in once} == {r.article_id: r for r in again}


def test_an_article_with_a_new_date_is_stored_once(spark, work_dir):
    spark.createDataFrame([], STORED_ARTICLE).write.parquet(f"{work_dir}/news_store.parquet")
    for day, start in (("2020-10-18", 0), ("2020-10-20", 1)):
        value = json.dumps({**GOOD, "publishedAt": f"{day}T00:00:00Z", "content": ["text"]})
        messages(spark, [value], start=start).write.mode("append").parquet(f"{work_dir}/parsed_news.parquet")
        rows = store_jobs.store_upsert(spark, work_dir, store_dir=f"{work_dir}/merged").collect()
        assert [(r.title, str(r.published_date)) for r in rows] == [("Rates rise", day)]


def test_an_empty_ranking_keeps_the_snapshot(spark, work_dir):
    schema = "window_end timestamp, labels array<string>, count array<bigint>"
    row = spark.sql("select timestamp'2024-05-06 00:15:00' window_end, array('a') labels, array(3L) count")
    older = row.withColumn("window_end", F.expr("window_end - interval 6 seconds"))
    for offered in (older, row, spark.createDataFrame([], schema)):
        trends.publish_snapshot(offered, f"{work_dir}/snapshot")
    assert trends.read_snapshot(spark, f"{work_dir}/snapshot").collect() == row.collect()
