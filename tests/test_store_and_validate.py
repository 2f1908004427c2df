import json

from pyspark.sql import functions as F

from newsflow.operators import validate
from newsflow.plans import store as store_jobs
from newsflow.schemas import STORE_COLUMNS
from newsflow.sources import store
from topics_made_up import messages


def test_validation_reasons(spark):
    good = {"source": {"id": "reuters", "name": "R"}, "title": "t", "publishedAt": "2020-10-18T00:00:00Z"}
    values = [json.dumps(good), json.dumps({**good, "extra": 1}),
              json.dumps({**good, "source": {"id": "r", "name": "R", "x": 1}}),
              json.dumps({**good, "publishedAt": "junk"}), json.dumps(good)[:-3],
              json.dumps({"title": None, "publishedAt": None}), json.dumps({"Title": "t"})]
    out = {r.msg_offset: r.reason for r in validate.validate(messages(spark, values)).collect()}
    assert out == {0: None, 1: "undeclared_field", 2: "undeclared_field", 3: "bad_published_at",
                   4: "malformed", 5: None, 6: "undeclared_field"}


def test_append_replay_and_create_keep_rows(spark, sf001, work_dir):
    rows = store_jobs.store_append(spark, sf001, store_dir=work_dir + "/s")
    landed = spark.read.parquet(sf001 + "/news_store.parquet")
    assert rows.count() == landed.count()
    assert rows.select(*STORE_COLUMNS).exceptAll(landed.select(*STORE_COLUMNS)).count() == 0
    again = store.create(spark, work_dir + "/s")
    assert again.count() == landed.count()
    assert store.create(spark, work_dir + "/new").count() == 0


def test_upsert_replaces_and_inserts(spark, sf001):
    merged = store_jobs.store_upsert(spark, sf001)
    assert merged.count() == merged.select("article_id").distinct().count()
    again = store.merge(merged, merged)
    assert again.count() == merged.count()


def test_json_encode_round_trip(spark, sf001):
    from newsflow.schemas import STORED_ARTICLE
    encoded = store_jobs.json_encode(spark, sf001)
    decoded = encoded.select(F.from_json("value", STORED_ARTICLE).alias("a")).select("a.*")
    landed = spark.read.parquet(sf001 + "/news_store.parquet").select(*STORE_COLUMNS)
    assert decoded.exceptAll(landed).count() == 0 and landed.exceptAll(decoded).count() == 0
    assert '"label":null' in "".join(r.value for r in encoded.collect())
