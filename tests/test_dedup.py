import json

from pyspark.sql import functions as F

from newsflow.operators import dedup
from newsflow.sources.topics import decode_raw
from topics_made_up import messages


def _raw(spark):
    values = [json.dumps({"source": {"id": "reuters"}, "title": "Rates rise"}),
              json.dumps({"source": {"id": "fox-news"}, "title": "Rates rise"}),
              json.dumps({"source": {"id": "reuters"}, "title": "rates rise"}),
              json.dumps({"source": {"id": "reuters"}, "title": None}),
              '{"title": "Rates rise"',  # made-up truncated message
              json.dumps({"Title": "Other"})]
    return decode_raw(messages(spark, values, start=1))


def test_first_arrival_per_exact_title(spark):
    out = {r.title: (r.msg_offset, r.title_md5) for r in dedup.dedup_titles(_raw(spark)).collect()}
    assert out == {"Rates rise": (1, "63fa3424fcf7cca96b2638e78b88872e"),
                   "rates rise": (3, "596c1d55d5c19531f651493750f2f7b6")}


def test_null_titles_are_rejected(spark):
    rejects = dedup.null_title_rejects(_raw(spark)).collect()
    assert sorted(r.msg_offset for r in rejects) == [4, 6]
    assert {r.reason for r in rejects} == {"no_title"}


def test_dedup_is_idempotent(spark):
    once = dedup.dedup_titles(_raw(spark))
    again = dedup.first_arrivals(once.withColumn("decoded", F.lit(True)).where("decoded"))
    assert sorted(once.select("title", "msg_offset").collect()) == sorted(again.select("title", "msg_offset").collect())


def test_incremental_rerun_emits_nothing(spark, work_dir):
    firsts = dedup.dedup_titles(_raw(spark))
    seen = spark.createDataFrame([("596c1d55d5c19531f651493750f2f7b6",)], "title_md5 string")
    first = dedup.incremental_run(spark, firsts, seen, work_dir).collect()
    assert [r.title for r in first] == ["Rates rise"]
    assert dedup.incremental_run(spark, firsts, seen, work_dir).count() == 0
