"""Response files to the raw topic.  The responses are made up for these tests."""

import json
import os
import time

from newsflow.plans import feeds
from newsflow.sources import topics
from topics_made_up import forget_last_commit


def response(number, titles, **changed):
    articles = [{"source": {"id": "reuters", "name": "R"}, "title": title} for title in titles]
    return json.dumps({"response_id": number, "publisher_id": "reuters", "request_language": "en", "status": "ok",
                       "fetched_at": f"2024-05-06T00:00:{number:02d}Z", "articles": articles, **changed})


def land(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w") as file:
        file.write("\n".join(lines) + "\n")
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def titles(spark, out):
    rows = topics.decode_raw(topics.read_topic(spark, out + "/raw_topic")).orderBy("msg_offset").collect()
    return [(row.msg_offset, row.msg_key, row.title) for row in rows]


def test_new_files_are_read_once_and_broken_lines_kept(spark, work_dir):
    landed, out = work_dir + "/landed", work_dir + "/out"
    broken = [response(3, ["cut"])[:-4], response(4, ["typed"], articles="none"), "[]", "null", response(5, ["more"]) + " {}"]
    land(landed, "a.json", response(2, ["b", None]), "", response(1, ["a"]), *broken)
    land(landed, "b.json", response(6, ["failed"], status="error"), response(7, []), response(8, [], articles=None), "{}")
    first = feeds.feed_files_ingest(spark, landed, out)
    assert [(r.seq, r.response_id, r.pos, r.title) for r in first.orderBy("seq").collect()] == [(1, 1, 0, "a"), (2, 2, 0, "b"), (3, 2, 1, None)]
    unparsed = spark.read.parquet(out + "/unparsed").collect()
    assert sorted(r.text for r in unparsed) == sorted(broken) and all(r.file.endswith("/a.json") for r in unparsed)
    land(landed, "c.json", response(0, ["late"]))
    assert feeds.feed_files_ingest(spark, landed, out).count() == 4
    everything = [(1, "raw", "a"), (2, "raw", "b"), (3, "raw", None), (4, "raw", "late")]
    assert titles(spark, out) == everything
    forget_last_commit(out + "/checkpoint")
    assert feeds.feed_files_ingest(spark, landed, out).count() == 4 and titles(spark, out) == everything


def test_no_files_give_no_articles(spark, work_dir):
    os.makedirs(work_dir + "/landed")
    assert feeds.feed_files_ingest(spark, work_dir + "/landed", work_dir + "/out").count() == 0
