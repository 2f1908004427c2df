import json

from pyspark.sql import functions as F

from newsflow.functions.text import ENGLISH_STOP_WORDS
from newsflow.operators import search, trends
from newsflow.sources.topics import decode_parsed
from topics_made_up import messages


def test_stop_words_equal_spark_default_list():
    from pyspark.ml.feature import StopWordsRemover
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_hot_word_tokens_keep_case_punctuation_and_empty(spark):
    value = json.dumps({"title": "t", "content": ["The Vote  vote ends.", "Vote now"]})
    decoded = decode_parsed(messages(spark, [value]))
    words = sorted(r.word for r in trends.words(decoded).collect())
    assert words == sorted(["Vote", "", "vote", "ends.Vote"])


def test_empty_content_gives_one_empty_token_and_null_gives_none(spark):
    values = [json.dumps({"title": "a", "content": []}), json.dumps({"title": "b", "content": None}),
              json.dumps({"title": "c", "content": "not a list"}), '{"title": "d", "content": ["x"]']
    decoded = decode_parsed(messages(spark, values))
    rows = trends.words(decoded, stop_words=None).collect()
    assert [(r.msg_offset, r.word) for r in rows] == [(0, "")]


def test_ranks_eleven_to_fifty(spark):
    counts = spark.createDataFrame([(f"w{i:02d}", 61 - i) for i in range(1, 61)], "word string, count long")
    ranked = trends.ranks_between(counts).orderBy("rank").collect()
    assert [r["count"] for r in ranked] == list(range(50, 10, -1))
    assert ranked[0]["rank"] == 11 and ranked[-1]["rank"] == 50
    few = spark.createDataFrame([(f"w{i}", i) for i in range(10)], "word string, count long")
    assert trends.ranks_between(few).count() == 0


def test_sliding_windows_of_one_word(spark):
    base = 1_704_672_000  # a pane boundary
    rows = [(i, base + off) for i, off in enumerate([0, 5, 6, 900])]
    df = spark.createDataFrame(rows, "msg_offset long, t long").select(
        "msg_offset", F.timestamp_seconds("t").alias("ingest_ts"), F.lit("x").alias("word"))
    windows = trends.sliding_counts(trends.pane_counts(df)).collect()
    counts = sorted(r["count"] for r in windows)
    assert len(windows) == 300
    assert counts.count(1) == 149 and counts.count(2) == 2 and counts.count(3) == 149


def test_query_terms_split_like_the_bodies():
    assert search.query_terms("don't 3.5 POWER power") == ["don", "t", "3", "5", "power"]
    assert search.query_terms("") == [] and search.query_terms("  ,; ") == []


def test_search_cases(spark):
    store = spark.createDataFrame(
        [("1", ["Solar power"], "Ann Lee", "t1"), ("2", ["wind", "power"], "Ann Roe", "t2"),
         ("3", ["powerful"], "Bob Kim", "t3")],
        "article_id string, content array<string>, author string, title string")
    hits = lambda q: sorted(r.article_id for r in search.search_content(store, q).collect())
    assert hits("POWER") == ["1", "2"]
    assert hits("solar wind") == ["1", "2"]
    assert hits("powr") == [] and hits("windpower") == [] and hits("") == []
    ranked = search.bm25(store, "Ann Lee").collect()
    assert [r.article_id for r in ranked] == ["1", "2"]
