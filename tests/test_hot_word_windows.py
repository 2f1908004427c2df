"""Word counts of sliding windows against plain counting.  All messages are made up for the test."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest

from newsflow.operators import trends
from newsflow.streaming import hot_words_stream

START = dt.datetime(2024, 5, 6, 23, 50)
STEP, SPAN = dt.timedelta(seconds=6), dt.timedelta(seconds=900)


def ranking(messages, end):
    """Ranks 11 to 50 of the window that ends at ``end``; ``messages`` is ``{offset: (seconds, words)}``."""
    inside = [words for at, words in messages.values() if end - SPAN <= START + dt.timedelta(seconds=at) < end]
    counts = sorted(Counter(w for words in inside for w in words).items(), key=lambda item: (-item[1], item[0]))
    return counts[10:50]


def final_snapshot(messages):
    end = START + STEP * (max(at for at, _ in messages.values()) // 6 + 1)
    while not ranking(messages, end):
        end -= STEP
    return end, ranking(messages, end)


def topic(spark, messages, offsets):
    rows = [(i, "parsed", json.dumps({"title": f"t{i}", "content": [" ".join(messages[i][1])]}),
             START + dt.timedelta(seconds=messages[i][0])) for i in offsets]
    return spark.createDataFrame(rows, "msg_offset long, msg_key string, value string, ingest_ts timestamp").coalesce(1)


@pytest.fixture(scope="module")
def messages():
    """Messages around midnight, some of them late; then a quiet time with few words."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    found = {i: (rng.randrange(0, 1500), rng.choices(words, k=6)) for i in range(40)}
    return found | {40: (2200, ["quiet"]), 41: (2900, ["quiet", "night"]), 42: (2901, [])}


@pytest.mark.parametrize("batches", [[range(43)], [range(20), range(15, 21), range(21, 40), [40], [41, 42]],
                                     [[41], range(30, 41), [42, 3], range(30)]])
def test_any_batches_end_with_the_same_snapshot(spark, work_dir, messages, batches):
    run = lambda: hot_words_stream.run(spark, f"{work_dir}/topic", f"{work_dir}/state", f"{work_dir}/snapshot", f"{work_dir}/checkpoint")
    for offsets in batches:  # each run goes on from the checkpoint of the one before
        topic(spark, messages, offsets).write.mode("append").parquet(f"{work_dir}/topic")
        run()
    end, ranked = final_snapshot(messages)
    rows = hot_words_stream.read_snapshot(spark, f"{work_dir}/snapshot").collect()
    assert [(r.window_end, list(zip(r.labels, r["count"]))) for r in rows] == [(end, ranked)]


def test_batches_a_second_apart_revise_the_window_and_drop_old_words(spark, work_dir):
    # a thousand seconds of messages, then three batches within one slide of the window
    messages = {i: (i * 50, [f"w{i}", f"w{i + 1}"]) for i in range(20)} | {20 + i: (1000 + i, ["late", f"x{i}"]) for i in range(3)}
    run = lambda: hot_words_stream.run(spark, f"{work_dir}/topic", f"{work_dir}/state", f"{work_dir}/snapshot", f"{work_dir}/checkpoint")
    for offsets in (range(20), [20], [21], [22]):
        topic(spark, messages, offsets).write.mode("append").parquet(f"{work_dir}/topic")
        run()
    end, ranked = final_snapshot(messages)
    row = hot_words_stream.read_snapshot(spark, f"{work_dir}/snapshot").first()
    assert (row.window_end, list(zip(row.labels, row["count"]))) == (end, ranked)
    newest = max(os.listdir(f"{work_dir}/state/words"))
    oldest = spark.read.parquet(f"{work_dir}/state/words/{newest}").agg({"ingest_ts": "min"}).first()[0]
    assert oldest >= end - SPAN - STEP


def test_sliding_counts_over_midnight(spark, messages):
    rows = [(START + dt.timedelta(seconds=at), w) for at, words in messages.values() for w in words]
    panes = trends.pane_counts(spark.createDataFrame(rows, "ingest_ts timestamp, word string"))
    expected = Counter()
    for at, word in rows:
        first = START + STEP * ((at - START) // STEP + 1)
        expected.update((first + STEP * k, word) for k in range(150))
    found = trends.sliding_counts(panes).collect()
    assert {(r.window_end, r.word): r["count"] for r in found} == expected and len(found) == len(expected)
    assert all(r.window_end - r.window_start == SPAN for r in found)


def test_ranks_of_every_window_over_midnight(spark, messages):
    rows = [(START + dt.timedelta(seconds=at), w) for at, words in messages.values() for w in words]
    panes = trends.pane_counts(spark.createDataFrame(rows, "ingest_ts timestamp, word string"))
    expected = {}
    for k in range(1, 3900 // 6):
        ranked = ranking(messages, START + STEP * k)
        expected |= {(START + STEP * k, rank): item for rank, item in enumerate(ranked, 11)}
    found = trends.ranks_of_windows(panes).collect()
    assert {(r.window_end, r.rank): (r.word, r["count"]) for r in found} == expected and len(found) == len(expected)


def test_ranking_every_window_hands_a_pane_over_twice_at_most(spark):
    # a window's words are not copied for each of the 150 windows that hold them
    rows = [(START + STEP * k, f"w{k % 7}") for k in range(600)]
    panes = trends.pane_counts(spark.createDataFrame(rows, "ingest_ts timestamp, word string"))
    assert trends.panes_by_hour(panes).groupBy("pane", "word").count().agg({"count": "max"}).first()[0] == 2


def test_word_spans_shuffle_the_panes_once(spark):
    panes = spark.createDataFrame([(START, "word", 1)], "pane_start timestamp, word string, count long")
    plan = trends.word_spans(panes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_words_are_kept_without_gathering_those_of_a_message(spark):
    messages = spark.createDataFrame([(1, START, ["storm hits storm", " the coast"]), (2, START, None)],
                                     "msg_offset long, ingest_ts timestamp, content array<string>")
    words = hot_words_stream.words_of_messages(messages)
    assert sorted((r.msg_offset, r.word, r["count"]) for r in words.collect()) == [
        (1, "coast", 1), (1, "hits", 1), (1, "storm", 1), (1, "storm", 1)]
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
