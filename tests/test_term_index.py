"""Searching what a stream has stored.  The articles are made up for these tests."""

import json

from newsflow.operators import search
from newsflow.sources import term_index
from newsflow.streaming import store_stream
from topics_made_up import messages


def article(title, *paragraphs, day=6):
    return json.dumps({"source": {"id": "reuters", "name": "R"}, "title": title, "content": list(paragraphs),
                       "publishedAt": f"2024-05-{day:02d}T10:00:00Z"})


def store_new(spark, work_dir, name, values, start):
    messages(spark, values, start=start).coalesce(1).write.parquet(f"{work_dir}/topic/{name}")
    store_stream.index(spark, f"{work_dir}/topic", f"{work_dir}/store", f"{work_dir}/rejects", f"{work_dir}/checkpoint",
                       index_dir=f"{work_dir}/index")


def test_lookup_is_pushed_to_the_files(spark, work_dir, capsys):
    store_new(spark, work_dir, "a", [article("wind", "solar wind")], start=0)
    term_index.find(spark, work_dir + "/index", "solar").explain("formatted")
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,solar)" in capsys.readouterr().out


def test_no_index_yet_finds_nothing(spark, work_dir):
    assert term_index.find(spark, work_dir, "wind").count() == 0
