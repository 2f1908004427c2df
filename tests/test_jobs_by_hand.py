"""Ready-made jobs over a small folder of tables, with results written by hand.  All content is made up."""

import datetime as dt
import json
from hashlib import md5

import pytest

from newsflow.plans import feeds, ingest, model, recommend, store, trends
from newsflow.schemas import FEED_RESPONSE, STORED_ARTICLE
from topics_made_up import messages

DAY = dt.datetime(2024, 5, 6)
RAW = [("Rates rise", "u1", "reuters"), ("Rates rise", "u2", "fox-news"), ("Rain", "u1", None), (None, "u3", "reuters")]
TEXTS = {"markets": "shares bank profit bonds", "weather": "rain storm wind snow"}


def at(day, hour=0):
    return DAY + dt.timedelta(days=day, hours=hour)


def stored(i, day, content, publisher="reuters", author=None, label=None):
    published = None if day is None else at(day, i)
    return (f"a{i}", (publisher, publisher.title()), author, f"Title {i}", None, f"u{i}", None, published, content, label,
            published and published.date())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    save = lambda rows, name: rows.write.parquet(f"{base}/{name}.parquet")
    item = lambda title, when, source="reuters": ((source, source), None, title, None, "u1", None, when, "snippet [+9 chars]")
    save(spark.createDataFrame([
        (2, "fox-news", "en", at(1), "ok", 2, [item("B", "2024-05-07T01:00:00+0200"), item("C", "2024-05-07T01:00:00Z", "bbc")]),
        (1, "reuters", "en", at(0), "ok", 1, [item("A", "2024-05-07T23:59:59Z")]), (3, "reuters", "en", at(1), "error", None, None),
        (4, "reuters", "de", at(1), "ok", 1, [item("D", "2024-05-07T05:00:00Z")])], FEED_RESPONSE), "feed_responses")
    values = [json.dumps({"source": s and {"id": s, "name": s}, "title": t, "url": u, "publishedAt": "2024-05-06T10:00:00+02:00"}) for t, u, s in RAW]
    save(messages(spark, [*values, '{"title": '], start=1), "raw_news")
    parsed = [{"title": "One", "content": ["Storm the  coast", "Rain"]}, {"title": "Two", "content": ["bank Bank bank"]}, {"title": "None", "content": None}]
    save(messages(spark, [json.dumps(p) for p in parsed], ts="2024-05-06 00:00:01.5"), "parsed_news")
    pages = [(1, "u1", at(0), 200, "<p>old</p>"), (2, "u1", at(1), 200, "<p>new</p>"), (3, "u1", at(2), 404, "gone"), (4, "u2", at(0), 200, None)]
    save(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, http_status int, html string"), "web_pages")
    save(spark.createDataFrame([
        stored(1, 0, ["solar wind", "strong wind"], author="Ann Lee"), stored(2, 9, ["Solar power; cheap power"], "fox-news", "Bo Li, Ann Lee"),
        stored(3, 10, ["solar power"], label="weather"), stored(4, 10, ["cheap oil"]), stored(5, None, ["wind"]), stored(6, 8, None)], STORED_ARTICLE), "news_store")
    save(spark.sql("select md5('Title 1') title_md5, now() first_seen union all select 'other', now()"), "title_seen")
    rows = [(i, f"{TEXTS[name]} {TEXTS[name]}", label) for i, (name, label) in enumerate([("markets", 1), ("weather", 2)] * 15)]
    save(spark.createDataFrame([*rows, (90, None, 1), (91, 'say "yes", or\nno', 7), (92, "x", None)], "row_id long, text string, label int"), "training_rows")
    save(spark.createDataFrame([(1, "markets"), (2, "weather")], "label_id int, label string"), "topics")
    return base


@pytest.fixture()
def rows(spark, folder):
    return lambda job, *columns, **options: sorted(
        (tuple(r[c] for c in columns) for r in job(spark, folder, **options).collect()), key=repr)


def test_feeds(rows):
    assert rows(feeds.feed_union, "response_id", "pos", "title") == [(1, 0, "A"), (2, 0, "B"), (2, 1, "C"), (4, 0, "D")]
    # B was published on the 6th in UTC, C by an unsupported publisher, D in German
    assert rows(feeds.feed_select, "response_id", "title") == [(1, "A")]


def test_raw_topic(rows):
    found = rows(ingest.title_fingerprint, "msg_offset", "title", "title_md5")
    assert [r[:2] for r in found] == [(1, "Rates rise"), (2, "Rates rise"), (3, "Rain"), (4, None), (5, None)]
    assert [r[2] for r in found] == [t and md5(t.encode()).hexdigest() for _, t, _ in found]
    assert rows(ingest.attach_pages, "msg_offset", "page_id", "html") == [(1, 2, "<p>new</p>"), (2, None, None), (3, 2, "<p>new</p>"), (4, None, None)]
    assert rows(ingest.parse_published_at, "msg_offset", "published_at") == [(i, at(0, 8)) for i in range(1, 5)]
    assert rows(ingest.distinct_titles_estimate, "estimate") == [(2,)]


def test_words_of_the_parsed_topic(rows):
    assert rows(trends.word_counts, "word", "count") == [("", 1), ("Bank", 1), ("Storm", 1), ("bank", 2), ("coastRain", 1)]
    assert sorted(rows(trends.words_by_count, "rank", "word")) == [(1, "bank"), (2, ""), (3, "Bank"), (4, "Storm"), (5, "coastRain")]
    assert rows(trends.batch_text_concat, "batch_start", "text") == [(DAY + dt.timedelta(seconds=1), "Storm the  coastRainbank Bank bank")]
    assert rows(trends.trailing_hot_words, "word") == []
    assert rows(trends.approx_hot_words, "word", "est_count") == rows(trends.word_counts, "word", "count")


def test_store_views(rows):
    assert rows(store.article_project, "article_id", "source_name")[:2] == [("a1", "Reuters"), ("a2", "Fox-News")]
    assert [i for i, in rows(store.recent_articles, "article_id", as_of="2024-05-16")] == ["a2", "a3", "a4", "a6"]
    assert rows(store.article_by_id, "article_id", "url", ids=["a4", "a1", "zz"]) == [("a1", "u1"), ("a4", "u4")]
    assert sorted(rows(store.news_page, "position", "article_id")) == [(1, "a4"), (2, "a3"), (3, "a2"), (4, "a6"), (5, "a1"), (6, "a5")]
    assert [i for i, in rows(store.news_listing, "article_id")] == ["a2", "a3", "a4", "a6"]
    assert rows(store.store_scan, "article_id", publisher="reuters", date_from="2024-05-06", date_to="2024-05-14") == [("a1",), ("a6",)]
    cutoffs = {(str(day), hours): text for day, hours, text in rows(store.date_cutoff, "as_of", "hours", "cutoff_text")}
    assert [cutoffs["2024-05-16", h] for h in (0, 23, 24, 54, 200)] == ["2024-05-16", "2024-05-16", "2024-05-15", "2024-05-14", "2024-05-08"]


def test_search(rows):
    assert rows(store.search_content, "article_id", "matched", query="SOLAR wind") == [("a1", 2), ("a2", 1), ("a3", 1), ("a5", 1)]
    assert [i for i, in rows(store.news_search, "article_id", query="power")] == ["a2", "a3"]
    assert sorted(rows(store.search_field_ranked, "rank", "article_id", query="lee")) == [(1, "a1"), (2, "a2")]
    assert ("power", "a2", 2) in rows(store.term_index_build, "term", "article_id", "tf")
    assert len(rows(store.seen_set_rebuild, "title_md5")) == 7


def test_recommendations(rows):
    near = lambda **options: rows(recommend.recommend_top5, "seed_id", "rank", "article_id", **options)
    assert rows(recommend.recommend_candidates, "seed_id", "article_id", seeds=["a1"]) == [("a1", "a2"), ("a1", "a3"), ("a1", "a4")]
    # a3 shares one of two terms with a1, a2 one of three, a4 none
    assert near(seeds=["a1"]) == [("a1", 1, "a3"), ("a1", 2, "a2"), ("a1", 3, "a4")]
    page, = rows(recommend.article_detail_page, "article_id", "extra", article_id="a1")
    assert page[0] == "a1" and [(e.rank, e.article_id, e.title) for e in page[1]] == [(1, "a3", "Title 3"), (2, "a2", "Title 2"), (3, "a4", "Title 4")]
    assert rows(recommend.article_with_recommendations, "article_id", "title", seeds=["a1", "a4"]) == [("a1", "Title 1"), ("a4", "Title 4")]
    batch = rows(recommend.recommend_batch, "seed_id", "rank", "article_id")
    assert [r for r in batch if r[1] == 1] == [("a2", 1, "a2"), ("a3", 1, "a3"), ("a4", 1, "a4")] and len(batch) == 9


def test_training_rows(rows):
    assert rows(model.label_names, "row_id", "label")[-4:] == [(9, "weather"), (90, "markets"), (91, None), (92, None)]
    assert ("say \"yes\", or\nno", 7) in rows(model.training_csv_scan, "text", "label")
