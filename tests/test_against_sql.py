"""Spark results against DuckDB restatements of the same results, on the
sf0.01 tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from newsflow.plans import feeds, ingest, model, store, trends

TABLES = ("raw_news", "parsed_news", "news_store", "title_seen", "training_rows", "topics", "feed_responses")

CASES = [
    ("word_counts", trends.word_counts, trends.WORD_COUNTS_SQL),
    ("hot_words", trends.hot_words, trends.HOT_WORDS_SQL),
    ("trailing_hot_words", trends.trailing_hot_words, trends.TRAILING_HOT_WORDS_SQL),
    ("dedup_titles", ingest.dedup_titles, ingest.DEDUP_TITLES_SQL),
    ("title_fingerprint", ingest.title_fingerprint, ingest.TITLE_FINGERPRINT_SQL),
    ("feed_union", feeds.feed_union, feeds.FEED_UNION_SQL),
    ("article_project", store.article_project, store.ARTICLE_PROJECT_SQL),
    ("news_listing", store.news_listing, store.NEWS_LISTING_SQL),
    ("recent_articles", store.recent_articles, store.RECENT_ARTICLES_SQL),
    ("news_page", store.news_page, store.NEWS_PAGE_SQL),
    ("article_text", store.article_text, store.ARTICLE_TEXT_SQL),
    ("term_counts", store.term_counts, store.TERM_COUNTS_SQL),
    ("date_cutoff", store.date_cutoff, store.DATE_CUTOFF_SQL),
    ("seen_set_rebuild", store.seen_set_rebuild, store.SEEN_SET_REBUILD_SQL),
    ("store_scan", store.store_scan, store.STORE_SCAN_SQL),
    ("fill_missing", model.fill_missing, model.FILL_MISSING_SQL),
    ("label_names", model.label_names, model.LABEL_NAMES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, name, job, sql):
    got = sorted((_norm(tuple(r)) for r in job(spark, sf001).collect()), key=repr)
    want = sorted((_norm(tuple(r)) for r in duck.execute(sql).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
