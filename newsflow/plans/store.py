"""Jobs over the article store: projections, recency, lookups, listings,
search, the seen set and store maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from newsflow.functions.hashing import title_md5
from newsflow.functions.jsoncodec import encode_json
from newsflow.functions.text import glue_paragraphs
from newsflow.functions.timefmt import cutoff_date
from newsflow.operators import recommend, search
from newsflow.schemas import STORE_COLUMNS, STORED_ARTICLE
from newsflow.session import scratch_path
from newsflow.sources import store as article_store, versions
from newsflow.sources.tables import read_table

PAGE_SIZE = 15
LISTING_DAYS = 3


def news_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "news_store")


def latest_date(store: DataFrame):
    """The newest publication date in the store: the default "today"."""
    return store.agg(F.date_format(F.max("published_date"), "yyyy-MM-dd")).first()[0]


def _listing_columns(df: DataFrame) -> DataFrame:
    return df.select("article_id", "title", F.col("source.name").alias("source_name"),
                     "publishedAt", "description", "url")


def _newest_first(df: DataFrame, limit: int) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("publishedAt"), F.asc("article_id")).limit(limit)


def article_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing view of every stored article."""
    return _listing_columns(news_store(spark, base_dir))


def recent_articles(spark: SparkSession, base_dir: str, as_of=None, days: int = LISTING_DAYS) -> DataFrame:
    """Articles published after the whole-day cutoff ``as_of - days``."""
    store = news_store(spark, base_dir)
    as_of = as_of or latest_date(store)
    return recommend.recent(store, as_of, days).select("article_id", "published_date", "publishedAt")


def article_by_id(spark: SparkSession, base_dir: str, ids=None) -> DataFrame:
    """Point lookup of articles by id (default: the ids on the front page)."""
    store = news_store(spark, base_dir)
    if ids is None:
        ids = [r[0] for r in news_listing(spark, base_dir).select("article_id").collect()]
    ids = sorted(set(ids))
    return store.where(F.col("article_id").isin(ids)).select(
        "article_id", "title", "publishedAt", "url", "content")


def date_cutoff(spark: SparkSession, base_dir: str, max_hours: int = 200) -> DataFrame:
    """Whole-day cutoffs for every stored publication date and look-back of
    0 to ``max_hours`` hours."""
    days = news_store(spark, base_dir).where(F.col("published_date").isNotNull()).select(
        F.col("published_date").alias("as_of")).distinct()
    hours = days.select("as_of", F.explode(F.sequence(F.lit(0), F.lit(max_hours))).alias("hours"))
    cutoff = cutoff_date(F.col("as_of"), F.col("hours"))
    return hours.select("as_of", F.col("hours").cast("int").alias("hours"), cutoff.alias("cutoff"),
                        F.date_format(cutoff, "yyyy-MM-dd").alias("cutoff_text"))


def news_listing(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The 15 newest articles published after the three-day cutoff."""
    store = news_store(spark, base_dir)
    as_of = as_of or latest_date(store)
    return _listing_columns(_newest_first(recommend.recent(store, as_of, LISTING_DAYS), PAGE_SIZE))


def news_page(spark: SparkSession, base_dir: str, page: int = 1) -> DataFrame:
    """Page ``page`` (1-based) of all articles, newest first."""
    store = news_store(spark, base_dir)
    top = _newest_first(store, PAGE_SIZE * page)
    w = Window.orderBy(F.desc_nulls_last("publishedAt"), F.asc("article_id"))
    ranked = top.withColumn("position", F.row_number().over(w).cast("long"))
    page_rows = ranked.where(F.col("position") > PAGE_SIZE * (page - 1))
    return page_rows.select("position", "article_id", "title", F.col("source.name").alias("source_name"),
                            "publishedAt", "description", "url")


def default_query(store: DataFrame) -> str:
    """The title of the newest article: "more on the latest story"."""
    row = _newest_first(store.where(F.col("title").isNotNull()), 1).select("title").first()
    return row[0] if row else ""


def search_content(spark: SparkSession, base_dir: str, query: str | None = None) -> DataFrame:
    """Every article whose body holds any query term, with the number of
    distinct terms it holds."""
    store = news_store(spark, base_dir)
    query = default_query(store) if query is None else query
    return search.search_content(store, query)


def newest_hits(store: DataFrame, hits: DataFrame) -> DataFrame:
    """The listing of the 15 newest articles among ``hits`` (``article_id``)."""
    return _listing_columns(_newest_first(store.join(hits, "article_id", "left_semi"), PAGE_SIZE))


def news_search(spark: SparkSession, base_dir: str, query: str | None = None) -> DataFrame:
    """The 15 newest articles matching the query."""
    store = news_store(spark, base_dir)
    query = default_query(store) if query is None else query
    hits = search.search_content(store, query).select("article_id")
    return newest_hits(store, hits)


def search_field_ranked(spark: SparkSession, base_dir: str, query: str | None = None) -> DataFrame:
    """The ten best articles for a query on the author field, by BM25
    (default query: the newest article's author)."""
    store = news_store(spark, base_dir)
    if query is None:
        row = _newest_first(store.where(F.col("author").isNotNull()), 1).select("author").first()
        query = row[0] if row else ""
    return search.bm25(store, query, "author", 10)


def term_index_build(spark: SparkSession, base_dir: str, index_dir: str | None = None) -> DataFrame:
    """The inverted index of article bodies, written range-partitioned and
    sorted by term so a term lookup reads only the files whose term range
    (Parquet min/max statistics) can hold it."""
    index = search.term_index(news_store(spark, base_dir))
    index_dir = index_dir or scratch_path(spark, "term-index")
    (index.repartitionByRange("term").sortWithinPartitions("term", "article_id")
     .write.parquet(index_dir))
    return spark.read.parquet(index_dir).select("term", "article_id", "tf")


def article_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each article's paragraphs glued with no separator."""
    return news_store(spark, base_dir).select("article_id", glue_paragraphs(F.col("content")).alias("text"))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring-term counts of every article."""
    return recommend.term_counts(news_store(spark, base_dir)).select("article_id", "term", "tf")


def json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored article as a JSON message value that keeps nulls."""
    store = news_store(spark, base_dir)
    value = F.to_json(F.struct(*[F.col(c) for c in STORE_COLUMNS]),
                      {"ignoreNullFields": "false",
                       "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return store.select("article_id", value.alias("value"))


def seen_set_rebuild(spark: SparkSession, base_dir: str, seen_dir: str | None = None) -> DataFrame:
    """The seen-title set rebuilt from recorded hashes and stored titles,
    written as the table the enrichment job reads."""
    recorded = read_table(spark, base_dir, "title_seen").select("title_md5")
    stored = (news_store(spark, base_dir).where(F.col("title").isNotNull())
              .select(title_md5(F.col("title")).alias("title_md5")))
    seen = recorded.unionByName(stored).distinct()
    seen_dir = seen_dir or scratch_path(spark, "seen")
    seen.write.parquet(seen_dir)
    return spark.read.parquet(seen_dir)


def store_create(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create an empty store unless there is one; return the rows it holds."""
    return article_store.create(spark, store_dir or scratch_path(spark, "store"))


def store_append(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                 batch_id: str = "0") -> DataFrame:
    """Append the landed articles as one batch, then replay the batch."""
    store_dir = store_dir or scratch_path(spark, "store")
    batch = news_store(spark, base_dir)
    article_store.append(batch, store_dir, batch_id)
    article_store.append(batch, store_dir, batch_id)
    return article_store.read(spark, store_dir)


def store_scan(spark: SparkSession, base_dir: str, publisher: str = "reuters",
               date_from=None, date_to=None) -> DataFrame:
    """One publisher's articles over an inclusive date range (default: the
    whole span of stored dates)."""
    store = news_store(spark, base_dir)
    if date_from is None or date_to is None:
        span = store.agg(F.date_format(F.min("published_date"), "yyyy-MM-dd"),
                         F.date_format(F.max("published_date"), "yyyy-MM-dd")).first()
        date_from = date_from or span[0]
        date_to = date_to or span[1]
    return article_store.scan(store, publisher, date_from, date_to)


def store_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the parsed topic (newest message per title) into the store under
    ``store_dir``, which begins as the landed store.

    Replaced ids take the batch row and new ids are added.  The merged store is a
    new version beside the old one, so readers see one or the other, and an
    article whose publication date changed is there once."""
    from newsflow.operators.articles import store_rows
    from newsflow.plans.common import parsed_messages
    msgs = parsed_messages(spark, base_dir).where(F.col("decoded") & F.col("title").isNotNull())
    store_dir = store_dir or scratch_path(spark, "store-merged")
    current = versions.read(spark, store_dir, STORED_ARTICLE) if versions.latest(spark, store_dir) else news_store(spark, base_dir)
    versions.write(article_store.merge(current, store_rows(msgs)), store_dir, partition_by=("published_date",))
    return versions.read(spark, store_dir, STORED_ARTICLE)


# DuckDB statements of the same results, over the tables as views.
ARTICLE_PROJECT_SQL = """
    SELECT article_id, title, source.name AS source_name, publishedAt, description, url FROM news_store
"""

NEWS_LISTING_SQL = """
    SELECT article_id, title, source.name AS source_name, publishedAt, description, url
    FROM news_store
    WHERE published_date > (SELECT max(published_date) FROM news_store) - INTERVAL 3 DAY
    ORDER BY publishedAt DESC, article_id LIMIT 15
"""

RECENT_ARTICLES_SQL = """
    SELECT article_id, published_date, publishedAt FROM news_store
    WHERE published_date > (SELECT max(published_date) FROM news_store) - INTERVAL 3 DAY
"""

NEWS_PAGE_SQL = """
    SELECT row_number() OVER (ORDER BY publishedAt DESC NULLS LAST, article_id) AS position,
           article_id, title, source.name AS source_name, publishedAt, description, url
    FROM news_store ORDER BY position LIMIT 15
"""

ARTICLE_TEXT_SQL = "SELECT article_id, array_to_string(content, '') AS text FROM news_store"

TERM_COUNTS_SQL = """
    SELECT article_id, t.term AS term, count(*) AS tf
    FROM news_store, unnest(regexp_extract_all(lower(array_to_string(content, '')), '[\\p{L}\\p{N}_]{2,}')) AS t(term)
    GROUP BY article_id, t.term
"""

DATE_CUTOFF_SQL = """
    SELECT as_of, CAST(h AS INTEGER) AS hours, CAST(as_of - CAST(floor(h / 24) AS INTEGER) AS DATE) AS cutoff,
           strftime(as_of - CAST(floor(h / 24) AS INTEGER), '%Y-%m-%d') AS cutoff_text
    FROM (SELECT DISTINCT published_date AS as_of FROM news_store WHERE published_date IS NOT NULL),
         range(0, 201) AS r(h)
"""

SEEN_SET_REBUILD_SQL = """
    SELECT title_md5 FROM title_seen
    UNION SELECT md5(title) FROM news_store WHERE title IS NOT NULL
"""

STORE_SCAN_SQL = """
    SELECT * FROM news_store WHERE source.id = 'reuters'
      AND published_date BETWEEN (SELECT min(published_date) FROM news_store)
                             AND (SELECT max(published_date) FROM news_store)
"""
