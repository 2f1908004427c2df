"""Recommendation jobs: candidates, pair scores, top five per seed, and the
detail page that nests them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.operators import recommend
from newsflow.plans.store import latest_date, news_listing, news_store
from newsflow.session import scratch_path

RECOMMEND_DAYS = 2


def _inputs(spark, base_dir, seeds, as_of):
    store = news_store(spark, base_dir)
    as_of = as_of or latest_date(store)
    if seeds is None:
        # default seeds: the articles a reader can open from the front page
        seeds = [r[0] for r in news_listing(spark, base_dir, as_of).select("article_id").collect()]
    seed_df = spark.createDataFrame([(s,) for s in sorted(set(seeds))], "article_id string")
    seed_articles = store.join(seed_df, "article_id", "left_semi")
    return store, as_of, seed_df, seed_articles


def recommend_candidates(spark: SparkSession, base_dir: str, seeds=None, as_of=None) -> DataFrame:
    """Every (seed, recently published article) pair."""
    store, as_of, _, seed_articles = _inputs(spark, base_dir, seeds, as_of)
    candidates = recommend.recent(store, as_of, RECOMMEND_DAYS)
    return recommend.candidate_pairs(seed_articles, candidates).select("seed_id", "article_id")


def pair_cosine(spark: SparkSession, base_dir: str, seeds=None, as_of=None) -> DataFrame:
    """Pairwise TF-IDF cosine of every seed-candidate pair."""
    store, as_of, _, seed_articles = _inputs(spark, base_dir, seeds, as_of)
    candidates = recommend.recent(store, as_of, RECOMMEND_DAYS)
    return recommend.pair_scores(seed_articles, candidates)


def recommend_top5(spark: SparkSession, base_dir: str, seeds=None, as_of=None) -> DataFrame:
    """The five most similar recent articles of every seed."""
    store, as_of, seed_df, _ = _inputs(spark, base_dir, seeds, as_of)
    return recommend.recommend(store, seed_df, as_of, RECOMMEND_DAYS)


def article_with_recommendations(spark: SparkSession, base_dir: str, seeds=None, as_of=None) -> DataFrame:
    """Seed articles with their five recommendations nested as ``extra``."""
    store, as_of, seed_df, seed_articles = _inputs(spark, base_dir, seeds, as_of)
    recs = recommend.recommend(store, seed_df, as_of, RECOMMEND_DAYS)
    return recommend.nest(seed_articles, recs, store)


def article_detail_page(spark: SparkSession, base_dir: str, article_id=None, as_of=None) -> DataFrame:
    """One article opened by id, with its recommendations (default: the
    newest article on the front page)."""
    if article_id is None:
        store = news_store(spark, base_dir)
        as_of = as_of or latest_date(store)
        first = news_listing(spark, base_dir, as_of).select("article_id").first()
        seeds = [first[0]] if first else []
    else:
        seeds = [article_id]
    return article_with_recommendations(spark, base_dir, seeds, as_of)


def recommend_batch(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Recommendations of every recent article at once, written as a table
    clustered by seed id for serving."""
    store = news_store(spark, base_dir)
    as_of = as_of or latest_date(store)
    recs = recommend.recommend(store, None, as_of, RECOMMEND_DAYS)
    out_dir = out_dir or scratch_path(spark, "recommendations")
    (recs.repartitionByRange("seed_id").sortWithinPartitions("seed_id", "rank")
     .write.parquet(out_dir))
    return spark.read.parquet(out_dir).select("seed_id", "rank", "article_id", "similarity")
