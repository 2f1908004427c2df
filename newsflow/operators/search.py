"""Full-text search over stored article bodies.

Search terms are the maximal runs of Unicode letters, digits and underscore
in lower-cased text.  Each paragraph is tokenised on its own (paragraphs are
not glued), and there is no stemming, fuzziness or prefix matching.  The
query's terms are a handful of literals, so matching is a filter on the
exploded body terms that runs before any shuffle.
"""

from __future__ import annotations

import regex
from pyspark.sql import DataFrame, functions as F

from newsflow.functions.text import SEARCH_TERM_PATTERN, search_terms

BM25_K1 = 1.2
BM25_B = 0.75


def query_terms(query: str | None) -> list[str]:
    """The distinct search terms of a query string, in order of appearance."""
    if not query:
        return []
    seen: dict[str, None] = {}
    for term in regex.findall(SEARCH_TERM_PATTERN, query.lower()):
        seen.setdefault(term, None)
    return list(seen)


def body_terms(store: DataFrame) -> DataFrame:
    """``(article_id, term)`` for every term occurrence in every paragraph."""
    paragraphs = store.select("article_id", F.explode("content").alias("paragraph"))
    return paragraphs.select("article_id", F.explode(search_terms(F.col("paragraph"))).alias("term"))


def term_index(store: DataFrame) -> DataFrame:
    """``(term, article_id, tf)``: the inverted index of article bodies."""
    return body_terms(store).groupBy("term", "article_id").agg(F.count(F.lit(1)).alias("tf"))


def match_terms(index_or_terms: DataFrame, terms: list[str]) -> DataFrame:
    """``(article_id, matched)``: articles holding any of ``terms`` and the
    number of distinct terms found."""
    if not terms:
        return index_or_terms.where(F.lit(False)).select(
            "article_id", F.lit(0).cast("int").alias("matched"))
    hits = index_or_terms.where(F.col("term").isin(terms))
    return hits.groupBy("article_id").agg(F.count_distinct("term").cast("int").alias("matched"))


def search_content(store: DataFrame, query: str | None) -> DataFrame:
    return match_terms(body_terms(store), query_terms(query))


def bm25(store: DataFrame, query: str | None, field: str = "author", top: int = 10) -> DataFrame:
    """``(rank, article_id, title, score)``: the ``top`` best documents by
    BM25 on ``field`` (k1 = 1.2, b = 0.75, exact document lengths).

    Documents are the articles whose field is not null.  Corpus size and mean
    length are one aggregate; document frequencies are computed for the
    query terms only."""
    terms = query_terms(query)
    docs = (store.where(F.col(field).isNotNull())
            .select("article_id", "title", search_terms(F.col(field)).alias("_terms")))
    stats = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("_terms")).alias("avgdl")).first()
    n, avgdl = int(stats["n"] or 0), float(stats["avgdl"] or 0.0)
    empty = store.sparkSession.createDataFrame([], "rank int, article_id string, title string, score double")
    if not terms or n == 0 or avgdl == 0:
        return empty
    tf = (docs.select("article_id", "title", F.size("_terms").alias("dl"),
                      F.explode("_terms").alias("term"))
          .where(F.col("term").isin(terms))
          .groupBy("article_id", "title", "dl", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # one row per query term: bounded by the query, safe to broadcast
    scored = tf.join(F.broadcast(df), "term")
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.lit(BM25_K1) * (1 - BM25_B + BM25_B * F.col("dl") / F.lit(avgdl))
    part = idf * F.col("tf") * (BM25_K1 + 1) / (F.col("tf") + norm)
    totals = (scored.groupBy("article_id", "title").agg(F.sum(part).alias("score"))
              .where(F.col("score") > 0))
    best = totals.orderBy(F.desc("score"), F.asc("article_id")).limit(top)
    from pyspark.sql import Window
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("score"), F.asc("article_id"))).cast("int"))
    return ranked.select("rank", "article_id", "title", "score")
