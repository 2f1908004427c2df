"""Article recommendations by pairwise TF-IDF cosine.

The similarity of two articles uses a TF-IDF fitted on just those two
documents.  With N = 2, a term found in both has idf 1 and any other term
idf ``c = 1 + ln(1.5)``, so no fitting is needed:

    dot    = sum of tf_a * tf_b over shared terms
    sa, sb = sum of tf^2 over the shared terms of a, of b
    Sa, Sb = sum of tf^2 over all terms of a, of b
    cosine = dot / sqrt((sa + c^2 (Sa - sa)) * (sb + c^2 (Sb - sb)))

Terms are lower-cased runs of two or more word characters of the glued
paragraphs.  The best candidates are found block by block.  Reports that list
all pairs join the seeds' terms with the candidates' terms instead and sum per
pair; pairs that share no term score 0.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from newsflow.functions.text import glue_paragraphs, scoring_terms
from newsflow.schemas import RECOMMENDATION
from newsflow.session import ship_package

C = 1.0 + math.log(1.5)
C2 = C * C
TOP = 5
#: Articles in one block, about.
BLOCK = 4_000
#: Share of a block's candidates from which a term counts as common.
_COMMON = 0.05
_SEEDS_AT_ONCE = 128
_SCORED = "seed_id string, article_id string, similarity double"


def recent(store: DataFrame, as_of, days: int) -> DataFrame:
    """Articles published after ``as_of - days`` (that whole day excluded),
    with no upper bound.  The predicate is on the partition column, so a
    store partitioned by ``published_date`` prunes old partitions."""
    return store.where(F.col("published_date") > F.date_sub(F.lit(as_of).cast("date"), days))


def term_counts(articles: DataFrame) -> DataFrame:
    """``(article_id, term, tf)`` of every article's scoring terms."""
    terms = articles.select("article_id", F.explode(scoring_terms(glue_paragraphs(F.col("content")))).alias("term"))
    return terms.groupBy("article_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def _norms(tf: DataFrame) -> DataFrame:
    return tf.groupBy("article_id").agg(F.sum(F.col("tf") * F.col("tf")).alias("S"))


def top_k(scores: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best candidates per seed: similarity descending (compared
    at 12 decimals so float noise cannot reorder ties), then id.  The rank
    filter becomes a per-partition group limit before the shuffle."""
    w = Window.partitionBy("seed_id").orderBy(F.desc(F.round("similarity", 12)), F.asc("article_id"))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("seed_id", "rank", "article_id", "similarity"))


def positive_scores(seed_articles: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(seed_id, article_id, similarity)`` for the pairs that share at
    least one term, which are exactly the pairs with a positive score."""
    seed_tf = term_counts(seed_articles)
    cand_tf = term_counts(candidates)
    s = seed_tf.select(F.col("article_id").alias("seed_id"), "term", F.col("tf").alias("tf_s"))
    a = cand_tf.select("article_id", "term", F.col("tf").alias("tf_a"))
    sums = (a.join(s, "term")
            .groupBy("seed_id", "article_id").agg(
                F.sum(F.col("tf_s") * F.col("tf_a")).alias("dot"),
                F.sum(F.col("tf_s") * F.col("tf_s")).alias("sa"),
                F.sum(F.col("tf_a") * F.col("tf_a")).alias("sb")))
    seed_norm = _norms(seed_tf).select(F.col("article_id").alias("seed_id"), F.col("S").alias("seed_total"))
    cand_norm = _norms(cand_tf).select("article_id", F.col("S").alias("cand_total"))
    scored = sums.join(seed_norm, "seed_id").join(cand_norm, "article_id")
    denom = F.sqrt((F.col("sa") + F.lit(C2) * (F.col("seed_total") - F.col("sa")))
                   * (F.col("sb") + F.lit(C2) * (F.col("cand_total") - F.col("sb"))))
    return scored.select("seed_id", "article_id", (F.col("dot") / denom).cast("double").alias("similarity"))


def term_lists(articles: DataFrame) -> DataFrame:
    """``(article_id, terms)``: every article with its scoring terms and how often it has each; the list may be empty.

    The texts are dealt out by id, so that an article's terms are counted and listed where its text lies.
    """
    terms = articles.repartition("article_id").select("article_id", F.explode_outer(scoring_terms(glue_paragraphs(F.col("content")))).alias("term"))
    counted = terms.groupBy("article_id", "term").agg(F.count(F.lit(1)).cast("double").alias("tf"))
    entry = F.when(F.col("term").isNotNull(), F.struct("term", "tf"))
    return counted.groupBy("article_id").agg(F.collect_list(entry).alias("terms"))


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row number, term and count of every entry."""
    lists = lists.combine_chunks()
    entries = lists.flatten()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return row, entries.field("term"), entries.field("tf").to_numpy()


def best_of_block(seeds: pa.Table, candidates: pa.Table, k: int = TOP) -> pa.Table:
    """The ``k`` best of some candidates for each of some seeds, zero scores included.

    The sums over shared terms are products of matrices for the terms that many
    candidates have, and are added up entry by entry for all other terms.
    """
    if not len(seeds) or not len(candidates):
        return pa.table({"seed_id": pa.array([], pa.string()), "article_id": pa.array([], pa.string()), "similarity": pa.array([], pa.float64())})
    candidates = candidates.sort_by("article_id")
    n, k = len(candidates), min(k, len(candidates))
    row, term, tf = _flat(candidates["terms"])
    seed_row, seed_term, seed_tf = _flat(seeds["terms"])
    codes = pa.concat_arrays([term, seed_term]).dictionary_encode()
    code, seed_code = np.split(codes.indices.to_numpy(), [len(term)])
    held = np.bincount(code, minlength=len(codes.dictionary))
    common = held > n * _COMMON
    column = np.cumsum(common) - 1
    total, seed_total = np.bincount(row, tf ** 2, n), np.bincount(seed_row, seed_tf ** 2, len(seeds))
    # the sums are whole numbers below the greatest total, and single precision holds those up to 2 ** 24 exactly
    exact = np.float32 if max(total.max(), seed_total.max()) < 2 ** 24 else np.float64
    dense = np.zeros((int(common.sum()), n), exact)
    dense[column[code[common[code]]], row[common[code]]] = tf[common[code]]
    dense_held, dense_squares = (dense > 0).astype(exact), dense ** 2
    order = np.argsort(code, kind="stable")
    row, tf, first = row[order], tf[order], np.cumsum(held) - held
    found, scores = [], []
    for start in range(0, len(seeds), _SEEDS_AT_ONCE):
        size = min(_SEEDS_AT_ONCE, len(seeds) - start)
        part = slice(*np.searchsorted(seed_row, [start, start + size]))
        at, of, times = seed_row[part] - start, seed_code[part], seed_tf[part]
        wide = common[of]
        own = np.zeros((size, len(dense)), exact)
        own[at[wide], column[of[wide]]] = times[wide]
        at, of, times = at[~wide], of[~wide], times[~wide]
        sizes = held[of]
        entry = np.arange(sizes.sum()) + np.repeat(first[of] - np.cumsum(sizes) + sizes, sizes)
        pair, a, b = np.repeat(at * n, sizes) + row[entry], np.repeat(times, sizes), tf[entry]
        dot, sa, sb = (whole + np.bincount(pair, w, size * n).reshape(size, n) for whole, w in (
            (own @ dense, a * b), (own ** 2 @ dense_held, a * a), ((own > 0) @ dense_squares, b * b)))
        norm = np.sqrt((sa + C2 * (seed_total[start:start + size, None] - sa)) * (sb + C2 * (total - sb)))
        score = np.divide(dot, norm, out=np.zeros_like(dot), where=dot > 0)
        # the score at 12 decimals, then the smaller id: one number orders both
        rank = np.rint(score * 1e12).astype(np.int64) * n + np.arange(n)[::-1]
        best = np.argpartition(rank, n - k, axis=1)[:, n - k:]
        found.append(best.ravel())
        scores.append(np.take_along_axis(score, best, 1).ravel())
    return pa.table({"seed_id": seeds["article_id"].take(pa.array(np.repeat(np.arange(len(seeds)), k))),
                     "article_id": candidates["article_id"].take(pa.array(np.concatenate(found))),
                     "similarity": np.concatenate(scores)})


def _blocks(articles: DataFrame) -> int:
    return -(-articles.count() // BLOCK) or 1


def _block_of_id(blocks: int) -> Column:
    return F.pmod(F.xxhash64("article_id"), F.lit(blocks))


def _every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def recommend(store: DataFrame, seeds: DataFrame | None, as_of, days: int = 2, k: int = TOP) -> DataFrame:
    """Top-``k`` recommendations for every seed (``seeds`` has an
    ``article_id`` column) among the articles published after ``as_of -
    days``.  Without ``seeds``, each of those articles is one.

    Seeds and candidates are dealt into blocks.  Each pair of blocks is scored
    in one group, which passes on only the ``k`` best candidates of every seed,
    so no list of scored pairs is ever stored.
    """
    ship_package(store.sparkSession)
    candidates = recent(store, as_of, days).select("article_id", "content")
    blocks = _blocks(candidates)
    if seeds is None:
        return top_k(_best_of_each_other(candidates, blocks, k), k)
    seed_articles = store.join(seeds.select("article_id").distinct(), "article_id", "left_semi")
    seed_blocks = _blocks(seed_articles)

    def dealt(articles: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (term_lists(articles).select(F.col("article_id").alias("article_id"), F.col("terms").alias("terms"),
                                            _block_of_id(n_own).alias(own), _every_block(n_other).alias(other))
                .groupBy("seed_block", "block"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_of_block(left, right, k)

    scored = (dealt(seed_articles, "seed_block", seed_blocks, "block", blocks)
              .cogroup(dealt(candidates, "block", blocks, "seed_block", seed_blocks))
              .applyInArrow(best, _SCORED))
    return top_k(scored, k)


def _best_of_each_other(articles: DataFrame, blocks: int, k: int) -> DataFrame:
    """The best candidates of every article among the same articles, block by block.

    Two blocks meet in one group for both directions, so an article is sent
    once for each block, not once as a seed and again as a candidate.
    """
    def best(blocks_met: tuple, pair: pa.Table) -> pa.Table:
        if blocks_met[0] == blocks_met[1]:
            return best_of_block(pair, pair, k)
        left, right = (pair.filter(pc.equal(pair["own"], block)) for block in blocks_met)
        return pa.concat_tables([best_of_block(left, right, k), best_of_block(right, left, k)])

    dealt = term_lists(articles).select("article_id", "terms", _block_of_id(blocks).alias("own"), _every_block(blocks).alias("other"))
    scored = dealt.groupBy(F.least("own", "other"), F.greatest("own", "other")).applyInArrow(best, _SCORED)
    return scored.where("seed_id is not null")  # an article without an id is only a candidate


def candidate_pairs(seed_articles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every (seed, recent candidate) pair, for reports that list all pairs.
    The output is as large as the pair set by definition."""
    seeds = seed_articles.select(F.col("article_id").alias("seed_id"))
    return candidates.select("article_id").join(seeds, how="cross")


def pair_scores(seed_articles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Similarity of every (seed, candidate) pair, zeros included."""
    pairs = candidate_pairs(seed_articles, candidates)
    positives = positive_scores(seed_articles, candidates)
    return (pairs.join(positives, ["seed_id", "article_id"], "left")
            .select("seed_id", "article_id", F.coalesce("similarity", F.lit(0.0)).alias("similarity")))
def nest(seed_articles: DataFrame, recs: DataFrame, titles: DataFrame) -> DataFrame:
    """Seed articles with their ordered recommendations as ``extra`` (an
    empty array when there are none)."""
    entries = (recs.join(titles.select("article_id", "title"), "article_id", "left")
               .select("seed_id", F.struct(F.col("rank"), F.col("article_id"), F.col("title"),
                                           F.col("similarity")).alias("e")))
    grouped = entries.groupBy("seed_id").agg(F.sort_array(F.collect_list("e")).alias("extra"))
    empty = F.array().cast(T.ArrayType(RECOMMENDATION))
    out = seed_articles.join(grouped, seed_articles["article_id"] == grouped["seed_id"], "left")
    return out.select("article_id", "title", "publishedAt", "url", "content",
                      F.coalesce(F.col("extra"), empty).alias("extra"))
