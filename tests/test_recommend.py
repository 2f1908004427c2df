import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from newsflow.operators import recommend

CASES = [
    (["Apple BANANA"], 1.0),
    (["apple apple banana"], 0.948683),
    (["apple banana cherry"], 0.709297),
    (["apple cherry"], 0.336097),
    (["kiwi lime"], 0.0),
    (["apple", "banana"], 0.0),
    ([], 0.0),
]


def _store(spark, contents, date="2020-10-20"):
    rows = [(f"a{i}", c, date) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "article_id string, content array<string>, d string") \
        .selectExpr("article_id", "content", "cast(d as date) as published_date", "'t' as title")


def brute_force(a, b):
    """Cosine under a TF-IDF fitted on the two texts alone, computed directly."""
    import regex
    ta = regex.findall(r"[\p{L}\p{N}_]{2,}", "".join(a).lower())
    tb = regex.findall(r"[\p{L}\p{N}_]{2,}", "".join(b).lower())
    vocab = set(ta) | set(tb)
    if not ta or not tb:
        return 0.0
    def vec(ts):
        out = {}
        for t in vocab:
            df = (t in ta) + (t in tb)
            out[t] = ts.count(t) * (math.log(3 / (1 + df)) + 1)
        return out
    va, vb = vec(ta), vec(tb)
    na = math.sqrt(sum(x * x for x in va.values()))
    nb = math.sqrt(sum(x * x for x in vb.values()))
    return sum(va[t] * vb[t] for t in vocab) / (na * nb) if na and nb else 0.0


def test_fixture_cosines(spark):
    store = _store(spark, [["apple banana"]] + [c for c, _ in CASES])
    seeds = store.where("article_id = 'a0'").select("article_id")
    scores = {r.article_id: r.similarity for r in recommend.pair_scores(
        store.join(seeds, "article_id", "left_semi"), store).collect()}
    for i, (content, expected) in enumerate(CASES, start=1):
        assert scores[f"a{i}"] == pytest.approx(expected, abs=1e-6)
        assert scores[f"a{i}"] == pytest.approx(brute_force(["apple banana"], content), abs=1e-9)


def test_top5_fills_with_zero_scores_in_id_order(spark):
    store = _store(spark, [["apple banana"], ["apple"], ["kiwi"], ["lime"], ["plum"], ["fig"], ["pear"]])
    recs = recommend.recommend(store, store.where("article_id = 'a0'").select("article_id"), "2020-10-20")
    got = [(r["rank"], r.article_id, round(r.similarity, 6)) for r in recs.orderBy("rank").collect()]
    assert got[0] == (1, "a0", 1.0)
    assert got[1][1] == "a1" and got[1][2] > 0
    assert [g[1] for g in got[2:]] == ["a2", "a3", "a4"] and all(g[2] == 0 for g in got[2:])


words = st.lists(st.sampled_from(["ab", "cd", "ef", "gh", "x", "Ab"]), min_size=0, max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(words, min_size=2, max_size=4))
def test_cosine_matches_direct_formula_and_is_symmetric(spark, texts):
    contents = [[" ".join(t)] for t in texts]
    store = _store(spark, contents)
    scores = {(r.seed_id, r.article_id): r.similarity for r in recommend.pair_scores(store, store).collect()}
    for i, a in enumerate(contents):
        for j, b in enumerate(contents):
            s = scores[(f"a{i}", f"a{j}")]
            assert s == pytest.approx(brute_force(a, b), abs=1e-9)
            assert s == pytest.approx(scores[(f"a{j}", f"a{i}")], abs=1e-12)
            assert -1e-12 <= s <= 1 + 1e-12


def test_recency_cutoff_excludes_the_cutoff_day(spark):
    from newsflow.functions.timefmt import parse_published_at, utc_date
    from pyspark.sql import functions as F
    rows = [("2020-10-17T23:59:59Z", False, False), ("2020-10-18T00:00:00Z", True, False),
            ("2020-10-19T01:00:00+0200", True, False), ("2020-10-19T00:00:00Z", True, True),
            ("2020-10-25T00:00:00Z", True, True)]
    df = spark.createDataFrame([(f"a{i}", r[0]) for i, r in enumerate(rows)], "article_id string, p string") \
        .withColumn("published_date", utc_date(parse_published_at(F.col("p"))))
    listed = {r.article_id for r in recommend.recent(df, "2020-10-20", 3).collect()}
    cands = {r.article_id for r in recommend.recent(df, "2020-10-20", 2).collect()}
    assert listed == {f"a{i}" for i, r in enumerate(rows) if r[1]}
    assert cands == {f"a{i}" for i, r in enumerate(rows) if r[2]}


def test_blocks_give_the_best_of_all_pairs(spark, monkeypatch):
    """Common and rare terms, repeated texts and empty ones, over several blocks."""
    monkeypatch.setattr(recommend, "BLOCK", 15)
    rng = random.Random(4)
    contents = [[" ".join(rng.choices(["the", "and", *(f"w{i}" for i in range(60))], [20, 20] + [1] * 60, k=12))] for _ in range(36)]
    store = _store(spark, contents + contents[:3] + [None, []])
    expected = recommend.top_k(recommend.pair_scores(store, store)).collect()
    found = recommend.recommend(store, store, "2020-10-20").collect()
    assert len(found) == 5 * 41 and set(found) == set(expected)
    every = recommend.recommend(store, None, "2020-10-20").collect()
    assert len(every) == 5 * 41 and set(every) == set(expected)


@pytest.mark.parametrize("times", [4_000, 5_000])
def test_very_frequent_terms_keep_exact_scores(times):
    # made up: squares of the counts add up to just below and above what single precision holds exactly
    entries = [{"article_id": f"a{i}", "terms": [{"term": "same", "tf": float(times + i)}, {"term": f"t{i % 2}", "tf": 3.0}]} for i in range(6)]
    best = recommend.best_of_block(pa.Table.from_pylist(entries[:1]), pa.Table.from_pylist(entries), k=6).to_pylist()
    for r in best:
        n = times + int(r["article_id"][1:])
        shared = r["article_id"] in ("a0", "a2", "a4")
        rest = 9 if shared else recommend.C2 * 9
        expected = (times * n + 9 * shared) / math.sqrt((times ** 2 + rest) * (n ** 2 + rest))
        assert r["similarity"] == pytest.approx(expected, abs=1e-14)


def test_a_block_passes_on_only_the_best(spark):
    entries = [{"article_id": f"a{i}", "terms": [{"term": "same", "tf": 1.0}]} for i in range(50)]
    table = pa.Table.from_pylist(entries)
    best = recommend.best_of_block(table, table)
    assert len(best) == 50 * 5 and set(best["article_id"].to_pylist()) == {"a0", "a1", "a10", "a11", "a12"}


def test_terms_are_counted_where_the_text_lies(spark):
    lists = recommend.term_lists(_store(spark, [["apple banana apple"], [], None]))
    assert lists._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {r.article_id: sorted((e.term, e.tf) for e in r.terms) for r in lists.collect()}
    assert found == {"a0": [("apple", 2.0), ("banana", 1.0)], "a1": [], "a2": []}


def test_all_recent_articles_as_seeds(spark):
    """Old articles are neither seeds nor candidates; the one without an id is only a candidate.  The rows are made up."""
    recent = _store(spark, [["apple banana"], ["apple"], [None], None, ["Apple banana"]])
    odd = recent.where("article_id = 'a1'").withColumn("article_id", F.lit(None).cast("string"))
    twice = recent.where("article_id = 'a4'")
    store = recent.unionByName(odd).unionByName(twice).unionByName(_store(spark, [["apple banana"]], "2020-10-01").withColumn("article_id", F.lit("old")))
    seeds = recommend.recent(store, "2020-10-20", 2).select("article_id")
    expected = recommend.recommend(store, seeds, "2020-10-20").collect()
    found = recommend.recommend(store, None, "2020-10-20")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected)) and len(expected) == 5 * 5
    assert {r.article_id for r in expected} == {f"a{i}" for i in range(5)} | {None}


def test_all_recent_articles_as_seeds_are_not_looked_up(spark, work_dir):
    _store(spark, [["apple banana"], ["apple"]]).write.parquet(f"{work_dir}/store")
    store = spark.read.parquet(f"{work_dir}/store")
    plan = recommend.recommend(store, None, "2020-10-20")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
