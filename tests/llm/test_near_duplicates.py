"""Near-duplicate groups against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from newsflow.llm import near_duplicates as nd
from newsflow.llm.components import connected_components


def brute_force(texts, width, percent):
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("width, block", [(2, 500_000), (5, 500_000), (2, 300)], ids=["pairs", "fives", "small blocks"])
def test_groups(documents, texts, monkeypatch, width, block):
    monkeypatch.setattr(nd, "_BLOCK", block)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(documents, width).collect()}
    expected = brute_force(texts, width, 80)
    assert sum(not kept for _, _, kept in expected.values()) > 20
    assert found == expected


def test_large_group_of_different_copies(spark):
    """Every text is a different edit of one base, so the links run through few of them."""
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for doc_id in range(150):
        words = base.copy()
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
        texts[doc_id] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in nd.near_duplicates(docs, 2).collect()}
    assert found == {i: group for i, (_, group, _) in brute_force(texts, 2, 80).items()}


def test_odd_rows(spark, nothing):
    assert nd.near_duplicates(nothing).count() == 0
    rows = [(None, "a b c", 1), (None, "a b c", 1), (3, "a b c", 2), (3, "a b c", 2), (2, "A b C", 5)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None, 1, None, True)] * 2 + [(3, 1, 2, False)] * 2 + [(2, 1, 2, True)], key=str)


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200), (200, 300)]
    rng.shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {300: 200}
