"""Passage removal against a brute-force search of all windows."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.llm import repeats
from newsflow.llm.passages import covered, without_repeated_bytes, without_repeated_words
from newsflow.llm.words import window_hashes


def brute_force(texts, items_of, length):
    """Per id its items and which of them lie in a window that a smaller id has too."""
    first, result = {}, {}
    for doc_id in sorted(texts):
        items = items_of(texts[doc_id])
        gone = [False] * len(items)
        windows = [tuple(items[i:i + length]) for i in range(len(items) - length + 1)]
        for i, window in enumerate(windows):
            if first.setdefault(window, doc_id) < doc_id:
                gone[i:i + length] = [True] * length
        result[doc_id] = items, gone
    return result


@pytest.fixture(params=[8 << 20, 20_000], ids=["one chunk", "many chunks"])
def chunks(request, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", request.param)


@pytest.mark.parametrize("length", [50, 7])
def test_words(documents, texts, chunks, length):
    found = {r.doc_id: r for r in without_repeated_words(documents, length).collect()}
    expected = brute_force(texts, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or ""), length)
    assert found.keys() == expected.keys()
    assert any(sum(gone) for _, gone in expected.values())
    for doc_id, (words, gone) in expected.items():
        row = found[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert row.clean_text.encode().split() == [w.encode() for w, g in zip(words, gone) if not g]
        if not any(gone):
            assert row.clean_text == (texts[doc_id] or "")


def test_bytes(documents, texts, chunks):
    found = {r.doc_id: r for r in without_repeated_bytes(documents).collect()}
    expected = brute_force(texts, lambda t: (t or "").encode(), 50)
    assert found.keys() == expected.keys()
    for doc_id, (data, gone) in expected.items():
        row = found[doc_id]
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans)
        assert sha256(row.clean_bytes).digest() == sha256(kept).digest()


def test_no_rows_and_repeated_rows(documents, nothing):
    assert without_repeated_words(nothing).count() == 0
    twice = documents.union(documents)  # equal ids are one document, which doesn't repeat itself
    a, b = (without_repeated_bytes(d).agg(F.count("*"), F.sum("n_removed")).first() for d in (documents, twice))
    assert (2 * a[0], 2 * a[1]) == tuple(b)


def test_equal_windows_choose_equal_grams():
    """Each window's lowest gram is chosen, so a window is no candidate only if that gram is marked single."""
    items = np.random.default_rng(3).integers(0, 4, 3000).astype(np.uint64)
    grams = repeats.half_grams(items, 20)
    at = repeats.chosen(grams, 20)
    lowest = [start + int(grams[start:start + 11].argmin()) for start in range(len(items) - 19)]
    assert set(lowest) <= set(at.tolist()) and len(at) < len(grams) / 3
    assert not repeats.candidates_among(grams, 20, at).any()
    assert repeats.candidates_among(grams, 20, at[:0]).all()


def test_window_hashes_tell_windows_apart():
    items = np.random.default_rng(1).integers(0, 3, 400).astype(np.uint64)
    for length in (1, 2, 3, 7, 50):
        hashes = window_hashes(items, length)
        windows = [items[i:i + length].tobytes() for i in range(len(items) - length + 1)]
        assert len(hashes) == len(windows) and len(set(zip(hashes.tolist(), windows))) == len(set(windows)) == len(set(hashes.tolist()))
    assert covered(np.array([1, 2]), 3, 6).tolist() == [False, True, True, True, True, False]
