"""Fingerprints, languages and line rules.  All texts are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsflow.llm.fingerprints import likeness, triplet_counts, with_fingerprint
from newsflow.llm.language import fit_languages, with_language
from newsflow.llm.line_quality import LineRules, clean_lines, judge
from newsflow.llm.neighbours import in_ordered_blocks
from newsflow.llm.words import WordHashes


def test_triplet_counts_cover_long_texts():
    data = bytes(random.Random(1).choices(range(256), k=(1 << 20) + 5000))
    assert triplet_counts(data).sum() == len(data) - 2
    assert (triplet_counts(data[:1 << 20]) + triplet_counts(data[(1 << 20) - 2:]) == triplet_counts(data)).all()


def test_fingerprints(documents, texts, nothing):
    found = {r.doc_id: r.fingerprint for r in with_fingerprint(documents).collect()}
    for i in range(60, 75):
        assert found[i] == found[(i) % 7]
    assert found[105] == found[106] == found[117]
    assert with_fingerprint(nothing).count() == 0


def test_likeness_orders_equal_edited_and_other_texts(spark, texts):
    long = [i for i in range(60) if len(texts[i]) > 800]
    rows = [(texts[i], texts[i][:-len(texts[i]) // 5] + texts[j][:len(texts[i]) // 5], texts[j]) for i, j in zip(long, long[1:])]
    rows += [("", "", "a longer text"), (None, None, None)]
    frame = spark.createDataFrame(rows, "a string, b string, c string")
    for name in "abc":
        frame = with_fingerprint(frame, name, f"f{name}")
    found = frame.select(*(likeness(F.col("fa"), F.col(f"f{n}")).alias(n) for n in "abc")).collect()
    assert all(r.a == 1 and 0 <= r.c <= 1 for r in found)
    assert all(r.a > r.b > r.c for r in found[:-2])
    none = spark.createDataFrame([(None, "00")], "a string, b string").select(likeness(F.col("a"), F.col("b")))
    assert none.first()[0] is None


@pytest.mark.parametrize("rows_per_block", [1, 3, 1000])
def test_blocks_hold_all_neighbours(spark, rows_per_block):
    ids = [5, 9, -3, 2**60 + 1, 2**60, 7, 100]
    blocks = in_ordered_blocks(spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id", rows_per_block)
    rows = sorted((r.block, r.guest, r.doc_id) for r in blocks.collect())
    order = sorted(ids)
    assert {(a[2], b[2]) for a, b in zip(rows, rows[1:]) if a[0] == b[0]} == set(zip(order, order[1:] + order[:1]))


def test_a_rare_language_keeps_its_words(spark):
    rng = random.Random(9)
    common = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(400))
    rows = [("common", common()) for _ in range(400)] + [("rare", "klum noot vrip")]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert len(model.entries) > 150_000
    judged = model.judge(["klum", "noot", "vrip"])
    assert (judged[:, model.languages.index("rare")] > judged[:, model.languages.index("common")]).all()


def test_a_filter_on_the_language_judges_texts_once(spark, documents):
    kept = with_language(documents, fit_languages(documents)).where("score > 0").select("doc_id", "lang_pred")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_languages(spark, texts, nothing):
    words = {"aa": "bato kimi loru sane wipo".split(), "bb": "dröng skälv blüt knast främ".split()}
    rng = random.Random(3)
    text = lambda lang, n=20: " ".join(rng.choices(words[lang], k=n)).capitalize() + "."
    rows = [(lang, text(lang)) for lang in words for _ in range(30)] + [(None, "x"), ("aa", None)]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    asked = [("aa", text("aa")), ("bb", text("bb")), ("aa", "Kimibato!"), ("bb", "skälvknast"), ("bb", text("bb", 5000)),
             ("und", None), ("und", ""), ("und", "12 + 3\n")]
    found = with_language(spark.createDataFrame(asked, "lang_pred string, text string").withColumn("truth", F.col("lang_pred")),
                          model).collect()
    assert [r.lang_pred for r in found] == [r.truth for r in found]
    assert all(r.score == 0 if r.truth == "und" else 0.5 < r.score <= 1 for r in found)
    assert with_language(nothing, model).count() == 0
    untaught = with_language(spark.createDataFrame(asked, "l string, text string"), fit_languages(nothing))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_counts_against_plain_counting(documents, texts, nothing):
    found = {r.doc_id: r for r in clean_lines(documents).collect()}
    for doc_id, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines, duplicates = set(), 0
        for line in (text or "").split("\n"):
            if line.encode().split():
                duplicates += line in lines
                lines.add(line)
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), duplicates, len(repeated))
    assert clean_lines(nothing).count() == 0


@pytest.mark.parametrize("line, stays", [
    ("The council met on Monday to talk about the bridge.", True), ("A heading of five words", True),
    ("Home | News | Sport | Weather | More", False), ("Read more", False), ("Share", False), ("Yes.", True),
    ("© 2024 Example. All rights reserved.", False), ("buy$$$ now### cheap*** deals%%% here$$$", False), ("", True)])
def test_line_rules(line, stays):
    _, lost, kept = judge(line.encode(), LineRules(), WordHashes())
    assert (kept == [line.encode()]) == stays == (lost == 0)


def test_documents_that_lose_too_much_are_rejected(spark):
    good, bad = "This is a line of prose that says something.", "Home | About | Contact | Login | Search"
    rows = [(f"{good}\n{bad}\n{good}", True), (f"{bad}\n{good}\n{bad}", False), (None, True)]
    found = clean_lines(spark.createDataFrame(rows, "text string, accepted boolean").withColumn("expected", F.col("accepted")))
    assert all(r.accepted == r.expected for r in found.collect())
    assert found.first().clean_text == f"{good}\n{good}"
