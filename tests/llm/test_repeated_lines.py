"""Dropping repeated lines, against a plain version.  All texts are made up."""

from collections import defaultdict

import pytest

from newsflow.llm.repeated_lines import without_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars=10, min_documents=2):
    """``rows`` of (id, text); the result has the same order."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(order(doc_id))
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents
                or min(holders[key(line)]) == order(doc_id)]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


ODD = [
    (1, "All rights reserved\nfirst story\n\n  ALL RIGHTS RESERVED\t\nshort"),
    (2, "all rights reserved\r\nshort\nsecond story here"),
    (3, "\n\nSecond story here \n"), (4, None), (5, ""), (6, "\n"), (7, "Émile Zola écrit\n" * 3), (8, "émile zola écrit"),
    (9, "ÉMILE ZOLA ÉCRIT\nÉmile Zola écrit"), (10, "exactly 10\nonly nine"), (11, "exactly 10\nonly nine"),
    (12, "same id, same text\nown line of twelve"), (12, "same id, same text\nown line of twelve"), (12, "another text\nsame id, same text"),
    (None, "without an id at all\nall rights reserved"), (None, "without an id at all"), (13, "a line ending in a wide blank "),
    (14, "a line ending in a wide blank"), (15, "\x1fcontrol characters stay"), (16, "control characters stay"),
    (17, "\n".join(f"line number {i} of a long text" for i in range(20_000))), (18, "line number 777 of a long text\nline number 20001 of a long text"),
]


def result(docs, **options):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.clean_text) for r in without_repeated_lines(docs, **options).collect()), key=repr)


@pytest.mark.parametrize("options", [{}, {"min_documents": 3}, {"min_chars": 1}])
def test_odd_lines_as_in_the_plain_version(spark, options):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").repartition(3)
    assert result(docs, **options) == sorted(plain(ODD, **options), key=repr)


def test_all_documents_as_in_the_plain_version(documents, texts):
    assert result(documents) == sorted(plain(list(texts.items())), key=repr)


def test_other_columns_and_empty_tables(spark, nothing):
    docs = spark.createDataFrame([(1, "one long line", "x", 5, 7, "y"), (2, "One long line", None, 6, 8, "z")],
                                 "doc_id long, text string, own string, id int, mark int, dropped string")
    rows = sorted(without_repeated_lines(docs).collect())
    assert [(r.doc_id, r.own, r.id, r.mark, r.dropped, r.n_dropped, r.clean_text) for r in rows] == [
        (1, "x", 5, 7, "y", 0, "one long line"), (2, None, 6, 8, "z", 1, "")]
    assert without_repeated_lines(nothing).count() == 0
