"""Removing passages that an earlier document already has."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, functions as F

from newsflow.llm.repeats import windows_seen_earlier
from newsflow.llm.words import WordHashes, scrambled

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` items lie in a window of ``length`` that begins at one of ``starts``."""
    edges = np.zeros(count + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeated_words(docs: DataFrame, words: int = 50) -> DataFrame:
    """Remove every word within ``words`` consecutive words that a document with a smaller id also has.

    Repeats are found by doubling: runs of half that length are compared first,
    and only what is repeated there is extended to the full length and compared
    again.  All windows are judged on the texts as they came, so the first
    document to hold a passage keeps it.  Returns ``doc_id, n_words, n_removed,
    clean_text``; words that stay keep the white space after them.  Null and
    empty texts have no words.
    """
    def finish(text: bytes, starts: np.ndarray) -> tuple[int, int, str]:
        if not len(starts):
            return len(text.split()), 0, text.decode()
        spans = [m.start() for m in _WORD.finditer(text)] + [len(text)]
        gone = covered(starts, words, len(spans) - 1)
        kept = b"".join(text[spans[i]:spans[i + 1]] for i in np.flatnonzero(~gone).tolist())
        return len(gone), int(gone.sum()), (text[:spans[0]] + kept).decode()

    def items():
        hashes = WordHashes()
        return lambda text: hashes.of(text.split())

    return windows_seen_earlier(docs, items, words, finish,
                                "n_words long, n_removed long, clean_text string")


def without_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte within a ``length``-byte string that a document with a smaller id also has.

    Positions are put in the order of the strings that begin there, so that
    equal strings are neighbours; the nearest smaller position in that order is
    the earlier match.  Strings are cut after ``length`` bytes, as longer
    matches remove nothing more.  Returns ``doc_id, n_bytes, n_removed,
    n_spans`` (separate removed runs) and ``clean_bytes``, which may begin or
    end within a character where a cut fell.  Null texts are empty.
    """
    def finish(text: bytes, starts: np.ndarray) -> tuple[int, int, int, bytes]:
        if not len(starts):
            return len(text), 0, 0, text
        gone = covered(starts, length, len(text))
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()

    def items():
        of_byte = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return lambda text: of_byte[np.frombuffer(text, np.uint8)]

    return windows_seen_earlier(docs, items, length, finish,
                                "n_bytes long, n_removed long, n_spans long, clean_bytes binary")
