"""Cleaning texts line by line before judging them as a whole.

Web text mixes prose with menus, buttons and notices.  Each line is judged on
its own; what fails is removed; a document that loses too much that way was not
prose to begin with and is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.staging import prepare_workers
from newsflow.llm.words import WordHashes, window_hashes

_CONTINUES = re.compile(rb"[\x80-\xBF]")
_SYMBOL = re.compile(rb"[#*$%&|<>]")
_ENDS = (b".", b"!", b"?", b":", b";", b",", b'"', b"'", b")", "…".encode(), "”".encode(), "»".encode(),
         "。".encode(), "！".encode(), "？".encode())
#: Menu and button texts, as whole lines in lower case.
NAVIGATION = frozenset((
    b"home", b"menu", b"search", b"login", b"log in", b"sign in", b"sign up", b"register", b"share", b"next",
    b"previous", b"back", b"back to top", b"read more", b"more", b"contact", b"contact us", b"about", b"about us",
    b"subscribe", b"comments", b"reply", b"print", b"close", b"skip to content"))
#: Notices that sites put under every text.
BOILERPLATE = (
    b"all rights reserved", b"cookie policy", b"privacy policy", b"terms of use", b"terms of service",
    b"this site uses cookies", b"we use cookies", b"enable javascript", b"lorem ipsum", b"powered by")


@dataclass(frozen=True)
class LineRules:
    """When a line fails, and how much of a document may."""

    #: A line without closing punctuation fails if it is shorter than this many words: a heading, a menu entry.
    fragment_words: int = 3
    #: A line fails if more than this share of its characters are ``#*$%&|<>``.
    symbol_share: float = 0.1
    #: A notice only counts in a line of at most this many words; longer lines merely mention it.
    notice_words: int = 40
    #: A document is rejected if more than this share of its words stood in failed lines.
    lost_share: float = 0.5

    def fails(self, line: bytes, n_words: int) -> bool:
        lower = line.strip().lower()
        if lower in NAVIGATION or lower.count(b"|") > 2:
            return True
        if n_words < self.fragment_words and not lower.endswith(_ENDS):
            return True
        if len(_SYMBOL.findall(line)) > self.symbol_share * len(line):
            return True
        return n_words <= self.notice_words and any(notice in lower for notice in BOILERPLATE)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(text: bytes, rules: LineRules, hashes: WordHashes, window: int = 5) -> tuple[list[int], int, list[bytes]]:
    """Counts of a text, the number of words in failed lines, and the lines that stay."""
    words = text.split()
    repeated = 0
    if len(words) > window:
        _, group, times = np.unique(window_hashes(hashes.of(words), window), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[group] > 1)
        if len(starts):
            # a window covers its words up to the start of the next repeated one
            repeated = int(np.minimum(np.diff(starts, append=starts[-1] + window), window).sum())
    seen: set[bytes] = set()
    duplicates, lost, kept = 0, 0, []
    for line in text.split(b"\n"):
        count = len(line.split())
        if count:
            if line in seen:
                duplicates += 1
            seen.add(line)
            if rules.fails(line, count):
                lost += count
                continue
        kept.append(line)
    joined = b"".join(words)
    chars = len(joined) - len(_CONTINUES.findall(joined)) if not joined.isascii() else len(joined)
    return [len(words), chars, len(_SYMBOL.findall(text)), duplicates, repeated], lost, kept


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Judge every document's lines and then the document.

    Adds the text's counts (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``), ``n_lost_words`` (in failed lines),
    ``clean_text`` (the lines that stay) and ``accepted``.  A null text has no
    words.  A document without words has lost nothing and is accepted here; a
    rule on length is the caller's.  Other columns stay.
    """
    prepare_workers(docs.sparkSession)
    fields = [*_COUNTS, "n_lost_words"]

    @arrow_udf(f"struct<{','.join(f'{name}:long' for name in fields)},clean_text:string>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            rows = [judge(text.as_py(), rules, hashes) for text in texts.cast(pa.binary())]
            numbers = np.array([[*counts, lost] for counts, lost, _ in rows], np.int64).reshape(len(rows), len(fields))
            clean = pa.array([b"\n".join(kept) for _, _, kept in rows], pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([*(pa.array(column) for column in numbers.T), clean],
                                             names=[*fields, "clean_text"])

    return (docs.drop(*fields, "clean_text", "accepted")
            .withColumn("_judged", judged(F.coalesce("text", F.lit(""))))
            .select("*", "_judged.*").drop("_judged")
            .withColumn("accepted", F.col("n_lost_words") <= F.lit(rules.lost_share) * F.col("n_words")))
