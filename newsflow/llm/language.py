"""Predicting the language of a text from the words that labelled texts use.

For every word of the labelled texts the model knows how frequent it is in each
language.  A word that it has never seen is judged by its longest character
n-grams that it knows, then by shorter ones.  A text's language is the one that
makes its words most likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.staging import prepare_workers
from newsflow.llm.words import MIX, scrambled, window_hashes

UNDETERMINED = "und"
#: Character n-grams of an unseen word, longest first.  A word's ends count as characters.
_GRAMS = (5, 4, 3, 2, 1)
#: Marks an entry of the model that is a word, where others have the length of their n-gram.
_WORD = 0
#: Added to every count, so that no word rules a language out.
_SMOOTHING = 0.5
#: Tokens that a worker remembers from one batch to the next.
_REMEMBERED = 300_000
#: Tokens that are judged at once.
_AT_ONCE = 50_000


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    text = text.lower()
    return [text] if text.isalpha() else "".join([c if c.isalpha() else " " for c in text]).split()


def hashes_of(words: list[str]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return hash_array(np.array(words, object), categorize=False)


def grams_of(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of some words, and the number of the word that each comes from."""
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    count = max(len(points) - n + 1, 0)
    ends = np.cumsum(points == ord(" "))
    # a gram lies in one word if no end is inside; a single character is none itself
    whole = ends[:count] == ends[n - 2:n - 2 + count] if n > 1 else points != ord(" ")
    return window_hashes(scrambled(points * MIX), n)[whole], ends[:count][whole] - 1


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams; rows follow their sorted hashes ``entries``, columns ``languages``."""

    languages: list[str]
    prior: np.ndarray
    entries: np.ndarray
    scores: np.ndarray

    def _rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the rows of those."""
        if not len(self.entries):
            return np.zeros(len(hashes), bool), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.entries, hashes), len(self.entries) - 1)
        known = self.entries[at] == hashes
        return known, at[known]

    def judge(self, words: list[str]) -> np.ndarray:
        """Log frequencies of words; of an unseen word the mean over its longest n-grams that are known."""
        judged = np.zeros((len(words), len(self.languages)))
        if not words:
            return judged
        known, rows = self._rows(hashes_of(words))
        judged[known] = self.scores[rows]
        unseen = np.flatnonzero(~known)
        for n in _GRAMS:
            if not len(unseen):
                break
            grams, word = grams_of([words[i] for i in unseen.tolist()], n)
            known, rows = self._rows(grams)
            word = word[known]
            found = np.bincount(word, minlength=len(unseen))
            for column, scores in zip(judged.T, self.scores.T):
                column[unseen] = np.bincount(word, scores[rows], len(unseen)) / np.maximum(found, 1)
            unseen = unseen[found == 0]
        return judged


class _Scorer:
    """Judges texts by their tokens, which are what white space separates.

    Running text repeats its tokens, so words are only looked for in tokens not
    yet known.  ``rows`` has each token's log frequencies and number of words.
    """

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.rows = np.empty((0, len(self.model.languages) + 1))

    def learn(self, tokens: list[str]) -> None:
        for start in range(0, len(tokens), _AT_ONCE):
            part = tokens[start:start + _AT_ONCE]
            words = [words_of(token) for token in part]
            token = np.repeat(np.arange(len(part)), [len(w) for w in words])
            judged = self.model.judge(list(chain.from_iterable(words)))
            columns = [*(np.bincount(token, scores, len(part)) for scores in judged.T), np.bincount(token, minlength=len(part))]
            self.known.update(zip(part, range(len(self.rows), len(self.rows) + len(part))))
            self.rows = np.concatenate([self.rows, np.stack(columns, 1)])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of its language, or -1, and the certainty."""
        if len(self.known) > _REMEMBERED:
            self.forget()
        lists = pc.ascii_split_whitespace(texts)
        tokens = lists.flatten().dictionary_encode()
        distinct = tokens.dictionary.to_pylist()
        self.learn([token for token in distinct if token not in self.known])
        rows = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[tokens.indices.to_numpy()]
        text = pc.list_parent_indices(lists).to_numpy()
        *totals, words = (np.bincount(text, column[rows], len(texts)) for column in self.rows.T)
        if not totals:
            return np.full(len(texts), -1), np.zeros(len(texts))
        total = np.stack(totals, 1) + self.model.prior
        certainty = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return np.where(words > 0, total.argmax(1), -1), np.where(words > 0, certainty, 0.0)


def fit_languages(labelled: DataFrame, per_language: int = 5_000) -> LanguageModel:
    """Count the words and n-grams of labelled texts.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are left
    out.  About ``per_language`` texts of each language are read, chosen by a
    hash of the text, and all their words and n-grams are kept.  So the model's
    size depends on this number and on that of the languages, not on the corpus.
    """
    prepare_workers(labelled.sparkSession)
    usable = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").count()
    hashed = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    # one row for each language, as many as the model has columns
    chosen = usable.join(F.broadcast(sizes), "lang").where(hashed < F.lit(float(per_language)) / F.col("count"))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens: dict[str, Counter[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens.setdefault(lang, Counter()).update(text.as_py().split())
            for lang, found in tokens.items():
                counted: Counter[str] = Counter()
                for token, times in found.items():
                    for word in words_of(token):
                        counted[word] += times
                if not counted:
                    continue
                words, times = list(counted), np.fromiter(counted.values(), np.int64)
                for n in (_WORD, *_GRAMS):
                    hashes, word = (hashes_of(words), np.arange(len(words))) if n == _WORD else grams_of(words, n)
                    distinct, which = np.unique(hashes, return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(distinct), pa.string()), pa.array(np.full(len(distinct), n, np.int32)),
                         pa.array(distinct.view(np.int64)),
                         pa.array(np.bincount(which, times[word], len(distinct)).astype(np.int64))],
                        names=["lang", "kind", "entry", "times"])

    share = {row["lang"]: min(row["count"], per_language) for row in sizes.collect()}
    languages = sorted(share)
    times = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("times"))), F.lit(0)).alias(f"times_{i}")
             for i, lang in enumerate(languages)]
    counts = (chosen.select("lang", "text").mapInArrow(entries, "lang string, kind int, entry long, times long")
              .groupBy("kind", "entry").agg(F.count(F.lit(1)).alias("parts"), *times).drop("parts").toArrow())
    table = np.empty((len(counts), len(languages)), np.float32)
    for i, column in enumerate(table.T):
        column[:] = counts[f"times_{i}"].to_numpy()
    # Words and each length of n-gram are distributions of their own.
    kind, hashes = counts["kind"].to_numpy(), counts["entry"].to_numpy().view(np.uint64)
    table += _SMOOTHING
    for k in np.unique(kind):
        table[kind == k] /= table[kind == k].sum(0, dtype=np.float64)
    prior = np.array([share[lang] for lang in languages], float)
    order = np.argsort(hashes)
    return LanguageModel(languages, np.log(prior / max(prior.sum(), 1)), hashes[order], np.log(table[order]))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the model's certainty (0 to 1), judged on the whole text.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text if the model saw no labels.  Other columns stay.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(shared.value)
        names = pa.array([*shared.value.languages, UNDETERMINED], pa.string())
        for texts in batches:
            languages, certainty = scorer.predict(texts)
            yield pa.StructArray.from_arrays([names.take(pa.array(languages % len(names))), pa.array(certainty)],
                                             names=["lang_pred", "score"])

    # A filter on the result would be moved before it and have every text judged twice, but for this mark.
    predicted = predicted.asNondeterministic()
    return (docs.drop("lang_pred", "score").withColumn("_language", predicted(F.coalesce("text", F.lit(""))))
            .select("*", "_language.*").drop("_language"))


def with_letters(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter, in whatever language."""
    prepare_workers(docs.sparkSession)

    @arrow_udf("boolean")
    def lettered(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], pa.bool_())

    return docs.where(lettered("text"))
