"""Aligning the tokens that two tokenizers cut the same texts into.

Where tokens of both end at the same byte, the text is cut into groups: the
smallest stretches that both write in whole tokens.  Tokens that overlap within
a group are linked, and over a corpus the counts of linked ids tell which tokens
of the one vocabulary stand for which of the other.

Neither tokenizer joins a visible character to a space after it, so texts are
cut there, and each distinct chunk is tokenised and aligned only once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.staging import prepare_workers, written
from newsflow.llm.tokens import Encoder, read_tokenizer

#: Spaces where a new chunk begins.  The characters before them are visible to every Unicode version.
_CHUNK = re.compile("(?<=[!-~À-ɏ]) ")
#: A piece with a space after another character would cross chunks.
_CROSSES = re.compile("[^▁]▁")
#: Chunks that a task remembers; it begins anew when it has more.
_REMEMBERED = 400_000
#: Texts that are cut into chunks at once.
_AT_ONCE = 200
#: A link's two ids in one number.
_SHIFT = 32


def default_pieces() -> str:
    """The 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B the number of its group.

    Tokens are given by the bytes where they end; both cover the same bytes.
    Each token points to the overlapping one that reaches farthest right.  One
    of B that nothing reaches beyond ends its group and points to itself.
    Replacing every pointer by its pointer's pointer doubles its reach, until
    all tokens point to the last of their group.
    """
    count = len(ends_a)
    over_a = np.searchsorted(ends_a, ends_b)
    last = ends_a[over_a] == ends_b
    points = np.concatenate([count + np.searchsorted(ends_b, ends_a),
                             np.where(last, count + np.arange(len(ends_b)), over_a)])
    while True:
        farther = points[points]
        if (farther == points).all():
            break
        points = farther
    group = (np.cumsum(last) - 1)[points - count]
    return group[:count], group[count:]


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the A and B tokens of every overlapping pair, in order.

    Between two neighbouring ends, whichever side they are from, lies one such pair.
    """
    ends = np.union1d(ends_a, ends_b)
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


class Aligned(NamedTuple):
    """One text's tokens.  ``links`` holds the numbers of its links' id pairs, repeats included."""

    n_a: int
    n_b: int
    n_groups: int
    links: np.ndarray
    groups: str


_NOTHING = Aligned(0, 0, 0, np.empty(0, np.int64), "")


class Aligner:
    """Aligns texts chunk by chunk.

    ``pairs`` has the ids of every pair linked so far, as one number; links are places in it.
    """

    def __init__(self, tokenizer: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self._a = Encoder(tokenizer, special=False)
        self._b = SentencePieceProcessor(model_proto=pieces)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(name[3:-1], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)]
        self._size_a = np.array([len(b) for b in self._a.token_bytes()])
        self._size_b = np.array([len(b) for b in self._bytes_b])
        self._space = self._b.piece_to_id("▁")
        self._whole = any(map(_CROSSES.search, names))
        # How an id is written, by what follows it: another of its side, or the other side or group.
        self._written = np.array([f"{i}{end}" for count, last in ((len(self._size_a), "|"), (len(names), ";"))
                                  for end in (",", last) for i in range(count)], object)
        self.forget()

    def forget(self) -> None:
        self._known: dict[str, int] = {}
        self._numbers: dict[int, int] = {}
        self._groups: list[str] = []
        self._counts = np.empty((0, 3), np.int64)  # tokens of A, of B, and groups; -1 where bytes differ
        self._links, self._starts = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.pairs = np.empty(0, np.int64)

    @property
    def full(self) -> bool:
        return len(self._known) > _REMEMBERED

    def _learn(self, chunks: list[str]) -> None:
        ids_b = [ids or [self._space] for ids in self._b.encode(chunks, num_threads=1)]
        same = [b"".join(map(self._bytes_b.__getitem__, ids)) == f" {chunk}".encode() for ids, chunk in zip(ids_b, chunks)]
        counts = np.full((len(chunks), 3), -1)
        self._known.update(zip(chunks, range(len(self._known), len(self._known) + len(chunks))))
        if not any(same):
            self._add(counts, np.zeros(len(chunks), np.int64), np.empty(0, np.int64), [""] * len(chunks))
            return
        ids_a = [self._a.ids(f" {chunk}") for chunk, usable in zip(chunks, same) if usable]
        ids_b = [ids for ids, usable in zip(ids_b, same) if usable]
        count_a, count_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
        a, b = np.concatenate(ids_a).astype(np.int64), np.fromiter(chain.from_iterable(ids_b), np.int64)
        ends_a, ends_b = np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b])
        group_a, group_b = group_ends(ends_a, ends_b)
        # Written out, a group's A ids stand before its B ids.
        last_a, last_b = (np.diff(group, append=-1) != 0 for group in (group_a, group_b))
        before_b, before_a = np.flatnonzero(last_b) + 1, np.flatnonzero(last_a) + 1
        written_out = np.empty(len(a) + len(b), object)
        written_out[np.arange(len(a)) + np.r_[0, before_b][group_a]] = self._written[a + last_a * len(self._size_a)]
        written_out[np.arange(len(b)) + before_a[group_b]] = self._written[b + last_b * len(self._size_b) + 2 * len(self._size_a)]
        cuts = np.r_[0, np.cumsum(count_a + count_b)].tolist()
        texts = iter(["".join(written_out[s:e].tolist())[:-1] for s, e in zip(cuts, cuts[1:])])
        link_a, link_b = linked_tokens(ends_a, ends_b)
        owner = np.repeat(np.arange(len(count_a)), count_a)
        counts[same] = np.stack([count_a, count_b, np.bincount(owner[last_a], minlength=len(count_a))], 1)
        n_links = np.zeros(len(chunks), np.int64)
        n_links[same] = np.bincount(owner[link_a], minlength=len(count_a))
        distinct, which = np.unique(a[link_a] << _SHIFT | b[link_b], return_inverse=True)
        new = [pair for pair in distinct.tolist() if pair not in self._numbers]
        self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new))))
        self.pairs = np.concatenate([self.pairs, np.array(new, np.int64)])
        numbers = np.fromiter(map(self._numbers.__getitem__, distinct.tolist()), np.int64, len(distinct))
        self._add(counts, n_links, numbers[which], [next(texts) if usable else "" for usable in same])

    def _add(self, counts: np.ndarray, n_links: np.ndarray, links: np.ndarray, groups: list[str]) -> None:
        self._counts = np.concatenate([self._counts, counts])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(n_links)])
        self._links = np.concatenate([self._links, links])
        self._groups += groups

    def align(self, texts: list[str]) -> Iterator[Aligned]:
        """Align each text with a space before it.  A text whose bytes a tokenizer changes has no tokens, as has an empty one."""
        cut = [[text] if self._whole else _CHUNK.split(text) for text in texts]
        new = set(chain.from_iterable(cut)).difference(self._known)
        if new:
            self._learn(list(new))
        for text, chunks in zip(texts, cut):
            at = np.fromiter(map(self._known.__getitem__, chunks), np.int64, len(chunks))
            counts = self._counts[at]
            if not text or counts.min() < 0:
                yield _NOTHING
                continue
            starts, sizes = self._starts[at], self._starts[at + 1] - self._starts[at]
            places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            yield Aligned(*counts.sum(0).tolist(), self._links[places], ";".join(map(self._groups.__getitem__, at.tolist())))


def _aligned(aligner: Aligner, texts: pa.Array) -> Iterator[Aligned]:
    for start in range(0, len(texts), _AT_ONCE):
        yield from aligner.align(texts[start:start + _AT_ONCE].to_pylist())


def linked_ids(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked: ``pair, documents, best``.

    ``aligned`` has each document's distinct ``pairs``.  ``best`` marks those
    that are the most frequent of their A id, ties included.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # an id of A is linked with at most as many ids as B has
    of_a = Window.partitionBy(F.shiftright("pair", _SHIFT))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(part) for part in parts])].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, kind), *parts])))


def _files(spark, tokenizer: str, pieces: str) -> tuple[str, bytes]:
    with open(pieces, "rb") as file:
        return read_tokenizer(tokenizer), file.read()


def align_tokens(docs: DataFrame, tokenizer: str, pieces: str, looked_up: int = 500_000,
                 groups: Callable[[Column], Column] = lambda column: column) -> DataFrame:
    """Align every document's tokens by a byte-level BPE file (A) and a SentencePiece model (B).

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping
    pairs of tokens), ``n_best`` (links whose two ids are linked in as many
    documents as any pair with that A id), ``count_sum`` (for all links the
    number of documents that link their ids) and ``groups``: the ids of each
    group, as in ``a1,a2|b1;a3|b2,b3``.  They are long; ``groups`` may turn them
    into something shorter before they are stored.  The text is dropped, other
    columns stay.

    Both tokenizers see a space before the text; strings of special tokens are
    plain text.  Null and empty texts, and those whose tokens don't give back
    the text, have no tokens: zeros and an empty string.  Each row counts as a
    document.  ``looked_up`` bounds how many pairs of ids each worker keeps, the
    most frequent ones; the others are joined.  It changes the speed, never a result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    files = spark.sparkContext.broadcast(_files(spark, tokenizer, pieces))
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    numbers = [*sizes, "n_best", "count_sum"]

    @arrow_udf(f"struct<{','.join(f'{n}:long' for n in sizes)},groups:string,pairs:array<long>,times:array<int>>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(*files.value)
        for texts in batches:
            rows, written_out, pairs, times = [], [], [], []
            for text in _aligned(aligner, texts):
                links, repeats = np.unique(text.links, return_counts=True)
                rows.append((text.n_a, text.n_b, text.n_groups, len(text.links)))
                written_out.append(text.groups)
                pairs.append(aligner.pairs[links])
                times.append(repeats.astype(np.int32))
            columns = np.array(rows, np.int64).reshape(len(rows), len(sizes)).T
            yield pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(written_out, pa.string()),
                                              _lists(pairs, np.int64), _lists(times, np.int32)],
                                             names=[*sizes, "groups", "pairs", "times"])
            if aligner.full:
                aligner.forget()

    own = F.struct(*(F.col(name) for name in docs.columns if name not in ("text", "groups", *numbers)))
    # tokenising is most of the work, so the links are kept until all documents are counted
    texts = written(docs.select(own.alias("own"), aligned(F.coalesce("text", F.lit(""))).alias("found"))
                    .select("own", *(f"found.{n}" for n in sizes), groups(F.col("found.groups")).alias("groups"), "found.pairs", "found.times"),
                    "aligned-tokens")
    linked = written(linked_ids(texts), "linked-ids")
    frequent = linked.orderBy(F.desc("documents"), "pair").limit(looked_up).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(frequent[name].to_numpy() for name in ("pair", "documents", "best")))

    @arrow_udf("struct<n_best:long,count_sum:long,rest:array<long>>")
    def counted(pairs: pa.Array, times: pa.Array) -> pa.Array:
        known, documents, best = shared.value
        pair, repeats = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        ends = np.cumsum(pc.list_value_length(pairs).to_numpy())
        at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
        held = known[at] == pair
        sums = [np.diff(np.r_[0, np.cumsum(np.where(held, of[at], 0) * repeats)][np.r_[0, ends]]) for of in (best, documents)]
        left = np.where(held, 0, repeats)
        offsets = np.r_[0, np.cumsum(left)][np.r_[0, ends]].astype(np.int32)
        return pa.StructArray.from_arrays([*map(pa.array, sums), pa.ListArray.from_arrays(offsets, pa.array(np.repeat(pair, left)))],
                                          names=["n_best", "count_sum", "rest"])

    rows = written(texts.select("own", *sizes, "groups", counted("pairs", "times").alias("found"))
                   .select("own", *sizes, "groups", "found.*").withColumn("row", F.monotonically_increasing_id()), "counted-links")
    left = (rows.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
            .join(linked, "pair")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("documents")).alias("more"),
                                F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best")))
    return (rows.join(left, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
            .select("own.*", *numbers, "groups"))
