"""Finding every run of items that an earlier document also holds.

Items are words or bytes, given as one hash each.  The question, for every
window of ``length`` consecutive items, is whether a document with a smaller id
has the same window.  Sending all windows to the task that knows would cost
many times the corpus, so it takes two steps:

1. From each window one gram of half its length is chosen by content alone: the
   one with the lowest hash.  Equal windows choose equal grams, and neighbouring
   windows mostly choose the same.  Only those grams are compared.
2. Windows whose gram occurs in two documents or more are extended to their full
   length, and only those are compared again.

A text that equals an earlier one as a whole is settled by its own hash and
takes no part in either step.

Documents are handled in chunks of neighbouring ids.  A chunk sends each
distinct hash once, whatever number of its documents hold it, in sorted arrays
by range of hashes; what comes back is one bit for each.  So a passage that a
third of all documents share weighs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsflow.llm.staging import prepare_workers
from newsflow.llm.words import MIX, scrambled, window_hashes

#: Text in a chunk, in bytes; a task holds one chunk and a few numbers for each of its items.
CHUNK = 8 << 20
#: Text for each range of hashes, in bytes.
_RANGE = 1 << 24
#: Stands for a missing id.
_LAST = 2**63 - 1
#: What chunks and ranges send each other.
_MAIL = "chunk int, part long, payload binary, shared binary"


def _lowest(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def half(length: int) -> int:
    """Length of a window's gram; two of them cover the window."""
    return (length + 1) // 2


def half_grams(items: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all grams of half a window's length.  They are even: the last bit is free for a mark."""
    return window_hashes(items, half(length)) & np.uint64(2**64 - 2)


def chosen(grams: np.ndarray, length: int) -> np.ndarray:
    """Positions of the grams that are the lowest of some window."""
    width = length - half(length) + 1
    if len(grams) < width:
        return np.empty(0, np.int64)
    lowest = _lowest(grams, width)
    # No window around a gram has a lowest above it, so it is chosen if the greatest of them equals it.
    padding = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(grams == _lowest(np.concatenate([padding, lowest, padding]), width, np.maximum))


def candidates_among(grams: np.ndarray, length: int, single: np.ndarray) -> np.ndarray:
    """For each window whether its lowest gram isn't at one of the positions ``single``."""
    width = length - half(length) + 1
    if len(grams) < width:
        return np.empty(0, bool)
    marked = grams.copy()
    marked[single] |= np.uint64(1)
    return _lowest(marked, width) & np.uint64(1) == 0


def extended(grams: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """Hashes of the whole windows that begin ``at`` some positions, each from its two grams."""
    return scrambled(grams[at] * MIX + grams[at + length - half(length)])


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys, byte by byte: the leading bytes hardly change and so compress to nothing."""
    return np.ascontiguousarray(keys.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def _bits(data: pa.BinaryScalar, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data.as_buffer(), np.uint8), count=count).astype(bool)


def _mail(rows: Iterable[tuple]) -> pa.Table:
    rows = list(rows)
    types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                    names=["chunk", "part", "payload", "shared"])


def _by_range(keys: np.ndarray, bits: int) -> Iterable[tuple[int, slice]]:
    """Cut sorted keys by their leading ``bits``."""
    parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist() + [len(keys)]
    return [(int(parts[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:])]


def _answers(keys: np.ndarray, mail: pa.Table, bits: int, first_part: int = 0) -> np.ndarray:
    """The bits that came back for sorted ``keys``, whose ranges are numbered from ``first_part``."""
    flags = np.zeros(len(keys), bool)
    answer = dict(zip(mail["part"].to_pylist(), mail["shared"]))
    for part, held in _by_range(keys, bits):
        flags[held] = _bits(answer[first_part + part], held.stop - held.start)
    return flags


def windows_seen_earlier(docs: DataFrame, items: Callable[[], Callable[[bytes], np.ndarray]], length: int,
                         finish: Callable[[bytes, np.ndarray], tuple], schema: str) -> DataFrame:
    """Tell for every document which windows of ``length`` items a document with a smaller id also has.

    ``docs`` has ``doc_id`` and ``text`` (null: empty).  Equal ids count as one
    document and don't repeat each other; rows without an id count as the last.  ``items`` makes the
    function that hashes the items of a text.  ``finish`` gets a text and the
    positions of those windows, and returns the values of ``schema``, which
    follow ``doc_id`` in the result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    chunks = max(math.ceil(size / CHUNK), 1)
    cuts = texts.agg(F.percentile_approx("doc_id", [i / chunks for i in range(chunks)], 20 * chunks)).first()[0]
    starts = np.unique(np.array(cuts or [0], np.int64))
    bits = max(math.ceil(math.log2(max(size / _RANGE, 1))), 4)
    whole_texts = 1 << bits  # ranges of hashes of whole texts are numbered from here

    @arrow_udf("int")
    def chunk_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.maximum(np.searchsorted(starts, ids.to_numpy(), side="right") - 1, 0).astype(np.int32))

    def documents(chunk: pa.Table) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Ids in order, texts, the texts' hashes, and which texts an earlier document of this chunk equals."""
        order = np.argsort(chunk["doc_id"].to_numpy(), kind="stable")
        ids, column = chunk["doc_id"].to_numpy()[order], chunk["text"]
        held = [column[i].as_py() for i in order.tolist()]
        hashes = np.array([int.from_bytes(blake2b(text, digest_size=8).digest()) for text in held], np.uint64)
        first = np.unique(hashes, return_index=True, return_inverse=True)
        return ids, held, hashes, ids[first[1]][first[2]] < ids

    def grams_of(held: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
        """Per text its grams and the chosen positions; then the distinct keys of all, and which each position has."""
        hashed = items()
        grams = [half_grams(hashed(text), length) for text in held]
        places = [chosen(g, length) for g in grams]
        # 32 bits beside the range are enough to choose candidates: a false one is found out in the second step
        cut = np.uint64(32 - bits)
        keys = np.concatenate([g[at] for g, at in zip(grams, places)]) >> cut << cut
        return grams, places, *np.unique(keys, return_inverse=True)

    def offer_grams(key: tuple, chunk: pa.Table) -> pa.Table:
        _, held, hashes, copied = documents(chunk)
        _, places, distinct, which = grams_of([text for text, copy in zip(held, copied) if not copy])
        owner = np.repeat(np.arange(len(places)), [len(at) for at in places])
        first = np.full(len(distinct), len(owner))
        np.minimum.at(first, which, owner)
        several = np.zeros(len(distinct), bool)
        several[which[owner != first[which]]] = True
        number, whole = key[0].as_py(), np.unique(hashes)
        return _mail([*((number, part, (distinct[r] >> np.uint64(32 - bits)).astype("<u4").tobytes(),
                         np.packbits(several[r]).tobytes()) for part, r in _by_range(distinct, bits)),
                      *((number, whole_texts + part, _packed(whole[r]), None) for part, r in _by_range(whole, bits))])

    def compare_grams(mail: pa.Table) -> pa.Table:
        if mail["part"][0].as_py() >= whole_texts:
            return compare_windows(mail)
        keys = [np.frombuffer(p.as_buffer(), "<u4") for p in mail["payload"]]
        several = np.concatenate([_bits(s, len(k)) for s, k in zip(mail["shared"], keys)])
        _, which, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        repeated = times > 1
        repeated[which[several]] = True
        answer = np.split(repeated[which], np.cumsum([len(k) for k in keys])[:-1])
        return _mail((chunk, part, None, np.packbits(flags).tobytes())
                     for chunk, part, flags in zip(mail["chunk"].to_pylist(), mail["part"].to_pylist(), answer))

    def offer_windows(key: tuple, chunk: pa.Table, mail: pa.Table) -> pa.Table:
        _, held, hashes, copied = documents(chunk)
        grams, places, distinct, which = grams_of([text for text, copy in zip(held, copied) if not copy])
        single = np.split(~_answers(distinct, mail, bits)[which], np.cumsum([len(at) for at in places])[:-1])
        whole, of_text = np.unique(hashes, return_inverse=True)
        seen = _answers(whole, mail, bits, whole_texts)[of_text]
        rest = [(g, at[alone]) for g, at, alone, copy in zip(grams, places, single, seen[~copied]) if not copy]
        candidates = [candidates_among(g, length, alone) for g, alone in rest]
        distinct = np.unique(np.concatenate(
            [np.empty(0, np.uint64), *(extended(g, length, np.flatnonzero(c)) for (g, _), c in zip(rest, candidates))]))
        number = key[0].as_py()
        note = np.packbits(copied | seen).tobytes() + np.packbits(np.concatenate([np.empty(0, bool), *candidates])).tobytes()
        return _mail([(number, -1 - number, note, None),
                      *((number, part, _packed(distinct[held]), None) for part, held in _by_range(distinct, bits))])

    def compare_windows(mail: pa.Table) -> pa.Table:
        if mail["part"][0].as_py() < 0:  # a chunk's note to itself
            return mail
        mail = mail.sort_by("chunk")
        keys = [_unpacked(p) for p in mail["payload"]]
        joined = np.concatenate(keys)
        earlier = np.ones(len(joined), bool)
        earlier[np.unique(joined, return_index=True)[1]] = False
        answer = np.split(earlier, np.cumsum([len(k) for k in keys])[:-1])
        return _mail((chunk, part, None, np.packbits(flags).tobytes())
                     for chunk, part, flags in zip(mail["chunk"].to_pylist(), mail["part"].to_pylist(), answer))

    def conclude(chunk: pa.Table, mail: pa.Table) -> pa.Table:
        hashed, (ids, held, _, _) = items(), documents(chunk)
        note = next(p for part, p in zip(mail["part"].to_pylist(), mail["payload"]) if part < 0)
        marks = np.unpackbits(np.frombuffer(note.as_buffer(), np.uint8)).astype(bool)
        copied, candidates = marks[:len(ids)], marks[-(-len(ids) // 8) * 8:]
        starts, keys, done = [], [], 0
        for text, copy in zip(held, copied):
            grams = half_grams(hashed(text), length)
            count = max(len(grams) - length + half(length), 0)
            if copy:
                starts.append(np.arange(count))
                keys.append(np.empty(0, np.uint64))
            else:
                starts.append(np.flatnonzero(candidates[done:done + count]))
                keys.append(extended(grams, length, starts[-1]))
                done += count
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        earlier = _answers(distinct, mail, bits)
        owner = np.repeat(ids, [len(k) for k in keys])
        first = np.full(len(distinct), _LAST)
        np.minimum.at(first, which, owner)
        repeated = np.split(earlier[which] | (first[which] < owner), np.cumsum([len(k) for k in keys])[:-1])
        rows = [(doc_id, *finish(text, at if copy else at[again]))
                for doc_id, text, at, copy, again in zip(ids.tolist(), held, starts, copied, repeated)]
        return pa.table([pa.array(column, t) for column, t in zip(zip(*rows), arrow_types)], names=arrow_names)

    result = StructType.fromDDL(f"doc_id long, {schema}")
    arrow = to_arrow_schema(result)
    arrow_types, arrow_names = arrow.types, arrow.names

    # The same exchange of texts serves all three steps.
    placed = texts.withColumn("chunk", chunk_of("doc_id"))
    answers = placed.groupBy("chunk").applyInArrow(offer_grams, _MAIL).groupBy("part").applyInArrow(compare_grams, _MAIL)
    answers = (placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(offer_windows, _MAIL)
               .groupBy("part").applyInArrow(compare_windows, _MAIL))
    judged = placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(conclude, result)
    return judged.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))
