"""Finding documents that share most of their word shingles.

MinHash with tensored banding.  Two small collections of MinHash pairs are
computed, ``HALVES`` each; every pair of one from each collection makes a table
key.  ``HALVES ** 2`` tables so cost only ``2 * HALVES`` pairs.  Two documents
with similarity s share a key with probability ``(1 - (1 - s**2) ** HALVES) ** 2``:
0.9999 at s = 0.8, and 0.0001 at s = 0.03, which is what unrelated texts have.

Documents that share a key are compared on their full shingle sets.  Documents
with equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.components import connected_components
from newsflow.llm.membership import possibly_among
from newsflow.llm.staging import prepare_workers, written
from newsflow.llm.words import WordHashes, scrambled, window_hashes

HALVES = 10
_ROWS = 2  # MinHashes in a half key
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, 2 * HALVES * _ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Documents are compared in blocks of about this many shingles, so that one always fits in memory.
_BLOCK = 500_000


def shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles, A-Z in lower case; of all words if there are fewer."""
    words = text.lower().split()
    return np.unique(window_hashes(hashes.of(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The two collections of half keys, one after the other."""
    lowest = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 12):
        part = scrambled(np.multiply.outer(_MULTIPLIERS, shingles[start:start + (1 << 12)]))
        lowest = np.minimum(lowest, part.min(1))
    pairs = lowest.reshape(-1, _ROWS)
    return scrambled(pairs[:, 0] * np.uint64(3) + pairs[:, 1])


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough of the links between similar sets to connect all that are connected.

    Sets linked to the first need no comparison among each other.  Each other
    set is compared with all, at the cost of one pass over the shingles.
    """
    size = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(size)[:-1]]
    marked = np.zeros(numbers.max() + 1, np.int32)
    group, found = np.arange(len(sets)), []
    for one in range(len(sets)):
        if one and group[one] == group[0]:
            continue
        own = numbers[starts[one]:starts[one] + size[one]]
        marked[own] = 1
        shared = np.add.reduceat(marked[numbers], starts)
        marked[own] = 0
        for other in np.flatnonzero(100 * shared >= percent * (size + size[one] - shared)):
            if group[other] != group[one]:
                found.append((int(ids[one]), int(ids[other])))
                low, high = sorted((group[one], group[other]))
                group[group == high] = low
    return found


def similar_links(docs: DataFrame, unique: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between documents of ``unique`` (``doc_id, n_shingles, halves``) that share a table key.

    Each key's documents meet in the group of its smallest id, and a group that
    has too many for one task is dealt into blocks that meet in pairs.
    """
    @arrow_udf("binary")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            yield pa.array([shingle_set(t.as_py(), width, hashes).tobytes() for t in texts.cast(pa.binary())], pa.binary())

    def linked(cell: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell["shingles"]]
        found = links_within(cell["doc_id"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    # A document has HALVES ** 2 keys, so its small row is spread over many tasks before they are made.
    tasks = max(4 * docs.sparkSession.sparkContext.defaultParallelism, unique.count() // 100_000)
    first = F.slice("halves", 1, HALVES)
    second = F.slice("halves", HALVES + 1, HALVES)
    keys = (unique.repartition(tasks).select("doc_id", "n_shingles", second.alias("second"), F.posexplode(first).alias("i", "left"))
            .select("doc_id", "n_shingles", "i", "left", F.posexplode("second").alias("j", "right"))
            .select("doc_id", "n_shingles", F.xxhash64("i", "j", "left", "right").alias("key")))
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("meets_at"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    shared = written(shared, "near-keys")
    members = written(keys.where(possibly_among(shared, "key")("key")).join(shared, "key")
                      .select("meets_at", "doc_id", "n_shingles").distinct(), "near-members")
    blocks = members.groupBy("meets_at").agg(F.ceil(F.sum("n_shingles") / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (members.join(blocks, "meets_at").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("doc_id").agg(F.collect_list(F.struct(
                 "meets_at", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))).alias("cells")))
    return (docs.select("doc_id", "text").where("doc_id is not null and text is not null")
            .where(possibly_among(members, "doc_id")("doc_id")).join(cells, "doc_id")
            .select("doc_id", "cells", shingles("text").alias("shingles"))
            .select("doc_id", "shingles", F.inline("cells"))
            .groupBy("meets_at", "low", "high").applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a similarity of at least ``percent``.

    Adds ``n_shingles`` (distinct shingles of ``width`` words),
    ``component_id`` (the smallest ``doc_id`` that can be reached over links)
    and ``kept`` (the document is that one); the text is dropped, other columns
    stay.  Similarity is the share of common shingles in all shingles of two
    documents.  A null or blank text has none and is linked with nothing, and
    so is a row without ``doc_id``.  Rows with equal ids count as one document.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("struct<n_shingles:long,content:binary,halves:array<long>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            sizes, contents, halves = [], [], []
            for text in texts.cast(pa.binary()):
                shingles = shingle_set(text.as_py(), width, hashes)
                sizes.append(len(shingles))
                contents.append(blake2b(shingles, digest_size=16).digest())
                halves.append(half_keys(shingles).view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(halves, pa.list_(pa.int64()))],
                names=["n_shingles", "content", "halves"])

    columns = [c for c in docs.columns if c not in ("text", "n_shingles", "component_id", "kept")]
    signatures = written(docs.select(*columns, signed(F.coalesce("text", F.lit(""))).alias("_s"))
                         .select(*columns, "_s.*"), "signatures")
    full = signatures.where("n_shingles > 0 and doc_id is not null")
    unique = written(full.groupBy("content").agg(F.min(F.struct("doc_id", "n_shingles", "halves")).alias("_first"))
                     .select("content", "_first.*"), "distinct-sets")
    copies = (full.select("doc_id", "content").join(unique.select("content", F.col("doc_id").alias("b")), "content")
              .where("doc_id <> b").select(F.col("doc_id").alias("a"), "b"))
    links = similar_links(docs, unique, width, percent).union(copies)
    groups = connected_components(links)
    component = F.coalesce("component", "doc_id")
    return (signatures.join(groups, F.col("doc_id") == F.col("node"), "left")
            .withColumn("component_id", component)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
            .select(*columns, "n_shingles", "component_id", "kept"))
