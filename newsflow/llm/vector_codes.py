"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a codebook that
k-means rounds fit to the data.  All arithmetic is on integers, so results do not
depend on the order of rows or tasks.

Finding the nearest entry is the costly step.  Each part's distances to a few
fixed pivots are computed once and stored.  By the triangle inequality the
difference between a part's and an entry's distance to a pivot is a lower bound
of the distance between the two.  Entries are tried in the order of that bound,
and only while it leaves room for a nearer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from newsflow.llm.staging import prepare_workers, written

#: Pivots of each part position.
PIVOTS = 4
#: Larger components count as this, so that sums of squares fit in 64 bits.
LARGEST = 1 << 24
#: Share by which stored distances may be off: they are 32-bit floats.
_ROUNDING = 1e-6


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances along the last axis, exact."""
    apart = a.astype(np.int64) - b
    return np.einsum("...i,...i->...", apart, apart)


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Up to :data:`PIVOTS` entries (``k, width``) that lie far apart: each is the farthest from those before."""
    chosen = [0]
    nearest = squared(entries, entries[0])
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every part (``n, width``) to every pivot, as ``n, pivots`` 32-bit floats."""
    return np.sqrt(squared(parts[:, None], pivots)).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, int]:
    """For each part the index of its nearest entry (the lower one in a tie) and the squared distance.

    The third value is the number of distances that had to be computed.
    """
    between = pivot_distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)), np.float32)
    for mine, theirs in zip(to_pivots.T, between.T):
        np.maximum(bound, np.abs(mine[:, None] - theirs), out=bound)
    bound -= np.float32(_ROUNDING) * max(to_pivots.max(initial=0), between.max(initial=0))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.zeros(len(parts), np.int64)
    left, computed = np.arange(len(parts)), 0
    while len(left):
        entry = bound.argmin(1)
        # an entry as near as the best one is still of interest, as its index may be lower
        open_ = bound[np.arange(len(left)), entry] <= np.sqrt(best[left]) * (1 + _ROUNDING)
        left, entry, bound = left[open_], entry[open_], bound[open_]
        found = squared(parts[left], entries[entry])
        better = (found < best[left]) | ((found == best[left]) & (entry < index[left]))
        best[left[better]], index[left[better]] = found[better], entry[better]
        bound[np.arange(len(left)), entry] = np.inf
        computed += len(left)
    return index, best, computed


def integer_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Keep the usable vectors and add ``_whole``, their scaled components rounded down."""
    usable = F.col(column).isNotNull() & F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(column, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    return vectors.where(usable).withColumn("_whole", whole.cast("array<int>"))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Code every vector; returns the coded rows and the codebooks (``parts, entries, width``).

    ``vectors`` has ``vec_id`` and ``column``, an array of numbers.  Adds
    ``code`` (an entry's index for each part, two hexadecimal digits each) and
    ``error`` (the squared distances of all parts, summed); ``column`` is
    dropped, others stay.  There can be at most 256 entries.

    Rows whose vector is null, or holds a null or a number that isn't finite,
    are left out.  Components are multiplied by ``scale`` and rounded down;
    beyond :data:`LARGEST` they count as that.  Shorter vectors count as
    continued with zeros up to the longest, and so does a length that ``parts``
    doesn't divide.  Codebooks begin with the vectors of smallest ``vec_id``,
    missing ids last; with fewer vectors than ``entries`` they stay smaller.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    own = [name for name in vectors.columns if name not in (column, "code", "error")]
    kept = integer_vectors(vectors, column, scale).select(F.struct(*own).alias("own"), F.col("_whole").alias("whole"))
    longest = kept.agg(F.max(F.size("whole"))).first()[0] or 0
    width = max(-(-longest // parts), 1)
    first = kept.orderBy(F.asc_nulls_last("own.vec_id"), "whole").limit(entries).select("whole").collect()
    books = np.zeros((len(first), parts * width), np.int64)
    for row, vector in zip(books, first):
        row[:len(vector["whole"])] = vector["whole"]
    books = books.reshape(len(first), parts, width).transpose(1, 0, 2)
    if not len(first):
        return kept.select("own.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books
    pivots = [choose_pivots(book) for book in books]

    def whole_parts(column: pa.Array) -> np.ndarray:
        """The vectors of a batch as ``n, parts, width``."""
        sizes = np.diff(column.offsets.to_numpy())
        values = np.zeros((len(column), parts * width), np.int32)
        values[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy()
        return values.reshape(len(column), parts, width)

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = whole_parts(batch.column(1))
            far = np.concatenate([pivot_distances(cut[:, p], pivots[p]) for p in range(parts)], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in cut], pa.binary()),
                 pa.array([row.tobytes() for row in far], pa.binary())], names=["own", "parts", "distances"])

    own_column = kept.schema["own"]
    with_parts = T.StructType([own_column]).add("parts", "binary").add("distances", "binary")
    stored = written(kept.mapInArrow(with_distances, with_parts), "vector-parts")

    def assigned(vectors: pa.Array, distances: pa.Array, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part position the parts of a batch, their nearest entries and the squared distances."""
        cut = np.frombuffer(b"".join(vectors.to_pylist()), np.int32).reshape(-1, parts, width)
        far = np.frombuffer(b"".join(distances.to_pylist()), np.float32).reshape(len(cut), parts, -1)
        for p in range(parts):
            yield cut[:, p], *nearest_entries(cut[:, p], far[:, p], books[p], pivots[p])[:2]

    def moved(books: np.ndarray) -> np.ndarray:
        """The codebooks after a round: each entry becomes the mean of its parts, rounded down."""
        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # for each entry the number of its parts, then the sum of each component
            sums = np.zeros((parts, len(first), 1 + width), np.int64)
            for batch in batches:
                for own, (cut, index, _) in zip(sums, assigned(batch.column(0), batch.column(1), books)):
                    own[:, 0] += np.bincount(index, minlength=len(first))
                    np.add.at(own[:, 1:], index, cut)
            flat = sums.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(flat)), pa.array(flat[flat != 0])], names=["cell", "total"])

        # as many rows as the codebooks have numbers, whatever the number of vectors
        summed = (stored.select("parts", "distances").mapInArrow(totals, "cell long, total long")
                  .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
        sums = np.zeros(parts * len(first) * (1 + width), np.int64)
        sums[summed["cell"].to_numpy()] = summed["total"].to_numpy()
        sums = sums.reshape(parts, len(first), 1 + width)
        return np.where(sums[..., :1] > 0, sums[..., 1:] // np.maximum(sums[..., :1], 1), books)

    for _ in range(rounds):
        books = moved(books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = [(index, far) for _, index, far in assigned(batch.column(1), batch.column(2), books)]
            codes = np.stack([index for index, _ in nearest], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(sum(far for _, far in nearest), pa.int64())], names=["own", "code", "error"])

    result = T.StructType([own_column]).add("code", "string").add("error", "long")
    return stored.mapInArrow(coded, result).select("own.*", "code", "error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas, by part, entry and position."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
