"""Document fingerprints that change little when a text changes little.

A text's overlapping byte triplets are hashed into 1,024 buckets and counted.
The digest keeps, for each bucket, only the quarter of all buckets in which its
count falls (two bits), and the length on a logarithmic scale (one byte), all
written in hexadecimal.  Two digests are compared by how far their quarters lie
apart, in proportion to what two unrelated texts with the same mix of quarters
would show.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from newsflow.llm.staging import prepare_workers


BUCKETS = 1024
_SHIFT = np.uint32(32 - 10)
#: Length steps in a doubling of the text's length.
_STEPS = 8
#: What one doubling of the length adds to the difference of two texts.
_LENGTH_WEIGHT = 0.1
#: A long text is counted in pieces of this many bytes, so that memory stays small.
_PIECE = 1 << 20


def triplet_counts(data: bytes) -> np.ndarray:
    """How many of the overlapping byte triplets fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(len(data) - 2, 0), _PIECE):
        b = np.frombuffer(data, np.uint8, min(_PIECE + 2, len(data) - start), start).astype(np.uint32)
        # a triplet as one 24-bit number; the multiplier spreads it over the top bits
        triplets = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        counts += np.bincount((triplets * np.uint32(0x9E3779B1)) >> _SHIFT, minlength=BUCKETS)
    return counts


def digest(data: bytes) -> str:
    """The fingerprint of one UTF-8 text; equal texts have equal fingerprints."""
    counts = triplet_counts(data)
    limits = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quarter = np.searchsorted(limits, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = quarter[:, 0] << 6 | quarter[:, 1] << 4 | quarter[:, 2] << 2 | quarter[:, 3]
    length = min(round(_STEPS * math.log2(1 + len(data))), 255)
    return bytes([length]).hex() + packed.tobytes().hex()


def _quarters(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    bits = np.stack([raw[:, 1:] >> s & 3 for s in (6, 4, 2, 0)], axis=-1)
    return raw[:, 0].astype(np.float64), bits.reshape(len(digests), BUCKETS).astype(np.int8)


def _likeness(a: pd.Series, b: pd.Series) -> np.ndarray:
    length_a, quarters_a = _quarters(a)
    length_b, quarters_b = _quarters(b)
    apart = np.abs(quarters_a - quarters_b).sum(1, dtype=np.int64)
    share_a, share_b = (np.stack([(q == v).mean(1) for v in range(4)], 1) for q in (quarters_a, quarters_b))
    steps = np.abs(np.subtract.outer(np.arange(4), np.arange(4)))
    by_chance = BUCKETS * np.einsum("nu,uv,nv->n", share_a, steps, share_b)
    difference = np.where(by_chance > 0, apart / np.maximum(by_chance, 1e-9), 0.0)
    difference += _LENGTH_WEIGHT * np.abs(length_a - length_b) / _STEPS
    return 1.0 - np.minimum(difference, 1.0)


def fingerprint(text: Column) -> Column:
    """Column of fingerprints; a null text counts as empty."""
    @pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: digest(t.encode()))
    return digests(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints: 1 for equal ones, around 0 for unrelated texts; null if either is null."""
    @pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=x.index)
        both = x.notna() & y.notna()
        for _, part in x[both].groupby(np.arange(int(both.sum())) // 1000):
            out[part.index] = _likeness(part, y[part.index])
        return out.astype(object).where(both, None)
    return compared(a, b)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every document; all other columns stay."""
    prepare_workers(docs.sparkSession)
    return docs.withColumn(name, fingerprint(F.col(text)))
