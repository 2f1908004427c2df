"""Words as runs of characters other than ASCII white space.

``bytes.split()`` cuts at exactly the same six characters (U+0009 to U+000D and
U+0020), so Python steps work on UTF-8 bytes and never decode a text.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Odd 64-bit multiplier for combining word hashes; any odd constant with well-mixed bits will do.
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class WordHashes(dict):
    """64-bit hashes of words, remembered while they fit.

    Running text repeats its words, so a lookup replaces most of the hashing.
    The memory is emptied when it holds ``limit`` words; results do not depend on it.
    """

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive items, in order.

    Runs are joined by doubling: a run of 2n is its two halves of n, the first
    scaled, so a length costs log2(length) array operations.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    done, total, block, size, scale = 0, None, hashes, 1, int(MIX)
    while True:
        if length & size:
            part = block[done:done + count]
            total = part.copy() if total is None else total * np.uint64(scale) + part
            done += size
        if size * 2 > length:
            break
        block = block[:-size] * np.uint64(scale) + block[size:]
        size, scale = size * 2, scale * scale % 2**64
    return scrambled(total)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
