"""A filter of fixed size that spares a join rows that have no partner."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

#: Bits in a filter: 4 MB, whatever the number of values.
SLOTS = 1 << 25
_BUCKET = 1 << 15  # bits in one value of bitmap_construct_agg


def _slot(value: str) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(SLOTS)) + 1


def possibly_among(values: DataFrame, column: str) -> Callable[[str], Column]:
    """A test for ``column`` values: false only for those that ``values`` does not hold.

    Put before a join it keeps most rows without a partner out of the shuffle.
    With very many values it lets more and more pass, which the join then sorts
    out as it would without the filter.
    """
    slot = _slot(column)
    parts = (values.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part in parts:
        start = (part["bucket"] - 1) * _BUCKET // 8
        bits[start:start + _BUCKET // 8] = np.frombuffer(part["bits"], np.uint8)
    shared = values.sparkSession.sparkContext.broadcast(bits)

    @arrow_udf("boolean")
    def held(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy() - 1
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda name: held(_slot(name))
