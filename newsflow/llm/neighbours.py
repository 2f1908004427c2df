"""Looking at the next document in id order without sorting all of them in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf


def in_ordered_blocks(docs: DataFrame, key: str, rows_per_block: int = 10_000) -> DataFrame:
    """Cut ``docs`` into blocks of neighbouring keys that end with the next block's first row.

    Adds ``block`` and ``guest``.  Within a block, ordered by ``guest, key``,
    every row that isn't a guest is followed by the next row of the whole table;
    the last row of the table is followed by the first.  So a window over
    ``block`` sees every pair of neighbours, and no block grows with the table.
    ``key`` is an integer; equal keys stay together, and rows without one stand
    in the last block.  Only the first key of each block goes to the driver.
    """
    count = docs.count()
    blocks = min(max(count // rows_per_block, 1), 50_000)
    shares = [i / blocks for i in range(blocks)]
    cuts = docs.agg(F.min(key), F.percentile_approx(key, shares, 20 * blocks)).first()
    starts = np.unique(np.array([cuts[0], *cuts[1]] if cuts[1] else [0], dtype=np.int64))

    @pandas_udf("array<int>")
    def blocks_of(keys: pd.Series) -> pd.Series:
        ids = keys.to_numpy(np.int64)
        own = np.searchsorted(starts, ids, side="right") - 1
        own = np.maximum(own, 0)
        first = starts[own] == ids
        return pd.Series([[b, (b - 1) % len(starts)] if f else [b] for b, f in zip(own, first)])

    return (docs.select("*", F.posexplode(blocks_of(F.coalesce(key, F.lit(2**63 - 1)))).alias("guest", "block"))
            .withColumn("guest", F.col("guest") == 1))
