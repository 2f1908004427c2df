"""Bounded-memory summaries of token and title streams.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
partition and merges the summaries (the summary is mergeable: the sum of all
decrements stays below N / (k + 1)).  Reported estimates add the total
decrement back, so every estimate e(w) satisfies c(w) <= e(w) <= c(w) + N/(k+1).
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from newsflow.session import ship_package

SUMMARY = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("decrement", T.LongType()),
    T.StructField("n", T.LongType()),
])


def _prune(counts: pd.Series, k: int) -> tuple[pd.Series, int]:
    """Misra-Gries reduction of exact counts to at most k counters."""
    if len(counts) <= k:
        return counts, 0
    cut = int(counts.nlargest(k + 1).iloc[-1])
    kept = counts[counts > cut] - cut
    return kept, cut


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        decrement = 0
        n = 0
        for batch in batches:
            if batch.empty:
                continue
            n += len(batch)
            merged = summary.add(batch["word"].value_counts(dropna=False), fill_value=0).astype("int64")
            summary, cut = _prune(merged, k)
            decrement += cut
        out = pd.DataFrame({"word": summary.index.astype(object), "count": summary.values.astype("int64")})
        out["decrement"] = 0
        out["n"] = 0
        # the partition's decrement and size travel on one marker row (null word)
        marker = pd.DataFrame({"word": [None], "count": [0], "decrement": [decrement], "n": [n]})
        yield pd.concat([out, marker], ignore_index=True)
    return run


def heavy_hitters(tokens: DataFrame, support: float = 0.002, error: float = 0.001) -> DataFrame:
    """``(word, est_count)`` for every word with count >= ``support`` N, none
    below ``support - error`` N, estimates within ``error`` N above the truth.

    Memory per task is ``k = ceil(1 / error)`` counters plus one input batch;
    the merge shuffles at most ``k`` rows per partition.
    """
    import math
    ship_package(tokens.sparkSession)
    k = math.ceil(1.0 / error)
    parts = tokens.select("word").mapInPandas(_summarise(k), SUMMARY)
    parts = parts.cache()
    totals = parts.agg(F.sum("decrement").alias("d"), F.sum("n").alias("n")).first()
    d_parts, n = int(totals["d"] or 0), int(totals["n"] or 0)
    merged = (parts.where(F.col("word").isNotNull())
              .groupBy("word").agg(F.sum("count").alias("count")))
    # a second Misra-Gries reduction of the merged counters to k entries
    cut_row = merged.orderBy(F.desc("count")).offset(k).limit(1).select("count").first()
    cut = int(cut_row[0]) if cut_row else 0
    decrement = d_parts + cut
    threshold = support * n
    est = (F.col("count") - F.lit(cut) + F.lit(decrement))
    result = (merged.where(F.col("count") > cut)
              .select("word", est.cast("long").alias("est_count"))
              .where(F.col("est_count") >= F.lit(threshold)))
    return result


def distinct_estimate(values: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values (relative
    standard deviation ``rsd``), computed with per-partition sketches."""
    return values.agg(F.approx_count_distinct(column, rsd).cast("long").alias("estimate"))
