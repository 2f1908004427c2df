"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_total(rows: DataFrame, group: str, value: str, key: str, name: str,
                  slices: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group stand in the order of a hash of ``key``, which is the same
    in every run.  One group may hold most of the rows, so none is ever sorted
    as a whole: hashes are cut into ``slices``, each (group, slice) is summed
    on its own, and a row adds the slices before it to the rows before it in
    its slice.  ``group`` may be null; nulls are one group.  ``rows`` is read
    twice, so pass a stored table.
    """
    hashed = F.xxhash64(F.lit(name), F.col(key))
    sliced = rows.withColumn("_hash", hashed).withColumn("_slice", F.pmod("_hash", F.lit(slices)))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
              .select(F.col(group).alias("_group"), F.col("_slice").alias("_at"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_slice").orderBy("_hash", key).rowsBetween(Window.unboundedPreceding, -1)
    same: Column = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at"))
    return (sliced.withColumn("_inner", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_inner"))
            .drop("_hash", "_slice", "_inner", "_group", "_at", "_start"))
