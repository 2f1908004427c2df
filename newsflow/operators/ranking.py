"""Global positions over a total order without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Here the rows are range-partitioned by the order instead (the
global sort) and written once.  Each part's rows are counted, a running sum
over those few counts gives each part's first position, and every row adds its
place within the part.  Only one number per part reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from newsflow.session import scratch_path

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position in ``order``, which must be total.

    The sorted rows are stored because a second evaluation of the sort may cut
    its parts elsewhere, and counts of one cut don't fit the other.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "sorted")
    df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path).withColumn("_pid", F.shiftright("_mid", _PART_BITS))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid"), _PART_BITS)
    # one row per part: small by construction
    return (tagged.join(F.broadcast(firsts), "_pid").withColumn(name, F.col("_first") + within + 1)
            .select(*df.columns, name))
