"""Connected components of a graph whose edges are in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newsflow.llm.staging import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node, component``; smallest nodes have no row.

    ``edges`` has the integer columns ``a`` and ``b``, in any direction.  Each
    round links every node's larger neighbours to its smallest one, then its
    smaller neighbours to the smallest.  Both keep the components as they are;
    after about log(n) rounds every component is a star around its smallest
    node.  A node with very many neighbours is only ever aggregated and joined.
    """
    def content(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())

    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                    .distinct(), "links")
    while True:
        both = links.union(links.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        # every neighbour above the node now hangs on the node's smallest neighbour
        large = (both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .where("node <> to").distinct())
        large = written(large, "links")
        # every neighbour below the node, and the node itself, hangs on the smallest
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = (large.join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .union(lowest).where("node <> to").distinct())
        small = written(small, "links")
        if content(small) == content(links):
            return small.select("node", F.col("to").alias("component"))
        links = small
