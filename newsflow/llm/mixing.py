"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule over training time 0..1, linear between its
knots.  The area under the schedule is the source's weight in the whole mix and
fixes how many words it gives; the shape fixes when.  A source's documents
stand in a fixed random order, and the word with which a document begins is
wanted when the source's cumulative demand reaches it: inverting the demand
curve gives the document's training position, and sorting all documents by
position gives the curriculum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from newsflow.llm.running import running_total
from newsflow.llm.staging import written


def integrated(schedule: DataFrame) -> DataFrame:
    """Per source its total weight and the segments of its demand curve.

    ``schedule`` has rows ``(source, at, weight)``; ``at`` runs from 0 to 1,
    weights are 0 or more.  Before the first and after the last knot nothing is wanted.
    """
    knots = Window.partitionBy("source").orderBy("at")
    area = (F.col("to") - F.col("at")) * (F.col("weight") + F.col("weight_to")) / 2
    before = F.coalesce(F.sum("area").over(knots.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (schedule
            .withColumn("to", F.lead("at").over(knots)).withColumn("weight_to", F.lead("weight").over(knots))
            .where("to > at").withColumn("area", area).withColumn("before", before)
            .groupBy("source").agg(
                F.sum("area").alias("weight"),
                F.array_sort(F.collect_list(F.struct("at", "to", "weight", "weight_to", "before", "area")))
                .alias("segments")))


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Split ``share`` of all words among sources by weight.

    ``sizes`` has ``(source, source_size, weight)``, one row per source.  No
    source gives more than ``max_repeats`` times its size; what it can't give
    goes to the others by weight, again and again, until none is above its
    limit.  That ends with one rate per unit of weight for all sources below
    their limits: sources are taken in the order in which a growing rate fills
    them, and the rate after each is what remains over the weight that remains;
    its maximum is the final one.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("fills_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("limit", limit)
            .withColumn("fills_at", F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")))
            .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("rate", F.when(F.col("weight") > 0, (F.col("budget") - spent) / weight_left))
            .withColumn("rate", F.greatest(F.coalesce(F.max("rate").over(everything), F.lit(0.0)), F.lit(0.0)))
            .withColumn("target", F.least("limit", F.col("weight") * F.col("rate")))
            .drop("limit", "fills_at", "budget", "rate"))


def _when_wanted(demand: Column) -> Column:
    """Training time at which the integrated schedule reaches ``demand``.

    Within a segment the demand grows by ``w*x + slope*x*x/2``; the root is
    written so that it also holds for a slope of 0.
    """
    inside = F.filter("segments", lambda s: (s["area"] > 0) & (s["before"] <= demand))
    last = F.element_at(inside, -1)

    def solved(s: Column) -> Column:
        slope = (s["weight_to"] - s["weight"]) / (s["to"] - s["at"])
        rest = F.greatest(demand - s["before"], F.lit(0.0))
        root = F.sqrt(F.greatest(s["weight"] * s["weight"] + F.lit(2.0) * slope * rest, F.lit(0.0)))
        step = F.when(rest > 0, F.lit(2.0) * rest / (s["weight"] + root)).otherwise(F.lit(0.0))
        return F.least(s["at"] + step, s["to"])

    return F.element_at(F.transform(F.array(last), solved), 1)


def plan_mix(docs: DataFrame, schedule: DataFrame, share: float = 1.0, max_repeats: float = 2.0) -> DataFrame:
    """What the mix takes of each document, and when.

    ``docs`` has ``(doc_id, source, size)``; other columns are dropped.  Adds
    ``source_size``, ``target`` (words its source gives), ``taken`` (words of
    this document in the mix, repeats counted) and ``positions`` (training time
    of each copy, the last perhaps in part).  A source goes through its
    documents in one fixed order and begins again when it has given all; the
    last document is cut where the target is reached.

    A null source is a source of its own; a null size is 0.  Sources without a
    schedule, and empty documents, are never taken.  Equal rows are separate
    documents.
    """
    sized = written(docs.select("doc_id", "source", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size")),
                    "mix-sizes")
    weights = integrated(schedule).withColumnRenamed("source", "_source")
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
               .withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    targets = (source_targets(sources, share, max_repeats)
               .withColumn("whole", F.floor("target").cast("long")).withColumnRenamed("source", "_source"))
    placed = (running_total(sized, "source", "size", "doc_id", "start")
              .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    rounds = F.when(F.col("source_size") > 0, F.expr("whole div source_size")).otherwise(F.lit(0))
    rest = F.col("whole") - rounds * F.col("source_size") - F.col("start")
    last = F.greatest(F.least(rest, F.col("size")), F.lit(0))
    copies = F.when(F.col("taken") > 0, rounds + F.when(last > 0, 1).otherwise(0)).otherwise(F.lit(0))
    starts = F.transform(F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1))
                         .otherwise(F.array().cast("array<long>")),
                         lambda k: (F.col("start") + k * F.col("source_size")) / F.col("target") * F.col("weight"))
    return (placed.withColumn("taken", (rounds * F.col("size") + last).cast("long"))
            .withColumn("positions", F.transform(starts, _when_wanted))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "positions"))


def in_training_order(docs: DataFrame, plan: DataFrame, position: str | None = None) -> DataFrame:
    """The documents of a mix, one row per copy, range-sorted by training position.

    The columns of ``docs`` come back unchanged, and a document that is only
    taken in part comes whole.  Both tables need a ``doc_id`` that no two rows
    share; number the rows first where the data has missing or repeated ids.
    ``position`` names a column to add, which holds each copy's training position.
    """
    copies = plan.select(F.col("doc_id").alias("_id"), F.explode("positions").alias("_at"))
    return (docs.select(F.struct("*").alias("_doc"))
            .join(copies, F.col("_doc.doc_id") == F.col("_id"))
            .orderBy("_at", "_doc.doc_id").select("_doc.*", *([F.col("_at").alias(position)] if position else [])))
