"""Packing tokenised documents into training sequences of one length.

A document longer than a sequence is cut into full sequences and a rest, so
only the rests have to share.  Which lengths share a sequence is decided on the
histogram of lengths (:mod:`newsflow.llm.cutting_stock`).  Each pattern of
lengths is then used evenly from the beginning to the end of the order in which
pieces come, so that a sequence holds pieces from about the same time.  Tokens
never leave the task that made them: a piece is known by its position, length
and checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from newsflow.llm.cutting_stock import packing_plan
from newsflow.llm.staging import prepare_workers, written
from newsflow.llm.tokens import Encoder, read_tokenizer
from newsflow.operators.ranking import with_global_position

#: Piece lengths are planned in steps of this many tokens.  Finer steps pad less and plan longer.
STEP = 8


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0,
                 order: str | None = None) -> DataFrame:
    """Cut each document's tokens, ended by ``end_id``, into pieces of at most ``length``.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``, one row per
    piece; the checksum is over little-endian 32-bit ids.  A null text is
    empty, and so has one piece that holds ``end_id`` alone.  ``order`` names a
    number of each document that its pieces keep.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = Encoder(content.value).ids
        for batch in batches:
            rows, owners = [], []
            for owner, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                ids = np.concatenate([ids_of(text.as_py() or ""), end]).astype("<u4", copy=False)
                rows += [(doc_id, at, min(length, len(ids) - at), zlib.crc32(ids[at:at + length]), len(ids))
                         for at in range(0, len(ids), length)]
                owners += [owner] * (len(rows) - len(owners))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 5)),
                 *(column.take(pa.array(owners, pa.int64())) for column in batch.columns[2:])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", *batch.schema.names[2:]])

    kept = [F.col(order).cast("double")] if order else []
    return docs.select(F.col("doc_id").cast("long"), "text", *kept).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + (f", `{order}` double" if order else ""))


def pack(pieces: DataFrame, capacity: int = 1024, order: str | None = None) -> DataFrame:
    """Give every piece a sequence and its offset there.

    ``pieces`` needs a ``length`` between 1 and ``capacity``; its other columns
    stay, and equal rows are separate pieces.  ``capacity`` is a multiple of
    :data:`STEP`.  Adds ``sequence_id`` (dense from
    0) and ``offset``; the pieces of a sequence follow each other without gaps
    and are ``capacity`` long at most.  Sequences are numbered by the mean of
    their pieces' ``order``, a numeric column, or else by the order of the rows.
    """
    spark = pieces.sparkSession
    # stored first, as sorting reads its rows twice and tokens are costly
    stored = written(pieces.withColumn("_row", F.monotonically_increasing_id())
                     .withColumn("_bin", F.ceil(F.col("length") / STEP).cast("int"))
                     .withColumn("_when", F.col(order or "_row").cast("double")), "pieces")
    ranked = with_global_position(stored, [F.asc("_bin"), F.asc("_when"), F.asc("_row")], "_rank")
    histogram = {row["_bin"]: row["count"] for row in ranked.groupBy("_bin").count().collect()}
    patterns, sequences = [], 0
    for times, items in packing_plan(histogram, capacity // STEP):
        patterns.append((sequences, times, list(items.items())))
        sequences += times
    # one row: the patterns, each with its first sequence
    plan = spark.createDataFrame(
        [(patterns,)], "patterns array<struct<first:long,times:long,items:array<struct<_bin:int,each:int>>>>")
    pattern = F.element_at(F.filter("patterns", lambda p: p["first"] <= F.col("id")), -1)
    # The plan has as many slots of each length as there are pieces, so both have the same ranks.
    slots = (spark.range(sequences).crossJoin(F.broadcast(plan)).select("id", pattern.alias("_pattern"))
             .select("id", F.expr("(id - _pattern.first + 0.5D) / _pattern.times").alias("_due"), F.inline("_pattern.items"))
             .select("id", "_due", "_bin", F.explode(F.sequence(F.lit(1), "each")).alias("_item")))
    slots = with_global_position(slots, [F.asc("_bin"), F.asc("_due"), F.asc("id"), F.asc("_item")], "_rank")
    placed = written(ranked.join(slots.select("_rank", F.col("id").alias("_sequence")), "_rank")
                     .select(*pieces.columns, "_row", "_when", "_sequence"), "placed-pieces")
    means = placed.groupBy("_sequence").agg(F.avg("_when").alias("_mean"))
    numbers = (with_global_position(means, [F.asc("_mean"), F.asc("_sequence")], "_number")
               .select("_sequence", (F.col("_number") - 1).alias("sequence_id")))
    before = Window.partitionBy("_sequence").orderBy("_when", "_row").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(numbers, "_sequence")
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
            .select(*pieces.columns, "sequence_id", "offset"))
