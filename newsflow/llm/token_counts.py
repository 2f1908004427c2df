"""Token counts of documents without tokenising them.

A byte-level tokenizer splits a text into pre-tokens and then merges bytes
within each, so a text has as many tokens as its pre-tokens have together.
Merging is the slow part, and pre-tokens repeat: each distinct one is counted
once, and documents only bring how often they hold which.

Frequent pre-tokens are looked up where the document is read.  The rest, which
grow with the corpus, are joined to their counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.staging import prepare_workers, written
from newsflow.llm.tokens import Encoder, read_tokenizer

_SPLIT = pa.struct([("known", pa.int64()),
                    ("rest", pa.list_(pa.struct([("piece", pa.string()), ("times", pa.int64())])))])


def count_tokens(docs: DataFrame, tokenizer: str, looked_up: int = 500_000, sample: int = 20_000) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every document, without its text.

    Counts are those of the ``tokenizers`` library for the whole text, without
    added special tokens.  A null text is empty: 0 bytes, 0 tokens.  Other
    columns stay, and equal rows stay separate rows.  ``looked_up`` bounds how
    many pre-tokens each worker keeps; they are the most frequent ones of about
    ``sample`` documents.  Which those are changes the speed, never a count.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer))

    def splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = Encoder(content.value).pieces
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(pieces_of(text.as_py())[0])
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                              pa.array(list(found.values()), pa.int64())], names=["piece", "times"])

    @arrow_udf("long")
    def n_tokens_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_each = Encoder(content.value).count_each
        for pieces in batches:
            yield pa.array(count_each(pieces.to_pylist()), pa.int64())

    share = min(sample / max(docs.count(), 1), 1.0)
    common = (docs.select("text").where("text is not null").sample(share, seed=1)
              .mapInArrow(splits, "piece string, times long")
              .groupBy("piece").agg(F.sum("times").alias("times")).where("times > 1")
              .orderBy(F.desc("times"), "piece").limit(looked_up)
              .select("piece", n_tokens_of("piece").alias("n")).toArrow())
    known = spark.sparkContext.broadcast(dict(zip(common["piece"].to_pylist(), common["n"].to_pylist())))

    @arrow_udf("struct<known:long,rest:array<struct<piece:string,times:long>>>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces_of, tokens_of = Encoder(content.value).pieces, known.value.get
        for texts in batches:
            rows = []
            for text in texts:
                pieces, total = pieces_of(text.as_py())
                rest = []
                for piece, tokens in zip(pieces, map(tokens_of, pieces)):
                    if tokens is None:
                        rest.append(piece)
                    else:
                        total += tokens
                rows.append({"known": total, "rest": [{"piece": p, "times": n} for p, n in Counter(rest).items()]})
            yield pa.array(rows, _SPLIT)

    columns = [name for name in docs.columns if name not in ("text", "n_bytes", "n_tokens")]
    text = F.coalesce("text", F.lit(""))
    parts = written(docs.select(*columns, F.octet_length(text).cast("long").alias("n_bytes"), split(text).alias("_split"))
                    .withColumn("_row", F.monotonically_increasing_id()), "token-frequencies")
    frequencies = parts.select("_row", F.inline("_split.rest"))
    counts = frequencies.select("piece").distinct().withColumn("n", n_tokens_of("piece"))
    added = (frequencies.join(counts, "piece").groupBy(F.col("_row").alias("_of"))
             .agg(F.sum(F.col("times") * F.col("n")).alias("_added")))
    return (parts.join(added, F.col("_row") == F.col("_of"), "left")
            .select(*columns, "n_bytes",
                    (F.col("_split.known") + F.coalesce("_added", F.lit(0))).alias("n_tokens")))
