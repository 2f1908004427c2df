"""Removing lines that many documents share, such as menus, notices and license text.

A line counts by its key: without white space at its ends and with A-Z in lower
case.  Every document's distinct keys are hashed and counted over all documents;
only the keys found in several are kept.  Those are looked up again for each
line, which gives the positions that a document loses, and what stays is put
together in its old order.  Texts themselves move once, to meet their positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from newsflow.llm.staging import written

_BLANKS = " \t\n\x0b\x0c\r"
#: Stands for a missing id: such a row comes after all others.
_LAST = 2**63 - 1
_KEY = ("key_a", "key_b")


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case and nothing else changed; ``lower`` is quicker but may only see ASCII."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _keys(line: str) -> list[Column]:
    """Two independent 64-bit hashes of a line's key."""
    key = F.btrim(F.col(line), F.lit(_BLANKS))
    return [F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b")]


def _long_enough(line: str, min_chars: int) -> Column:
    return F.length(F.btrim(F.col(line), F.lit(_BLANKS))) >= min_chars


def lines_found_in_several(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """``key_a, key_b, first_id``: keys that at least ``min_documents`` rows of ``docs`` (``id, text``) hold.

    A row's keys are made distinct within the row, so counting rows counts documents.
    """
    lines = F.array_distinct(F.transform(F.split(_lower_ascii(F.col("text")), "\n", -1), lambda line: F.btrim(line, F.lit(_BLANKS))))
    return (docs.select("id", F.explode(lines).alias("line")).where(_long_enough("line", min_chars))
            .select("id", *_keys("line"))
            .groupBy(*_KEY).agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("first_id"))
            .where(F.col("documents") >= min_documents).drop("documents"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Drop every line whose key stands in ``min_documents`` documents or more, but for the first of them.

    The first is the one with the smallest ``doc_id``; it keeps all its lines
    with that key.  Keys of fewer than ``min_chars`` characters are never
    dropped.  Adds ``n_lines`` (before dropping), ``n_dropped`` and
    ``clean_text``; the text is dropped, other columns stay.

    A null text is one empty line, as is an empty one.  Each row counts as a
    document.  Rows with equal ids don't take lines from each other, and rows
    without an id come after all others.
    """
    own = F.struct(*(F.col(name) for name in docs.columns if name not in ("text", "n_lines", "n_dropped", "clean_text")))
    rows = docs.select(own.alias("own"), F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    repeated = written(lines_found_in_several(rows, min_chars, min_documents), "repeated-lines")
    # Rows are told apart by id and text: rows that are equal in both lose the same lines.
    marked = rows.withColumn("mark", F.xxhash64("text"))
    places = (marked.select("id", "mark", F.posexplode(F.split(_lower_ascii(F.col("text")), "\n", -1)).alias("at", "line"))
              .where(_long_enough("line", min_chars)).select("id", "mark", "at", *_keys("line")))
    # One key may be a large share of all lines.  The other side has it once, so its part of the join can be split.
    dropped = (places.join(repeated, list(_KEY)).where("first_id < id")
               .groupBy("id", "mark").agg(F.collect_set("at").alias("dropped")))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    # Binding the lines to a variable splits a text once, not once for each line.
    joined = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda at: all_lines[at]), "\n"))[0]
    added = F.struct(F.size(lines).cast("long").alias("n_lines"),
                     F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                     F.when(F.col("dropped").isNull(), F.col("text")).otherwise(joined).alias("clean_text"))
    return (marked.join(dropped, ["id", "mark"], "left")
            .select("own", added.alias("added")).select("own.*", "added.*"))
