"""From crawled documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before it kept.  Its result is written and read again before the next begins,
so a failed run can go on from the last stage that ended.  All stages but the
last return the columns of ``documents``; the source mix adds ``position``, the
place in training that packing goes by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.llm.jobs import curriculum
from newsflow.llm.language import fit_languages, with_language, with_letters
from newsflow.llm.mixing import in_training_order, plan_mix
from newsflow.llm.near_duplicates import near_duplicates
from newsflow.llm.packing import pack, token_pieces
from newsflow.llm.passages import without_repeated_words
from newsflow.llm.staging import prepare_workers, release_shuffles, written
from newsflow.llm.tokens import default_tokenizer
from newsflow.llm.words import word_count
from newsflow.operators.ranking import with_global_position
from newsflow.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: each document with a number of its own, in the order of ``doc_id``, missing ids last.

    Ids that no two documents share are such numbers themselves.  Only where some
    are missing or repeated are the documents sorted and stored to number them.
    """
    unfit = docs.groupBy("doc_id").count().where(f"doc_id is null or doc_id = {2**63 - 1} or count > 1")  # the greatest number stands for a missing id
    if unfit.isEmpty():
        return docs.select(F.col("doc_id").alias("row"), F.struct("*").alias("doc"))
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_read"))
    return with_global_position(rows, [F.asc_nulls_last("doc.doc_id"), F.asc("_read")], "row").select("row", "doc")


def with_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no language, which have no text or no letters; fill in missing labels.

    Without any label there is nothing to learn from, so missing labels stay missing.
    """
    # the stages share their Python workers, which keep the memory that their largest batch took
    prepare_workers(spark, documents=500)
    model = fit_languages(docs.select("text", "lang"))
    if not model.languages:
        return with_letters(docs)
    judged = with_language(docs.select(F.struct("*").alias("doc"), "text"), model)
    kept = judged.where("score > 0")  # a label may itself be "und"
    return kept.select("doc.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the one with the smallest id."""
    release_shuffles(spark)
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), width=5, percent=80)
    copies = groups.where(~F.col("kept")).select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("doc.*")


def without_passages_seen_earlier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has; drop what has nothing left."""
    release_shuffles(spark)
    rows = numbered(docs)
    clean = (without_repeated_words(rows.select(F.col("row").alias("doc_id"), "doc.text"), words=50)
             .where("n_words = 0 or n_removed < n_words").select(F.col("doc_id").alias("row"), "clean_text"))
    rest = rows.select("row", *(f"doc.{name}" for name in docs.columns if name not in ("text", "n_chars")))
    return (clean.join(rest, "row")
            .withColumn("text", F.col("clean_text")).withColumn("n_chars", F.length("clean_text").cast("long"))
            .select(*docs.columns))


def mixed_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring sources to their weights and documents into training order; a document may come twice.

    The mix is planned on numbers, ids and sizes; texts only move to meet their positions.
    """
    release_shuffles(spark)
    rows = numbered(docs)
    # ids may have gaps; the mix goes by places without any
    sizes = with_global_position(rows.select("row", "doc.source", word_count("doc.text").alias("size")), [F.asc("row")], "place")
    plan = plan_mix(sizes.select(F.col("place").alias("doc_id"), "source", "size"), curriculum(docs), share=1.5, max_repeats=2.0)
    placed = plan.join(sizes.select("place", "row"), F.col("doc_id") == F.col("place")).select(F.col("row").alias("doc_id"), "positions")
    return in_training_order(rows.withColumnRenamed("row", "doc_id"), placed, "position").select("doc.*", "position")


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 1,024, numbered in training order."""
    release_shuffles(spark)
    pieces = token_pieces(docs, default_tokenizer(), length=1024, order="position")
    return pack(pieces, capacity=1024, order="position").drop("position")


STAGES = [
    ("language", with_known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_passages_seen_earlier),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of landed tables."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
