"""The operators of this package with production settings, over a folder of landed tables.

Every job is a function ``(spark, base_dir)`` that reads whole tables and
returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from newsflow.llm.fingerprints import likeness, with_fingerprint
from newsflow.llm.language import fit_languages, with_language
from newsflow.llm.line_quality import clean_lines
from newsflow.llm.mixing import plan_mix
from newsflow.llm.near_duplicates import near_duplicates
from newsflow.llm.neighbours import in_ordered_blocks
from newsflow.llm.packing import pack, token_pieces
from newsflow.llm.passages import without_repeated_bytes, without_repeated_words
from newsflow.llm.repeated_lines import without_repeated_lines
from newsflow.llm.staging import written
from newsflow.llm.token_alignment import align_tokens, default_pieces
from newsflow.llm.token_counts import count_tokens
from newsflow.llm.tokens import default_tokenizer
from newsflow.llm.url_trust import judge_urls
from newsflow.llm.vector_codes import codebooks_digest, compress_vectors
from newsflow.llm.words import word_count
from newsflow.sources.tables import read_table

#: Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (5, 2, 1)
#: URL rules: hosts with a path prefix, and what they say.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))


def curriculum(sources: DataFrame) -> DataFrame:
    """A weight schedule for each ``source``: heavy sources fade out, light ones come in.

    Each schedule's area is the source's weight, so the totals are those of constant weights.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    lean = F.when(weight == max(SOURCE_WEIGHTS), 0.5).otherwise(-0.5)
    knots = F.array(F.struct(F.lit(0.0).alias("at"), (weight * (1 + lean)).cast("double").alias("weight")),
                    F.struct(F.lit(1.0).alias("at"), (weight * (1 - lean)).cast("double").alias("weight")))
    return sources.select("source").distinct().select("source", knots.alias("knots")).select("source", F.inline("knots"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words; no source gives more than twice its size.

    Documents stand in the order in which training first comes to them; those that it leaves out are last.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return (plan_mix(docs, curriculum(docs), share=1.5, max_repeats=2.0)
            .select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document, and the same document with its last quarter overwritten.

    The overwriting text is the beginning of the next document.  ``near_edited``
    is the likeness to the overwritten text, ``near_next`` that to the next document.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("block").orderBy("guest", "doc_id")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
                      F.substring("next_text", F.lit(1), quarter))
    rows = (with_fingerprint(in_ordered_blocks(docs, "doc_id"))
            .withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("next_text", F.lead("text").over(order))
            .withColumn("next_fingerprint", F.lead("fingerprint").over(order))
            .where(~F.col("guest"))
            .select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited")))
    return (with_fingerprint(rows, "edited", "edited_fingerprint")
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024."""
    docs = read_table(spark, base_dir, "documents")
    return pack(token_pieces(docs, default_tokenizer(), length=1024), capacity=1024)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language, learning from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    return (with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every document's tokens, and mark those over 1,024."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, default_tokenizer()).withColumn("over_limit", F.col("n_tokens") > 1024)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page, by rule or by its host's links."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return judge_urls(pages, rules).drop("url")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share 80% of their distinct word pairs."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, width=2, percent=80)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("clean_text", r"[\x20\x09-\x0D]+", " "))
    return (without_repeated_words(docs, words=50)
            .select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove strings of 50 bytes and more that an earlier document has."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (without_repeated_bytes(docs, length=50)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("clean_bytes", 256).alias("kept_sha256")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by its lines, after a check of its length and repetition."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (clean_lines(docs)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept")))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines of ten characters and more that an earlier document has."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (without_repeated_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256")))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code every embedding by its sixteen parts, with its own error and that of its label."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = compress_vectors(vectors, parts=16, entries=64, rounds=2, scale=256)
    coded = written(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align every document's tokens of a byte-level and a piece vocabulary."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    return (align_tokens(docs, default_tokenizer(), default_pieces(), groups=digest)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")))
