"""Jobs over the raw topic: fingerprints, de-duplication, pages, extraction
and message validation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.functions.hashing import title_md5
from newsflow.functions.timefmt import parse_published_at as parse_ts
from newsflow.operators import dedup, extract, pages, sketches, validate
from newsflow.plans.common import raw_messages
from newsflow.session import scratch_path
from newsflow.sources import fs
from newsflow.sources.tables import read_table
from newsflow.sources.topics import decode_raw, distinct_messages


def title_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw message's title and its MD5 fingerprint."""
    return raw_messages(spark, base_dir).select(
        "msg_offset", "title", title_md5(F.col("title")).alias("title_md5"))


def _raw_with_copies(spark, base_dir):
    """The raw topic decoded without first dropping repeated offsets: for
    first-arrival and distinct-count results copies change nothing, so the
    shuffle on the offset is skipped."""
    return decode_raw(read_table(spark, base_dir, "raw_news"))


def dedup_titles(spark: SparkSession, base_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """The first arrival of every exact title on the raw topic.

    Messages without a title can't be compared; they are written to the new
    table ``rejects_dir`` with their offset, reason and value."""
    messages = _raw_with_copies(spark, base_dir)
    dedup.null_title_rejects(messages).distinct().write.parquet(rejects_dir or scratch_path(spark, "untitled"))
    return dedup.dedup_titles(messages)


def dedup_incremental(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """First arrivals whose title was never seen, recorded as seen.

    The seen set is ``title_seen`` plus every earlier run's output under
    ``state_dir``: the output rows *are* the new hashes, so one write commits
    both, and a rerun finds every hash already seen."""
    state_dir = state_dir or scratch_path(spark, "dedup-incremental")
    return dedup.incremental_run(spark, dedup.dedup_titles(_raw_with_copies(spark, base_dir)),
                                 read_table(spark, base_dir, "title_seen"), state_dir)


def attach_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decodable raw message with the latest usable page of its URL."""
    msgs = raw_messages(spark, base_dir).where("decoded").select("msg_offset", "url")
    joined = pages.attach_pages(msgs, read_table(spark, base_dir, "web_pages"))
    return joined.select("msg_offset", "url", "page_id", "html")


def _page_rule(spark, base_dir, rule):
    publisher, kind, param = next(r for r in extract.DEFAULT_RULES if r[1] == rule)
    return extract.extract_pages(read_table(spark, base_dir, "web_pages"), kind, param)


def extract_container(spark: SparkSession, base_dir: str) -> DataFrame:
    """Container rule over every fetched page."""
    return _page_rule(spark, base_dir, "container").select("page_id", "content", "error")


def extract_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-class rule over every fetched page."""
    return _page_rule(spark, base_dir, "exact_class").select("page_id", "content")


def extract_lead_then_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lead-then-plain rule over every fetched page."""
    return _page_rule(spark, base_dir, "lead_then_plain").select("page_id", "content")


def _with_pages(spark, base_dir, msgs):
    articles = msgs.select("msg_offset", F.col("source.id").alias("source_id"), "url")
    return pages.attach_pages(articles, read_table(spark, base_dir, "web_pages"))


def extract_by_source(spark: SparkSession, base_dir: str, rules=extract.DEFAULT_RULES) -> DataFrame:
    """Each decodable raw message's body paragraphs by its publisher's rule."""
    msgs = raw_messages(spark, base_dir).where("decoded")
    out = extract.extract_by_source(_with_pages(spark, base_dir, msgs), extract.rules_table(spark, rules))
    return out.select("msg_offset", "source_id", "content", "error")


def json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw messages decoded into article fields; undecodable values kept
    apart in ``corrupt``."""
    msgs = raw_messages(spark, base_dir)
    return msgs.select("msg_offset", "source", "author", "title", "description", "url",
                       "urlToImage", "publishedAt", "content",
                       F.when(~F.col("decoded"), F.col("value")).alias("corrupt"))


def raw_topic_replay(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The raw topic decoded, from its earliest offset to its end.

    With the ``state_dir`` of an earlier run it goes on after the last offset
    read.  Each run's rows are one table under ``state_dir``, and the greatest
    offset there is where the next run begins, so a single write commits both."""
    state_dir = state_dir or scratch_path(spark, "raw-replay")
    topic = read_table(spark, base_dir, "raw_news")
    if fs.has_data(spark, state_dir):
        last = spark.read.schema("msg_offset bigint").parquet(state_dir).agg(F.max("msg_offset")).first()[0]
        topic = topic.where(F.col("msg_offset") > F.lit(-1 if last is None else last))
    decoded = decode_raw(distinct_messages(topic)).select(
        "msg_offset", "ingest_ts", "decoded", "source", "author", "title", "description",
        "url", "urlToImage", "publishedAt", "content")
    target = f"{state_dir.rstrip('/')}/run={uuid.uuid4().hex}"
    decoded.write.parquet(target)
    return spark.read.schema(decoded.schema).parquet(target)


def parse_published_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication times of decodable raw messages, parsed to UTC."""
    return (raw_messages(spark, base_dir).where("decoded")
            .select("msg_offset", F.col("publishedAt").alias("published_raw"),
                    parse_ts(F.col("publishedAt")).alias("published_at")))


def schema_validate(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every raw message checked against the strict article schema.

    Valid messages go to the new table ``work_dir/valid``, the others to
    ``work_dir/rejects`` with their reason; the result lists both."""
    work_dir = work_dir or scratch_path(spark, "validated")
    checked = validate.validate(distinct_messages(read_table(spark, base_dir, "raw_news")))
    valid = checked.where("valid").drop("valid", "reason")
    rejects = checked.where("not valid").select("msg_offset", "value", "reason")
    valid.write.parquet(f"{work_dir}/valid")
    rejects.write.parquet(f"{work_dir}/rejects")
    passed = spark.read.schema(valid.schema).parquet(f"{work_dir}/valid")
    failed = spark.read.schema(rejects.schema).parquet(f"{work_dir}/rejects")
    return (passed.select("msg_offset", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
            .unionByName(failed.select("msg_offset", F.lit(False).alias("valid"), "reason")))


def distinct_titles_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct exact titles."""
    titles = _raw_with_copies(spark, base_dir).where(F.col("title").isNotNull())
    return sketches.distinct_estimate(titles, "title")


# DuckDB statements of the same results, over the tables as views.
_DECODED_RAW_SQL = """
    SELECT msg_offset, ingest_ts, value,
           CASE WHEN json_valid(value) THEN json_extract_string(value, '$.title') END AS title
    FROM (SELECT DISTINCT msg_offset, value, ingest_ts FROM raw_news)
    WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
"""

DEDUP_TITLES_SQL = f"""
    SELECT md5(title) AS title_md5, title, min(msg_offset) AS msg_offset,
           arg_min(ingest_ts, msg_offset) AS ingest_ts
    FROM ({_DECODED_RAW_SQL}) WHERE title IS NOT NULL GROUP BY title
"""

DEDUP_INCREMENTAL_SQL = f"""
    SELECT * FROM ({DEDUP_TITLES_SQL}) WHERE title_md5 NOT IN (SELECT title_md5 FROM title_seen)
"""

TITLE_FINGERPRINT_SQL = """
    SELECT msg_offset,
           CASE WHEN (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
                THEN json_extract_string(value, '$.title') END AS title,
           md5(CASE WHEN (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
                THEN json_extract_string(value, '$.title') END) AS title_md5
    FROM (SELECT DISTINCT msg_offset, value FROM raw_news)
"""
