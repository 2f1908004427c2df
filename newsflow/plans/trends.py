"""Hot-word jobs over the parsed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.operators import dedup, sketches, trends
from newsflow.plans.common import latest_ingest_micros, parsed_messages
from newsflow.plans.sql_shared import TOKENS_SQL
from newsflow.session import scratch_path
from newsflow.streaming.hot_words_stream import publish_snapshot, read_snapshot


def _window_end(spark, base_dir, window_end):
    """The window end as a column: the given timestamp, or the first slide
    boundary after the newest message (null for an empty topic)."""
    if window_end is not None:
        return F.lit(window_end).cast("timestamp")
    newest = latest_ingest_micros(spark, base_dir)
    if newest is None:
        return F.lit(None).cast("timestamp")
    step = trends.SLIDE_SECONDS * 1_000_000
    return F.timestamp_micros(F.lit((newest // step + 1) * step))


def split_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every parsed article, stop words kept."""
    return trends.words(parsed_messages(spark, base_dir), stop_words=None).select(
        "msg_offset", F.col("pos").cast("int").alias("pos"), "word")


def stopword_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every parsed article, English stop words removed."""
    return trends.words(parsed_messages(spark, base_dir)).select(
        "msg_offset", F.col("pos").cast("int").alias("pos"), "word")


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive count of every surviving token over the whole topic."""
    return trends.word_counts(trends.words(parsed_messages(spark, base_dir)))


def words_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All counted words with their rank, most frequent first."""
    return trends.rank_words(word_counts(spark, base_dir))


def hot_words(spark: SparkSession, base_dir: str, window_end=None) -> DataFrame:
    """Ranks 11 to 50 of one 15-minute window (default: the window ending at
    the first slide boundary after the newest message)."""
    end = _window_end(spark, base_dir, window_end)
    recent = parsed_messages(spark, base_dir).where(trends.in_window(F.col("ingest_ts"), end))
    return trends.ranks_between(trends.word_counts(trends.words(recent)))


def hot_words_series(spark: SparkSession, base_dir: str, window_end=None) -> DataFrame:
    """One window's hot words as the dashboard's parallel arrays."""
    end = _window_end(spark, base_dir, window_end)
    ranked = hot_words(spark, base_dir, window_end)
    return trends.as_series(ranked.withColumn("window_end", end))


def trailing_hot_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot words of the last 15 minutes, counting each title's first arrival
    only (re-published titles are dropped over the whole topic first)."""
    end = _window_end(spark, base_dir, None)
    firsts = dedup.keep_first_messages(parsed_messages(spark, base_dir))
    recent = firsts.where(trends.in_window(F.col("ingest_ts"), end))
    return trends.ranks_between(trends.word_counts(trends.words(recent)))


def batch_text_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The glued text of every one-second arrival batch."""
    return trends.batch_text(parsed_messages(spark, base_dir))


def sliding_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of every 15-minute window sliding every 6 seconds."""
    tokens = trends.words(parsed_messages(spark, base_dir), keep=("ingest_ts",))
    return trends.sliding_counts(trends.pane_counts(tokens))


def hot_words_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks 11 to 50 of every sliding window that holds data."""
    tokens = trends.words(parsed_messages(spark, base_dir), keep=("ingest_ts",))
    return trends.ranks_of_windows(trends.pane_counts(tokens))


def hot_words_snapshot(spark: SparkSession, base_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The dashboard's snapshot after every window's ranking was offered in
    order: the non-empty ranking with the greatest window end, published to
    ``snapshot_dir`` and read from there."""
    snapshot_dir = snapshot_dir or scratch_path(spark, "hot-words-snapshot")
    series = trends.as_series(hot_words_history(spark, base_dir))
    publish_snapshot(series.orderBy(F.desc("window_end")).limit(1), snapshot_dir)
    return read_snapshot(spark, snapshot_dir)


def approx_hot_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter words of the whole topic from a mergeable bounded-memory
    summary."""
    return sketches.heavy_hitters(trends.words(parsed_messages(spark, base_dir)).select("word"))


# DuckDB statements of the same results, over the tables as views.

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"

_WINDOW_END_SQL = """(SELECT make_timestamp(CAST((floor(epoch_us(max(ingest_ts)) / 6000000) + 1) * 6000000 AS BIGINT))
                     FROM parsed_news)"""

HOT_WORDS_SQL = f"""
    WITH e AS (SELECT {_WINDOW_END_SQL} AS window_end),
    c AS (SELECT word, count(*) AS count FROM ({TOKENS_SQL}) t, e
          WHERE t.ingest_ts >= e.window_end - INTERVAL 900 SECOND AND t.ingest_ts < e.window_end
          GROUP BY word),
    r AS (SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM c)
    SELECT CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank BETWEEN 11 AND 50
"""

TRAILING_HOT_WORDS_SQL = f"""
    WITH e AS (SELECT {_WINDOW_END_SQL} AS window_end),
    firsts AS (SELECT min(msg_offset) AS msg_offset
               FROM (SELECT DISTINCT msg_offset, value FROM parsed_news)
               WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
                 AND json_extract_string(value, '$.title') IS NOT NULL
               GROUP BY json_extract_string(value, '$.title')),
    c AS (SELECT word, count(*) AS count FROM ({TOKENS_SQL}) t, e
          WHERE t.msg_offset IN (SELECT msg_offset FROM firsts)
            AND t.ingest_ts >= e.window_end - INTERVAL 900 SECOND AND t.ingest_ts < e.window_end
          GROUP BY word),
    r AS (SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM c)
    SELECT CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank BETWEEN 11 AND 50
"""
