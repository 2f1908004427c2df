"""Hot words: token counts over sliding arrival-time windows.

An article's text is its paragraphs glued with no separator, split on single
spaces; tokens keep case and punctuation, empty tokens count, and a token is
dropped when its lower-case form is an English stop word.

Windows are 900 s long, slide every 6 s, are aligned to the epoch and
half-open ``[start, end)`` on ``ingest_ts``.  A message therefore lies in 150
windows.  Instead of copying every token 150 times, tokens are first counted
per 6 s pane (one partial + final hash aggregate); window counts follow from
the panes that enter and leave.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from newsflow.operators.ranking import with_global_position
from newsflow.functions.text import ENGLISH_STOP_WORDS, glue_paragraphs, is_stop_word, split_on_spaces
from newsflow.session import ship_package

WINDOW_SECONDS = 900
SLIDE_SECONDS = 6
SKIP = 10
TAKE = 40
_DAY_US = 86_400 * 1_000_000
_HOUR_US = 3_600 * 1_000_000


def words(decoded: DataFrame, stop_words=ENGLISH_STOP_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(msg_offset, pos, word, *keep)``: tokens of every message that has a
    paragraph array, with stop words removed (``stop_words=None`` keeps
    them).  ``pos`` is the 0-based position in the unfiltered token list."""
    text = glue_paragraphs(F.col("content"))
    tokens = (decoded.where(F.col("content").isNotNull())
              .select("msg_offset", *keep, F.posexplode(split_on_spaces(text)).alias("pos", "word")))
    if stop_words:
        tokens = tokens.where(~is_stop_word(F.col("word"), stop_words))
    return tokens


def word_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rank_words(counts: DataFrame) -> DataFrame:
    """Dense 1-based rank over all words: count descending, then word in
    code-point order, computed without gathering the words in one task."""
    order = [F.desc("count"), F.asc("word")]
    return (with_global_position(counts, order, "rank")
            .select(F.col("rank").cast("int").alias("rank"), "word", "count"))


def ranks_between(counts: DataFrame, skip: int = SKIP, take: int = TAKE) -> DataFrame:
    """Ranks ``skip + 1`` to ``skip + take`` of one ranking.  The top
    ``skip + take`` rows are taken first (a per-partition top-k merged on one
    task), so only that many rows are ever ranked together."""
    order = [F.desc("count"), F.asc("word")]
    top = counts.orderBy(*order).limit(skip + take)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > skip).select("rank", "word", "count")


def micros(ts):
    return F.unix_micros(ts)


def boundary_after(ts_col) -> "F.Column":
    """The first slide boundary strictly after a timestamp."""
    step = SLIDE_SECONDS * 1_000_000
    return F.timestamp_micros((F.floor(micros(ts_col) / step) + 1) * step)


def in_window(ts_col, window_end) -> "F.Column":
    start = window_end - F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    return (ts_col >= start) & (ts_col < window_end)


def pane_counts(tokens_with_ts: DataFrame, count: Column | None = None) -> DataFrame:
    """``(pane_start, word, count)`` per 6 s pane of ``ingest_ts``.  Rows that
    stand for several tokens need another ``count``."""
    step = SLIDE_SECONDS * 1_000_000
    pane = F.timestamp_micros(F.floor(micros(F.col("ingest_ts")) / step) * step)
    return tokens_with_ts.groupBy(pane.alias("pane_start"), "word").agg((F.count(F.lit(1)) if count is None else count).alias("count"))


def word_spans(panes: DataFrame) -> DataFrame:
    """``(word, first_end, next_end, count)``: how often each word occurs in the
    windows that end from ``first_end`` up to but not at ``next_end``.

    A pane's words enter the windows with the one that ends right after the
    pane, and leave them when the window is over.  Adding up what enters and
    leaves gives the counts, so a pane costs two rows, however many windows
    hold it.  Times are in microseconds.  A word's changes are added up day by
    day; a pane that reaches into the next day counts in both.
    """
    step, span = SLIDE_SECONDS * 1_000_000, WINDOW_SECONDS * 1_000_000
    pane = F.unix_micros("pane_start")
    day_start, day_end = F.col("day") * _DAY_US, (F.col("day") + 1) * _DAY_US
    held = panes.select("word", "count", (pane + step).alias("enters"), (pane + span + step).alias("leaves"))
    changes = (held.withColumn("day", F.explode(F.sequence(F.floor(F.col("enters") / _DAY_US),
                                                           F.floor((F.col("leaves") - 1) / _DAY_US))))
               .repartition("word", "day")  # serves the sums and the running counts alike
               .select("word", "day", F.inline(F.array(
                   F.struct(F.greatest("enters", day_start).alias("first_end"), F.col("count").alias("change")),
                   F.struct(F.col("leaves").alias("first_end"), (-F.col("count")).alias("change")))))
               .where(F.col("first_end") < day_end)
               .groupBy("word", "day", "first_end").agg(F.sum("change").alias("change")))
    in_day = Window.partitionBy("word", "day").orderBy("first_end")
    return (changes.withColumn("count", F.sum("change").over(in_day))
            .withColumn("next_end", F.coalesce(F.lead("first_end").over(in_day), day_end))
            .where("count > 0").select("word", "first_end", "next_end", "count"))


def sliding_counts(panes: DataFrame) -> DataFrame:
    """``(window_start, window_end, word, count)`` for every window that contains a pane."""
    step = SLIDE_SECONDS * 1_000_000
    ends = F.sequence(F.col("first_end"), F.col("next_end") - step, F.lit(step))
    return (word_spans(panes).select(F.explode(ends).alias("window_end"), "word", "count")
            .withColumn("window_end", F.timestamp_micros("window_end"))
            .select((F.col("window_end") - F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("window_start"),
                    "window_end", "word", "count"))


def latest_full_window(panes: DataFrame, upto: int) -> int | None:
    """The end of the latest window that has more than ``SKIP`` different words and ends by ``upto``, in microseconds."""
    changes = (word_spans(panes).select(F.inline(F.array(F.struct(F.col("first_end").alias("end"), F.lit(1).alias("change")),
                                                         F.struct(F.col("next_end").alias("end"), F.lit(-1).alias("change")))))
               .groupBy("end").agg(F.sum("change").alias("change")))
    # one row for each end at which words come or go: their number grows with time, not with the words
    words = changes.select("end", F.sum("change").over(Window.orderBy("end")).alias("words"),
                           F.lead("end").over(Window.orderBy("end")).alias("next_end"))
    step = SLIDE_SECONDS * 1_000_000
    last = F.least(F.col("next_end") - step, F.lit(upto))
    return words.where((F.col("words") > SKIP) & (F.col("end") <= upto)).agg(F.max(last)).first()[0]


def as_series(ranked: DataFrame) -> DataFrame:
    """``(window_end, labels, count)``: a window's ranking as two parallel
    arrays in rank order.  At most ``take`` entries per window are collected."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    return (ranked.groupBy("window_end").agg(entries.alias("_e"))
            .select("window_end", F.col("_e.word").alias("labels"), F.col("_e.count").alias("count")))


def batch_text(decoded: DataFrame, batch_seconds: int = 1) -> DataFrame:
    """``(batch_start, text)``: all paragraphs of all messages that arrived
    in the same epoch-aligned batch, glued in offset order with no separator.

    Paragraph text is kept per message until the final concatenation, which
    gathers one batch's messages (bounded by what arrives in one second)."""
    step = batch_seconds * 1_000_000
    batch = F.timestamp_micros(F.floor(micros(F.col("ingest_ts")) / step) * step)
    msgs = (decoded.where(F.col("content").isNotNull())
            .select(batch.alias("batch_start"), "msg_offset",
                    glue_paragraphs(F.col("content")).alias("text")))
    glued = F.sort_array(F.collect_list(F.struct("msg_offset", "text")))
    return (msgs.groupBy("batch_start").agg(glued.alias("_m"))
            .select("batch_start", F.array_join(F.col("_m.text"), "").alias("text")))


def panes_by_hour(panes: DataFrame) -> DataFrame:
    """``(hour, pane, word, count)``: every pane with each hour in which windows that hold it end.

    A pane lies in the windows of 900 s, so it comes once, or twice near the
    end of an hour.  ``pane`` is in microseconds.
    """
    step, span = SLIDE_SECONDS * 1_000_000, WINDOW_SECONDS * 1_000_000
    pane = F.unix_micros("pane_start")
    hours = F.sequence(F.floor((pane + step) / _HOUR_US), F.floor((pane + span) / _HOUR_US))
    return panes.select(F.explode(hours).alias("hour"), pane.alias("pane"), "word", "count")


def ranks_of_hour(hour: int, panes: pa.Table, skip: int = SKIP, take: int = TAKE) -> pa.Table:
    """Ranks ``skip + 1`` to ``skip + take`` of the windows that end within one hour.

    The window moves over the panes: what enters is added to the counts and
    what leaves is taken off.  A word's count and its place in the order of
    words make one number, so the greatest numbers are the first ranks.
    """
    step, span = SLIDE_SECONDS * 1_000_000, WINDOW_SECONDS * 1_000_000
    start, stop = hour * _HOUR_US, (hour + 1) * _HOUR_US
    coded = panes["word"].combine_chunks().dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary, order="descending")
    words, n = coded.dictionary.take(order), len(order)
    place = np.empty(n, np.int64)
    place[order.to_numpy()] = np.arange(n)
    pane = panes["pane"].to_numpy()
    by_pane = np.argsort(pane, kind="stable")
    word, change = place[coded.indices.to_numpy()][by_pane], panes["count"].to_numpy()[by_pane] * n
    times, firsts = np.unique(pane[by_pane], return_index=True)
    moves: dict[int, list] = {}
    for time, part in zip(times.tolist(), map(slice, firsts, [*firsts[1:], len(pane)])):
        moves.setdefault(max(time + step, start), []).append((part, 1))
        if time + span + step < stop:
            moves.setdefault(time + span + step, []).append((part, -1))
    keys, ends = np.arange(n), sorted(moves)
    found, held = [], []
    for end, next_end in zip(ends, [*ends[1:], stop]):
        for part, sign in moves[end]:
            keys[word[part]] += sign * change[part]
        top = np.sort(np.partition(keys, max(n - skip - take, 0))[-skip - take:])[::-1][skip:]
        top = top[top >= n]
        for window_end in range(end, next_end, step):
            found.append(top)
            held.append((window_end, len(top)))
    top = np.concatenate(found)
    window_ends, sizes = np.array(held).T
    rank = np.arange(len(top)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + skip + 1
    return pa.table({"end": np.repeat(window_ends, sizes), "rank": rank.astype(np.int32),
                     "word": words.take(pa.array(top % n)), "count": top // n})


def ranks_of_windows(panes: DataFrame) -> DataFrame:
    """``(window_end, rank, word, count)``: ranks 11 to 50 of every window that
    holds a pane.  The windows that end within one hour are ranked together; a
    task holds the words of that hour's panes."""
    ship_package(panes.sparkSession)

    def ranked(key: tuple, hour_panes: pa.Table) -> pa.Table:
        return ranks_of_hour(key[0].as_py(), hour_panes)

    return (panes_by_hour(panes).groupBy("hour").applyInArrow(ranked, "end long, rank int, word string, count long")
            .select(F.timestamp_micros("end").alias("window_end"), "rank", "word", "count"))
