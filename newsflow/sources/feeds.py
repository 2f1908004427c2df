"""Landed feed responses: one JSON object per poll of a publisher's feed,
each holding a list of raw articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from newsflow.functions.jsoncodec import is_complete_object
from newsflow.operators.ranking import with_global_position
from newsflow.schemas import FEED_RESPONSE

ARTICLE_COLUMNS = ("source", "author", "title", "description", "url", "urlToImage",
                   "publishedAt", "content")
_BROKEN = "_broken"


def parse_responses(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines ``(file, text)`` into ``(responses, unparsed)``.

    A line is a response if it is one complete JSON object whose fields have the
    declared types; fields that are missing are null.  Other lines are set aside as
    they came.  Blank lines are neither.
    """
    schema = T.StructType([*FEED_RESPONSE.fields, T.StructField(_BROKEN, T.StringType())])
    response = F.from_json("text", schema, {"columnNameOfCorruptRecord": _BROKEN})
    parsed = (lines.where(F.trim("text") != "")
              .withColumn("response", F.when(is_complete_object(F.col("text")), response)))
    fits = F.col("response").isNotNull() & F.col(f"response.{_BROKEN}").isNull()
    responses = parsed.where(fits).select(*[f"response.{name}" for name in FEED_RESPONSE.fieldNames()])
    return responses, parsed.where(~fits).select("file", "text")


def unnest(responses: DataFrame) -> DataFrame:
    """One row per article of every ok response: ``response_id``, 0-based
    ``pos``, the response's publisher and language, and the article fields
    unchanged.  Failed responses and empty lists yield nothing."""
    ok = responses.where((F.col("status") == "ok") & (F.size("articles") > 0))
    rows = ok.select("response_id", "publisher_id", "request_language", "fetched_at",
                     F.posexplode("articles").alias("pos", "a"))
    return rows.select("response_id", F.col("pos").cast("int").alias("pos"), "publisher_id",
                       "request_language", "fetched_at",
                       *[F.col(f"a.{c}").alias(c) for c in ARTICLE_COLUMNS])


def ingest(responses: DataFrame) -> DataFrame:
    """Unnested articles numbered in arrival order (``seq``: fetch time,
    then response id, then position; 1-based and gap-free)."""
    rows = unnest(responses)
    ordered = with_global_position(
        rows, [F.asc("fetched_at"), F.asc("response_id"), F.asc("pos")], "seq")
    return ordered.select("seq", "response_id", "pos", "publisher_id", "request_language",
                          "fetched_at", *ARTICLE_COLUMNS)
