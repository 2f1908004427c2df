"""Strict schema validation of article messages.

Checks run in a fixed order and the first failure is the reason:
``malformed`` (not one complete JSON object), ``undeclared_field`` (a key
outside the article's eight fields at top level, or outside id and name in
``source``; key case matters) and ``bad_published_at`` (a publication time
that is neither null nor a valid ISO-8601 time with a zone).  Missing or null
fields are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newsflow.functions.jsoncodec import is_complete_object
from newsflow.functions.timefmt import parse_published_at
from newsflow.schemas import ALLOWED_KEYS, ALLOWED_SOURCE_KEYS

MALFORMED = "malformed"
UNDECLARED_FIELD = "undeclared_field"
BAD_PUBLISHED_AT = "bad_published_at"


def _extra_keys(keys, allowed):
    return F.size(F.array_except(F.coalesce(keys, F.array().cast("array<string>")),
                                 F.array(*[F.lit(k) for k in allowed]))) > 0


def validate(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``valid`` and ``reason`` to every message."""
    value = F.col(value_col)
    top_keys = F.json_object_keys(value)
    source_keys = F.json_object_keys(F.get_json_object(value, "$.source"))
    published = F.get_json_object(value, "$.publishedAt")
    reason = (F.when(~is_complete_object(value), F.lit(MALFORMED))
              .when(_extra_keys(top_keys, ALLOWED_KEYS) | _extra_keys(source_keys, ALLOWED_SOURCE_KEYS),
                    F.lit(UNDECLARED_FIELD))
              .when(published.isNotNull() & parse_published_at(published).isNull(),
                    F.lit(BAD_PUBLISHED_AT)))
    return messages.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
