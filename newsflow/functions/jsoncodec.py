"""Column expressions that decode and encode article JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from newsflow.schemas import PARSED_ARTICLE, RAW_ARTICLE


def is_complete_object(value: Column) -> Column:
    """True when ``value`` is exactly one complete JSON object.

    ``json_object_keys`` is null for truncated text, arrays, scalars and
    ``null``.  It ignores what follows the object, so the value must also be
    the single element of an array built around it, and it allows single
    quotes, which the stricter variant parser does not.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return (F.json_object_keys(value).isNotNull() & F.coalesce(alone, F.lit(False))
            & F.try_parse_json(value).isNotNull())


def decode_article(value: Column, content_type: T.DataType = T.StringType()) -> Column:
    """Decode a message value into the article struct.

    Keys are matched by exact name; missing keys give null and extra keys are
    ignored.  A field of the wrong JSON type (for example a string where
    ``source`` should be an object) is null on its own, without touching the
    other fields.  Non-object values give a null struct.
    """
    schema = RAW_ARTICLE if isinstance(content_type, T.StringType) else PARSED_ARTICLE
    parsed = F.from_json(value, schema)
    return F.when(is_complete_object(value), parsed)


def decode_fields(df, value_col: str = "value", content_type: T.DataType = T.StringType(),
                  flag: str | None = "decoded"):
    """Add the eight article fields (and optionally a decoded flag) to ``df``."""
    art = decode_article(F.col(value_col), content_type)
    out = df.withColumn("_article", art)
    if flag:
        out = out.withColumn(flag, F.col("_article").isNotNull())
    fields = [F.col(f"_article.{name}").alias(name) for name in
              ("source", "author", "title", "description", "url", "urlToImage", "publishedAt", "content")]
    return out.select("*", *fields).drop("_article")


def encode_json(struct_col: Column) -> Column:
    """Encode a struct as a JSON object that keeps null fields as ``null``."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})

