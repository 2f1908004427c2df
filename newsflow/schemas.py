"""Fixed schemas of the news data model.

Messages on the topics are schemaless JSON; these types are what the jobs
read them as.  The raw and parsed article differ only in ``content``: a raw
snippet string on the raw topic, a list of paragraphs on the parsed topic.
"""

from pyspark.sql import types as T

SOURCE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

# The eight article fields in the order they travel on the topics.
ARTICLE_FIELDS = ("source", "author", "title", "description", "url",
                  "urlToImage", "publishedAt", "content")
# The keys a strict article may carry, at top level and inside source.
ALLOWED_KEYS = ARTICLE_FIELDS
ALLOWED_SOURCE_KEYS = ("id", "name")


def article_schema(content_type: T.DataType) -> T.StructType:
    return T.StructType(
        [T.StructField("source", SOURCE)]
        + [T.StructField(name, T.StringType())
           for name in ("author", "title", "description", "url", "urlToImage", "publishedAt")]
        + [T.StructField("content", content_type)])


RAW_ARTICLE = article_schema(T.StringType())
PARSED_ARTICLE = article_schema(T.ArrayType(T.StringType()))

FEED_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("publisher_id", T.StringType()),
    T.StructField("request_language", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_results", T.IntegerType()),
    T.StructField("articles", T.ArrayType(RAW_ARTICLE)),
])

TOPIC_MESSAGE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

STORED_ARTICLE = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("source", SOURCE),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.TimestampType()),
    T.StructField("content", T.ArrayType(T.StringType())),
    T.StructField("label", T.StringType()),
    T.StructField("published_date", T.DateType()),
])
STORE_COLUMNS = tuple(f.name for f in STORED_ARTICLE.fields)

WEB_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

RECOMMENDATION = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
])
