"""newsflow: a Spark-native news analytics engine.

Articles arrive as JSON messages on a raw topic, are de-duplicated by title,
joined to their crawled pages, reduced to body paragraphs, labelled with a
topic model and stored in a Parquet article store that can be listed,
searched and mined for recommendations and trending words.  Every step is a
DataFrame (or Structured Streaming) transformation, so the same code runs on
a laptop and on a large cluster.
"""

__all__ = ["session", "schemas"]
