"""Title de-duplication.

An article is new when no earlier message carried exactly the same title.
"Earlier" is arrival order (``msg_offset``).  Titles compare byte for byte:
case, white space and Unicode form all matter, and the publisher does not.

One headline can be a large share of the topic, so first arrivals are found
with a hash aggregate (``min`` / ``min_by``), which pre-aggregates every
partition before the shuffle; a hot title then costs one row per partition,
not one task holding all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newsflow.functions.hashing import title_md5


def first_arrivals(articles: DataFrame, key: str = "title", order: str = "msg_offset",
                   carry: tuple[str, ...] = ("ingest_ts",)) -> DataFrame:
    """One row per distinct non-null ``key``: the lowest ``order`` and the
    ``carry`` columns of that row.  Carried columns must be fixed-width
    (numbers, timestamps) to keep the aggregate hash-based."""
    aggs = [F.min(order).alias(order)] + [F.min_by(c, order).alias(c) for c in carry]
    return (articles.where(F.col(key).isNotNull())
            .groupBy(key).agg(*aggs))


def dedup_titles(decoded: DataFrame) -> DataFrame:
    """``(title_md5, title, msg_offset, ingest_ts)``: the first arrival of
    every exact title among decoded messages."""
    firsts = first_arrivals(decoded.where("decoded"))
    return firsts.select(title_md5(F.col("title")).alias("title_md5"), "title",
                         "msg_offset", "ingest_ts")


def keep_first_messages(decoded: DataFrame) -> DataFrame:
    """The full rows of the first arrival of each title (a semi join of the
    messages with their first offsets).  Rows with a null title are dropped."""
    firsts = first_arrivals(decoded.where("decoded"), carry=()).select("msg_offset")
    return decoded.join(firsts, "msg_offset", "left_semi")


def copies_per_slot(decoded: DataFrame, slot_seconds: int) -> DataFrame:
    """``(title, slot, msg_offset, ingest_ts, last_ts)``: each title's first
    arrival and latest time in every slot of ``slot_seconds``."""
    slot = F.expr(f"unix_micros(ingest_ts) div {slot_seconds * 1_000_000}L")
    return (decoded.where(F.col("decoded") & F.col("title").isNotNull()).withColumn("slot", slot)
            .groupBy("title", "slot")
            .agg(F.min("msg_offset").alias("msg_offset"), F.min_by("ingest_ts", "msg_offset").alias("ingest_ts"),
                 F.max("ingest_ts").alias("last_ts")))


def outside_delay(copies: DataFrame, earlier: DataFrame, known: DataFrame, delay_seconds: int) -> DataFrame:
    """The first arrivals among ``copies`` (see ``copies_per_slot``, slots as
    long as the delay) that follow no copy within the delay.  ``earlier`` holds
    slots already handled, ``known`` those and ``copies`` together."""
    before = known.groupBy("title", (F.col("slot") + 1).alias("slot")).agg(F.max("last_ts").alias("before_ts"))
    gap = F.unix_micros("ingest_ts") - F.unix_micros("before_ts")
    return (copies.join(earlier.select("title", "slot"), ["title", "slot"], "left_anti")
            .join(before, ["title", "slot"], "left")
            .where(F.col("before_ts").isNull() | (gap > delay_seconds * 1_000_000))
            .select(title_md5(F.col("title")).alias("title_md5"), "title", "msg_offset", "ingest_ts"))


def null_title_rejects(decoded: DataFrame) -> DataFrame:
    """Decoded messages that cannot be de-duplicated because they carry no
    title; they are reported, not silently dropped."""
    return (decoded.where(F.col("decoded") & F.col("title").isNull())
            .select("msg_offset", F.lit("no_title").alias("reason"), "value"))


def drop_seen(firsts: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove titles whose hash is already in the seen set (anti join on the
    hash; the seen set is shuffled by hash like the articles, so neither
    side has to fit in memory)."""
    return firsts.join(seen.select("title_md5"), "title_md5", "left_anti")


def incremental_run(spark, firsts: DataFrame, seen: DataFrame, state_dir: str) -> DataFrame:
    """One incremental dedup run against a seen set kept under ``state_dir``.

    Every run writes its new first arrivals as ``state_dir/run=<id>``; the
    seen set is the given ``seen`` table plus all committed runs.  Because
    the output rows are exactly the new hashes, a single write commits the
    output and the seen-set update together, and a rerun after a stop finds
    every earlier hash already recorded."""
    import uuid

    from newsflow.sources import fs

    seen_all = seen.select("title_md5")
    if fs.has_data(spark, state_dir):
        seen_all = seen_all.unionByName(spark.read.parquet(state_dir).select("title_md5"))
    new = drop_seen(firsts, seen_all)
    target = f"{state_dir.rstrip('/')}/run={uuid.uuid4().hex}"
    new.write.mode("errorifexists").parquet(target)
    return spark.read.schema(new.schema).parquet(target)
