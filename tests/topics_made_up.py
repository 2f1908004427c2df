"""Topics that tests build from JSON values.  Their content is made up."""

import os


def forget_last_commit(checkpoint_dir):
    """Make a stream repeat its last batch, as after a stop just before the batch was committed."""
    commits = f"{checkpoint_dir}/commits"
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def messages(spark, values, start=0, ts="2024-05-06 00:00:00"):
    """A topic of messages built from JSON value strings."""
    rows = [(start + i, "raw", v, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, msg_key string, value string, ts string") \
        .selectExpr("msg_offset", "msg_key", "value", "cast(ts as timestamp) as ingest_ts")
