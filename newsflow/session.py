"""Session helpers shared by batch jobs, streaming jobs and tests."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "newsflow",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    All times are UTC; adaptive query execution coalesces small shuffles and
    splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: publication dates and window
    boundaries are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


@contextmanager
def with_setting(spark: SparkSession, name: str, value):
    """Queries started within keep ``value`` for the setting ``name``; it is put back afterwards."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (a path
    every executor can reach).  Only when it is unset, as in a local test
    session, is one chosen under the system temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        import tempfile
        root = os.path.join(tempfile.gettempdir(), "newsflow-checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that run Python on executors (HTML extraction, sketches, model
    projection) call this first.  The package is zipped once per application
    into the shared checkpoint folder and added with ``addPyFile``; a cluster
    that installs the package on its workers simply gets a redundant copy.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import io
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = scratch_path(spark, "pyfiles")
    if target.startswith("file:"):
        target = target[len("file:"):]
    if "://" in target:
        # a remote shared folder: write through the JVM's Hadoop filesystem
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(target + "/newsflow.zip")
        fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
        out = fs.create(hpath, True)
        out.write(bytearray(buf.getvalue()))
        out.close()
        sc.addPyFile(target + "/newsflow.zip")
    else:
        os.makedirs(target, exist_ok=True)
        path = os.path.join(target, "newsflow.zip")
        with open(path, "wb") as fh:
            fh.write(buf.getvalue())
        sc.addPyFile(path)
    _SHIPPED.add(app)
