"""Spark session defaults and the shared scratch location.

Jobs that materialise intermediate tables (stage tables, key sets, lake folders) write
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting points at
shared storage; jobs read it and never substitute a machine-local folder. Only when it
is unset (a local session, a test) does :func:`scratch_root` create one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume: UTC session time
    zone, adaptive execution with skew-join splitting, Arrow transfer, no web UI."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """Folder for intermediate tables. Uses ``spark.checkpoint.dir``; when the session has
    none (local runs and tests only) a fresh local folder is created and registered."""
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="kestrel-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the scratch root for one run's output ``name``."""
    root = scratch_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if (block := _scratch_of_block.get()) is not None:
        block.append(path)
    return path


@contextmanager
def hinted_broadcasts_only(spark: SparkSession) -> Iterator[None]:
    """Inside the block Spark broadcasts only tables with a broadcast hint, for work that joins many large
    tables and repeats. Spark estimates sizes from compressed files, so it also picks tables that are many times
    larger than its threshold, and the driver holds each of them whole."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


_scratch_of_block: ContextVar[list[str] | None] = ContextVar("scratch_of_block", default=None)


@contextmanager
def released_scratch(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables at the scratch paths that are handed out inside the block once it ends, for
    work that repeats, such as the batches of a stream. Results must be written by then."""
    paths: list[str] = []
    token = _scratch_of_block.set(paths)
    try:
        yield
    finally:
        _scratch_of_block.reset(token)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
