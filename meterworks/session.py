"""Spark session construction and the shared work folder.

Jobs that materialise intermediate tables or run streams need a folder that
every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; it is only invented here for local sessions where
nothing is configured (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Lets Spark split a skewed join although a later step wanted its rows by the
# same key; that step then shuffles them again, already folded.
SPLIT_ALWAYS = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def build_session(
    master: str | None = None,
    app_name: str = "meterworks",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for these jobs.

    UTC session time so calendar dates are UTC dates, adaptive query
    execution for runtime coalescing and skew splitting, RocksDB streaming
    state, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        SPLIT_ALWAYS: "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (first deliveries, open windows, sessions) grows
        # with the feed; RocksDB keeps it off the JVM heap and checkpoints
        # only the changes of each micro-batch.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def split_skewed_joins(spark: SparkSession) -> None:
    """Make this session split a very active account's rows in every join with its account.

    Without it Spark leaves them in one task whenever the join is followed by
    a grouping, a window or another join by account.  A value that the caller
    has set stays.
    """
    if spark.conf.get(SPLIT_ALWAYS, None) in (None, "false") and not spark.sparkContext.getConf().contains(SPLIT_ALWAYS):
        spark.conf.set(SPLIT_ALWAYS, "true")


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  Only a local
    session without that setting gets a fresh folder of its own, which is
    then also registered as the RDD checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="meterworks-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-path of the shared folder for one job run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def session_settings(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set options (``spark_sql_...`` for ``spark.sql....``) for the jobs run inside."""
    names = {key.replace("_", "."): value for key, value in settings.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
