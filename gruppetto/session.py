"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution (coalescing,
# skew splitting, runtime broadcast choice), no web UI, and a disk-backed
# state store for the streams.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The only Python stage is the page pass, whose rows are whole web pages;
    # small Arrow batches keep a batch of large pages well inside memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (distinct users seen, counts per group) can outgrow
    # executor memory, so it lives in RocksDB on local disk with changelogs in
    # the checkpoint location.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "gruppetto",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, submit with ``spark-submit`` and leave ``master`` unset so
    the cluster's own master applies; pass e.g. ``local[8]`` for a local run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names a folder every executor can reach; jobs cut long
    lineages there.  Only in a local session without the setting (as in
    tests) is a fresh folder created and registered; on a cluster each machine
    would have its own, so a missing setting is an error there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gruppetto-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder
    and return a reader of that table, which cuts the lineage.

    Used for small inputs that several branches of one job read (the points
    ledger, the cleaned picks): without it each branch would recompute them
    from the raw tables, since column pruning gives every branch its own scan.
    Unlike ``checkpoint()`` this computes the input once, and later reads still
    prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1024) -> Iterator[None]:
    """Hand at most ``rows`` rows at once to Python workers in the jobs started inside.

    A batch is held several times over, by the JVM and by the worker, outside the heap; with whole
    documents Spark's default of 10,000 rows takes a good part of an executor's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if 0 < int(before) <= rows:
        yield
        return
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
