"""Session helpers: UTC time, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side we are willing to broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def use_utc(spark: SparkSession) -> None:
    """Event times, windows and month keys are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no setting, a fresh temporary folder is created and
    registered; on a cluster the setting is required, since executors must all
    see the same folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="gapmap-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/gapmap/{job}-{uuid.uuid4().hex[:12]}"


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes as stored, so rows in memory can be several times larger)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is within ``limit``.

    Otherwise the join stays a shuffle join, where adaptive execution can split
    skewed partitions.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the scan ``df`` over the cluster when it is too small to give every core a split.

    Costly per-row work (text scoring) on a small file would otherwise run in
    one task.  A large input already has many splits and is left unchanged,
    so no shuffle is added at scale.  The size comes from the plan, so no job
    runs; call this on a scan, before any join.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return df.repartition(target) if estimated_bytes(df) < target * split else df


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, in any file system that Spark reads."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(files.exists(hpath) and files.getFileStatus(hpath).isDirectory())


_CONF_LOCK = threading.Lock()


@contextmanager
def partition_values_as_text(spark: SparkSession) -> Iterator[None]:
    """Read partition folder values as strings while the block runs (one thread at a time)."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    with _CONF_LOCK:
        previous = spark.conf.get(key)
        spark.conf.set(key, "false")
        try:
            yield
        finally:
            spark.conf.set(key, previous)


def run_concurrently(tasks: Iterable, fn: Callable, workers: int = 3) -> list:
    """``[fn(t) for t in tasks]`` with a few Spark jobs in flight at once; order is kept.

    Independent jobs (one per entity, one per k) are submitted from driver
    threads so small ones do not leave the cluster idle.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(fn, tasks))
