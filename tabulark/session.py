"""Session settings and shared-folder helpers.

Callers normally bring their own SparkSession. ``build_session`` gives the
settings the jobs are tuned for (AQE with skew handling, Arrow transfer, UTC
time zone). ``shared_dir`` returns the folder named by the cluster's
``spark.checkpoint.dir``; jobs that must cut lineage or keep streaming
progress write there, never to a machine-local folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TUNED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sized_settings(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2,
                   total_cores: int | None = None) -> dict[str, str]:
    """Partition sizing for an input of ``input_bytes``: file splits and the
    adaptive target of ``partition_bytes`` each, and a starting shuffle
    partition count of input / partition size (at least two waves of
    ``total_cores`` tasks), which adaptive execution then coalesces. At
    100 TB and 256 MB that is about 400,000 partitions of a size every
    executor can sort and aggregate without heavy spilling."""
    partitions = max(1, -(-input_bytes // partition_bytes))
    if total_cores:
        partitions = max(partitions, 2 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def build_session(master: str | None = None, app_name: str = "tabulark",
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for;
    with ``input_bytes`` the partition counts are sized for that volume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = sized_settings(input_bytes) if input_bytes else {}
    for key, value in {**TUNED_SETTINGS, **sizing, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


ROWS_PER_STATE = 500_000


@contextmanager
def sized_state(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Streaming queries first started inside keep their state in as many
    partitions as a stream of ``n_rows`` needs, at least one per core. Each
    partition writes files of its own in every micro-batch, so a small stream
    with many of them mostly waits for files. A restarted query keeps the
    number it began with."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_STATE)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def open_partitions(spark: SparkSession, n_files: int) -> Iterator[None]:
    """Partitioned tables written inside keep up to ``n_files`` files open per
    task. With none, Spark sorts all rows of a task by partition before it writes
    the first one, so wide rows fill the task's memory and spill."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, n_files)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, read from the session.

    A session on a single machine gets a temporary folder if it names none. On
    a cluster that raises: results that must survive lost executors need a
    shared filesystem, and a guess would land on one machine's local disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabulark-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Point the context's checkpoint folder (used by iterative jobs to cut
    lineage) at :func:`shared_dir`."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
