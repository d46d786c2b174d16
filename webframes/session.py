"""Session and scratch-space helpers.

Jobs that cut lineage or store intermediate rounds write under the shared
folder named by ``spark.checkpoint.dir``.  A cluster must name one; only a
local session without it gets a private temporary folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "webframes",
                  shuffle_partitions: int = 8, driver_memory: str = "12g",
                  **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are handled in UTC, adaptive execution re-plans joins and
    shuffle sizes at run time, and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # A local session keeps one post-shuffle partition per core: the
        # page-level regex work after a merge is CPU-bound, and coalescing
        # small shuffles would put it all in one task.  Cluster sessions
        # should keep adaptive coalescing on with their own partition sizes.
        .config("spark.sql.adaptive.coalescePartitions.enabled",
                "false" if master.startswith("local") else "true")
        .config("spark.speculation", "false")
    )
    if master.startswith("local"):
        # In local mode the driver JVM is the whole cluster; Spark's 1 GB
        # default heap is far below what page-level work over it needs.
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and stored rounds.

    It is read from ``spark.checkpoint.dir``.  When that is unset, a local
    session gets a fresh temporary folder; a cluster session fails, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="webframes-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/webframes/{purpose}/{uuid.uuid4().hex}"


def read_in_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers ``rows`` rows at a time from now on.  For tables of
    long texts, whose batches would otherwise take much of an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def partitions_for(spark: SparkSession, rows: int, rows_per_partition: int = 1_000_000) -> int:
    """Shuffle partitions for ``rows`` rows: about ``rows_per_partition`` rows
    each, at least 1 and at most the configured ``spark.sql.shuffle.partitions``."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(configured, -(-rows // rows_per_partition)))


@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, n: int, merged_bytes: int | None = None):
    """Run a block (typically an iterative loop whose steps are materialised
    inside it) with ``spark.sql.shuffle.partitions`` set to ``n``, restoring
    the previous value afterwards.  ``merged_bytes`` is the size up to which
    adaptive execution may merge small partitions meanwhile."""
    wanted = {"spark.sql.shuffle.partitions": str(n)}
    if merged_bytes is not None:
        wanted["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(merged_bytes)
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield n
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
