"""Session settings and the shared working folder.

Every job calls :func:`configure` on the session it is given, which sets only what results and memory depend on:
times are read and written in UTC, partitioned overwrites replace just the partitions they write, and Python workers
get rows in small batches. Adaptive execution
(on by default in Spark) coalesces small shuffle partitions, splits skewed ones and turns a join into a broadcast
join once the runtime size of one side is known; sessions made here turn it on explicitly, and a caller's own
choice is left alone.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Dynamic overwrite replaces only the partitions a write touches.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A row can hold a whole web page or document, and a batch is held several times over on its way to a worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}
_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the run-time settings every job relies on and return the session."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "tablecraft", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and trials (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**_SESSION_DEFAULTS, **_RUNTIME_SETTINGS}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system; it is read from the session. Only a local-mode
    session with no setting gets a fresh folder of its own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Named in the session's settings but not yet registered with the context (set after start-up).
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder of the cluster")
    folder = tempfile.mkdtemp(prefix="tablecraft-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared working folder, for staged writes and job outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A plain file-system path for ``file:`` URIs (used only by helpers that touch local files)."""
    return path[len("file:"):] if path.startswith("file:") else path


def size_for(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
             max_partitions: int = 200_000) -> int:
    """Size shuffles for an input of ``input_bytes``: about one shuffle partition per ``partition_bytes`` of input
    (at least three per core), file splits of ``partition_bytes``, and the same advisory size for adaptive
    execution, which then merges small partitions and splits skewed ones at run time. Returns the partition count.

    At 100 TB this gives about 400,000 partitions of 256 MB, capped at ``max_partitions`` (so about 500 MB each),
    which keeps every sort and aggregation buffer well inside an executor's memory.
    """
    cores = spark.sparkContext.defaultParallelism
    n = max(cores * 3, min(max_partitions, -(-input_bytes // partition_bytes)))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(partition_bytes))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    return n
