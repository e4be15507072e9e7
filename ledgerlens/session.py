"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions (one account can
# hold a large share of all trades).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def sizing_conf(input_bytes: int, task_slots: int, partition_bytes: int = 256 << 20,
                max_partitions: int = 200_000) -> dict[str, str]:
    """Scan and shuffle sizing for jobs reading ``input_bytes`` on ``task_slots`` cores.

    Scans split files into ``partition_bytes`` pieces. The first shuffle of a stage
    starts with one partition per ``partition_bytes`` of input (at least two waves
    of the cluster's slots, at most ``max_partitions`` to keep map-output metadata
    manageable); adaptive execution then merges small partitions toward the same
    size after partial aggregation has shrunk the data, and splits partitions more
    than twice that size when one key holds many rows.
    """
    wanted = -(-input_bytes // partition_bytes)
    partitions = min(max(wanted, 2 * task_slots), max(max_partitions, 2 * task_slots))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
    }


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a local-mode session without one gets a fresh folder of its own; on a
    cluster the folder must be configured, since executors share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder that every run of job ``name`` over ``source`` shares."""
    base = spark.conf.get("ledgerlens.work.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/ledgerlens/{name}-{zlib.crc32(source.rstrip('/').encode()):08x}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of ``name``."""
    base = spark.conf.get("ledgerlens.work.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"
