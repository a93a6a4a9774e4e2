"""Spark session settings and the shared scratch location.

Jobs never create their own session: they take one.  ``build_session`` is a
convenience for command-line use and tests; it only sets what these jobs rely on
(UTC session zone, adaptive execution with skew handling).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Adaptive execution re-plans joins from
# measured shuffle sizes (a runtime-checked broadcast) and splits skewed join
# partitions, which is how hot accounts and terminals are kept off one task.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 << 20) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``.

    Enough partitions that none needs to exceed ``partition_bytes``; adaptive
    execution then coalesces the small ones.  For 100 TB of feed data this is
    about 400,000 - the figure to start a full backfill with.
    """
    return max(1, -(-input_bytes // partition_bytes))


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a distributed file system path), because
    checkpoints, stream state and staged tables have to survive the loss of an
    executor.  Only a local-mode session without the setting gets a fresh
    folder of its own, remembered for the life of that session.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster")
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="ledgerline-")
    return _LOCAL_ROOTS[key]


_LOCAL_ROOTS: dict[str, str] = {}


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one job's outputs."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def bound_arrow_batches(spark: SparkSession) -> None:
    """Pass rows to Python in batches of ``ARROW_BATCH_BYTES``, unless the session sets a size.

    Spark's own bounds let ten thousand whole texts into one batch.  The executor and its
    Python worker each hold the batch, what is derived from it, and room for the next one.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, str(ARROW_BATCH_BYTES))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    root = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root
