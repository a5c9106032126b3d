"""Session helpers: settings the jobs expect and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Timestamps are UTC instants; business days are
# derived with fixed-offset arithmetic, so the session zone only matters for
# display, but UTC keeps shown values equal to stored instants.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffles start wide enough that no partition spills at full scale;
    # adaptive execution merges them toward the advisory size at run time.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcasts only happen behind the explicit row-count checks of
    # operators.joins; keep Catalyst's own size-based choice modest.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "snapdelta", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster the master and resources come from spark-submit; pass
    ``master`` only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a cluster names a shared, durable folder
    there.  Where it is unset, as in local runs, a folder below the warehouse
    serves, which every executor reaches too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def progress_path(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder below the checkpoint root where a job over ``source`` keeps its progress, the same in every run."""
    return f"{checkpoint_root(spark)}/{purpose}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
