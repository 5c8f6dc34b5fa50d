"""Session construction and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library expects. Adaptive execution re-plans
# joins and coalesces shuffle partitions from runtime sizes, and splits skewed
# join partitions; the session time zone only matters for zoned inputs, since
# every timestamp in the data model is zone-less.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files once nothing references them, so the
    # per-batch staging of merges and iterative jobs does not pile up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen payment ids, open windows) on local disk via
    # RocksDB instead of the executor heap, checkpointed with each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]",
    app_name: str = "spindle",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, pass the cluster's master and leave ``shuffle_partitions``
    near two to three times the total executor cores; adaptive execution
    coalesces small partitions at runtime.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, never to
    a machine-local temporary folder. A local-mode session without the setting
    (a laptop, a unit test) gets a fresh private folder; on a cluster the
    setting is required and its absence raises.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="spindle-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a target and return the shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
