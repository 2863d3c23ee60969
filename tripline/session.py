"""Session construction and the shared working folder.

Jobs that write intermediate or final tables (staging batches, streaming
checkpoints, iterative graph state) place them under the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder is shared storage
every executor can reach; the library never invents a machine-local folder
there.  Only a local-mode session without the setting gets a private temporary
folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tripline",
    extra_conf: dict | None = None,
) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, no UI.

    ``shuffle_partitions`` is the starting point adaptive execution coalesces
    from; on a cluster set it high (a few per core, or enough that the largest
    shuffle is about 128 MB per partition) and let AQE merge small ones.
    Streaming state lives in RocksDB, so per-key state (booking ids already
    seen, per-line winners) can exceed executor memory.  ``extra_conf`` adds
    or overrides settings (for example the warehouse or checkpoint folder).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        # Broadcast a join side only below 10 MB, judged on Parquet sizes scaled for
        # compression when planning and on measured shuffle sizes at run time.
        .config("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        .config("spark.sql.sources.fileCompressionFactor", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When it
    is unset on a local-mode session, a private temporary folder is created and
    registered; on any other master the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "checkpoints and job outputs are written there"
        )
    folder = tempfile.mkdtemp(prefix="tripline-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tripline-runs/{job}/{uuid.uuid4().hex}"
