"""Session settings and the shared working folder.

Jobs write outputs and cut lineage under the cluster's shared folder, the
one named by ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a fresh folder of its own, since there every task runs on
the one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streaming joins and deduplication keep their state without a watermark;
    # RocksDB keeps it on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "tendero", **conf) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the SparkContext or the conf."""
    d = spark.sparkContext._jsc.sc().getCheckpointDir()
    if d.isDefined():
        return d.get()
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for ``parts``.

    A local-mode session without a checkpoint folder gets a new one; on a
    cluster the setting is required.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="tendero-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_dir(spark) or base
    path = "/".join([base.rstrip("/"), *parts]) if parts else base
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    path = shared_dir(spark, "tendero", job, uuid.uuid4().hex)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
