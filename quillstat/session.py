"""Session helpers: building a session for local use and locating shared folders.

Jobs never create their own session; they receive one. ``build_session`` is
for command-line use and tests. ``checkpoint_root`` and ``table_root`` find the
shared folders a job writes to: the cluster names its checkpoint folder in
``spark.checkpoint.dir``; only when that is unset on a local master do we make
one of our own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

TABLE_DIR_CONF = "spark.quillstat.tableDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quillstat") -> SparkSession:
    """A session tuned for this library: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of this session, made only if the cluster names none.

    On a cluster ``spark.checkpoint.dir`` must name a shared, fault-tolerant
    folder; on a local master without one we create a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is unset; name a shared folder for checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quillstat-checkpoint-"))
    return sc.getCheckpointDir()


def table_root(spark: SparkSession) -> str:
    """Folder where jobs write the tables they produce.

    ``spark.quillstat.tableDir`` wins when set; otherwise a ``tables`` folder
    beside the session's checkpoints.
    """
    configured = spark.conf.get(TABLE_DIR_CONF, None)
    if configured:
        return configured
    root = os.path.join(checkpoint_root(spark), "tables")
    spark.conf.set(TABLE_DIR_CONF, root)
    return root


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the produced table ``name``."""
    return os.path.join(table_root(spark), name)
