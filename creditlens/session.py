"""Session helpers: building a session for local runs and locating shared working storage."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "creditlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off.

    On a cluster the master and resources come from ``spark-submit``; ``master`` is only for
    local runs and tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their working tables, streaming checkpoints and lineage cuts there, so that every
    executor and a restarted driver see the same files. A session on one machine that names no
    folder gets a new temporary one; on a cluster that is an error, as executors would not see
    each other's files.
    """
    current = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF, None) or current
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at storage shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="creditlens-work-")
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default_dir: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``default_dir`` only when the session has none (tests)."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        os.makedirs(default_dir, exist_ok=True)
        current = default_dir
    spark.sparkContext.setCheckpointDir(current)
    return current
