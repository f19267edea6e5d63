"""Session helpers shared by the jobs.

Jobs never build their own session; they take the caller's.  Two settings
matter to them: a checkpoint folder visible to every executor (read from
``spark.checkpoint.dir``), and UTC arithmetic, which the jobs get by working on
epoch microseconds rather than on the session time zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_local_session(app_name: str = "keyline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (tests, demos)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stores, named by ``spark.checkpoint.dir``.

    On a cluster this must be set, to a folder that every executor can reach.  A
    local session without it (as in tests) gets a new temporary folder, once.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        chosen = context._jsc.sc().getCheckpointDir()
        root = chosen.get() if chosen.isDefined() else None
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="keyline-ckpt-"))
        root = context._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of a stateful job under the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), job, run_id)
