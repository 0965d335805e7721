"""Where jobs keep tables, staging data and stream checkpoints.

Everything is placed under the shared folder the cluster names in
``spark.checkpoint.dir`` (set with ``SparkContext.setCheckpointDir`` or the
``spark.checkpoint.dir`` setting), so every executor sees it and a lost
executor loses nothing.  No machine-local temporary folder is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """No shared folder is configured for tables and checkpoints."""


def work_root(spark: SparkSession) -> str:
    """The shared folder from the session: the checkpoint directory.

    Only a single-machine session (``local[...]`` master) without one gets a
    fresh temporary folder, set as its checkpoint directory; on a cluster an
    unset checkpoint directory is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not root and configured:
        spark.sparkContext.setCheckpointDir(configured)
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkingest-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceError(
            "no shared work folder: set spark.checkpoint.dir (or call setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root, unique to this run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
