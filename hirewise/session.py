"""Where jobs put the tables they write and the data they checkpoint.

Jobs that cut lineage or write an intermediate or quarantine table use the
shared folder the cluster names in ``spark.checkpoint.dir``, never a
machine-local folder, so every executor can read it back. Only a local-mode
session without that setting gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` when needed.

    A local-mode session with no setting gets a fresh folder of its own; on a
    cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirewise-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that checkpoint or write tables need a shared folder"
        )
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (see :func:`ensure_checkpoint_dir`)."""
    return spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "hirewise", f"{name}-{uuid.uuid4().hex[:12]}")
