"""Session settings and the shared working folder.

Jobs that must write (streaming checkpoints, ingested tables, upsert targets)
put their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so written tables and checkpoints
survive the loss of any one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when it is unset: a machine-local fallback would lose state when an
    executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/trendwindows/{kind}/{uuid.uuid4().hex}"
