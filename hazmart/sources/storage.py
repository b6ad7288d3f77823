"""Working folders on the cluster's shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint folder (the cluster's shared storage).

    A local-mode session without a checkpoint folder gets a fresh temporary
    one (one machine, so local disk is shared); a cluster session must name
    its shared folder in ``spark.checkpoint.dir``.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for working files")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hazmart-"))
        base = spark.sparkContext.getCheckpointDir()
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")
