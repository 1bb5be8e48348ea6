"""Scratch space for staging files and stream checkpoints.

Jobs never use a machine-local folder on a cluster: scratch space lives under
the shared folder the session names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach before "
            "running jobs that stage data or checkpoint streams"
        )
    root = tempfile.mkdtemp(prefix="millstream-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/millstream/{name}-{uuid.uuid4().hex[:12]}"
