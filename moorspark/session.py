"""Session settings and the shared output folder used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder, shared by all executors, where jobs write tables and files.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session without one gets a
    fresh folder of its own, because a machine-local folder is never shared on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="moorspark-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_and_reload(df, path: str):
    """Write ``df`` as Parquet at ``path`` and read it back, cutting the lineage.

    Later stages then restart from the written table instead of recomputing the plan, and a lost
    executor costs only the tasks of the current stage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
