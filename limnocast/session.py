"""Session helpers: the shared folder for reliable checkpoints and stream state."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used for ``checkpoint()`` and streaming state.

    The cluster names it in ``spark.checkpoint.dir``; that setting is used as
    it is.  Only a local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="limnocast-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")



def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from it.

    Cuts the lineage, so steps that follow neither recompute it nor depend on
    the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
