"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session; only a
local session (tests, a laptop) without that setting gets a fresh temporary
folder, because a machine-local folder would not survive the loss of an
executor on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, set for local sessions when missing."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # spark.checkpoint.dir cannot change once the context runs; the context's
    # own checkpoint folder can, and it is read back above on later calls.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardsentry-"))
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it without its lineage.

    Used between the stages of multi-stage detectors, whose later stages read
    an earlier result several times: the plan stays small and a lost executor
    re-reads the checkpoint instead of recomputing every stage before it.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
