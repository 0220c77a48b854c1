"""Shared storage for lineage cuts and job outputs.

Iterative jobs (k-core peeling, core numbers) cut their lineage with reliable
``DataFrame.checkpoint``, and jobs that write tables put them under one shared
folder. Both come from the cluster's ``spark.checkpoint.dir`` setting, which
must name storage every executor can reach. A folder is invented only for a
local-mode session that has none configured, such as a test session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory. When neither is
    set and the session runs in local mode, a fresh temporary folder is
    created and registered as the checkpoint directory; on a cluster this is
    an error, since machine-local folders are not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure it to a folder on "
                "storage that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingsmith-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/ratingsmith/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared root and read back.

    For results that several steps of a plan read: each step reads only the
    columns it needs, and nothing is computed again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of the executors that computed
    them, unlike local checkpoints.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
