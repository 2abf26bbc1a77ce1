"""Where jobs put the folders they write: the cluster's shared checkpoint folder.

Jobs never write to a machine-local temporary folder.  The root is the session's
``spark.checkpoint.dir`` (or the folder set with ``SparkContext.setCheckpointDir``),
else a folder under the SQL warehouse;
each job run takes a fresh, uniquely named subfolder under it and never removes
anything it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse is the other folder a cluster configures on shared storage.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pitwall_work"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Compute ``df`` once and cut its lineage, so a plan that reads it in several
    branches does not recompute it (and a lost executor does not replay it).

    Uses reliable checkpointing when the session has a checkpoint folder, else a
    Parquet copy in a fresh folder under the work root.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
