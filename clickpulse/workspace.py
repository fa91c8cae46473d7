"""Where jobs put the folders they create: lakes, checkpoints, outputs, served tables.

Everything lives under the folder that ``spark.checkpoint.dir`` names, which on a cluster is a
shared file system every executor and the driver can reach. Only when the session has no such
setting (a local test session) is a temporary folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's working data."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="clickpulse-")
    sc.setCheckpointDir(local)
    return local


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root; nothing is created yet."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Checkpoint a small derived table into the shared folder and cut its lineage.

    Used where several branches of one plan need the same table and recomputing it would mean
    scanning and decoding the input again.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
