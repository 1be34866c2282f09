"""Session settings and the shared work folder.

All calendar arithmetic (days, weeks, months) is done in UTC, so every job
pins ``spark.sql.session.timeZone``. Jobs that must store intermediate or
published tables write them under the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared file system that
every executor can reach, and checkpoints cut long lineages there too.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Session settings every job relies on.

    Days and months are UTC, so the session time zone is pinned to UTC. A
    feed object that repeats a key keeps the last value, as JSON readers
    commonly do, instead of failing to parse.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir``. On a local master with no such setting
    a fresh folder is created and registered, so local runs and tests work; a
    cluster must name a shared folder itself.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="hirescope-")
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared root for one run of a job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, its lineage cut.

    A reliable checkpoint writes the data in a second job after the first has
    computed it; the rows are kept in memory (or on local disk) between the
    two, so the input is computed once, then released.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
