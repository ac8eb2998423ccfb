"""Session helpers: the shared working folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and output tables below it so that every executor
    can read them and a lost executor can be replaced without losing work.
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, notebooks): a private folder is shared by definition.
        path = tempfile.mkdtemp(prefix="segscope-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/segscope/{name}-{uuid.uuid4().hex[:12]}"


def persist(df: DataFrame) -> DataFrame:
    """Keep a frame that several passes reuse; spills to disk instead of failing."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder and drop its lineage.

    Used before long iterative work so that a lost executor does not replay the
    whole plan.  Requires ``spark.checkpoint.dir``.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
