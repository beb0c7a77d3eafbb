"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="obsflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Paths are grouped by application so they can be expired together."""
    return f"{get_shared_folder(spark)}/obsflow/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and gives Catalyst accurate size statistics, which it uses
    to decide whether to broadcast one side of a join.
    """
    folder = new_scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Take a reliable checkpoint to keep the query plan from growing in iterative jobs."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
