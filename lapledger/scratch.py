"""Materialise intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lapledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_shared_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``rows`` as a scratch Parquet table and read it back.

    This is slower to write than a checkpoint, but gives Spark accurate size statistics for join
    planning and supports column and partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)
