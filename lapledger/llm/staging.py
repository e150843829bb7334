"""Staging tables for jobs with corpus-sized shuffles."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapledger.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small: a single row can be megabytes, and readers load a whole row group at once.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared checkpoint directory and read it back.

    The table survives executor loss, so its upstream shuffle files are no longer needed. Spark is
    configured to clean them up immediately so they don't accumulate on disk across job steps.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(
            path, partitionBy=partition_by
        )
    return spark.read.schema(df.schema).parquet(path)
