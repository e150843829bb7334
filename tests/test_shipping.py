"""Tests that the library ships its own source code to the executors."""

from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles

from lapledger.shipping import ship_library


def test_library_is_shipped_once_per_spark_context(spark):
    ship_library(spark)
    ship_library(spark.newSession())
    (archive_uri,) = spark.sparkContext.listFiles
    with ZipFile(SparkFiles.get(Path(archive_uri).name)) as archive:
        assert {"lapledger/__init__.py", "lapledger/operators/units.py"} < set(
            archive.namelist()
        )
