"""Distribute the library to the executors so that Python workers can import it."""

import io
import threading
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from lapledger.scratch import new_scratch_path
from lapledger.sources.files import Location

_PACKAGE_DIR = Path(__file__).parent

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and ship them to the executors, once per application.

    Operators call this before running Python code in tasks. It is a no-op if the library was
    imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        archive_path = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
        archive_path.publish(buffer.getvalue())
        sc.addPyFile(archive_path.qualified())
        _shipped_app_ids.add(sc.applicationId)
