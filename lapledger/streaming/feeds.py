"""Read a feed as a stream and process its micro-batches with ``foreachBatch``."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from lapledger.sources.files import Location
from lapledger.sources.inputs import Inputs
from lapledger.sources.table import Table
from lapledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pacing:
    """Trigger, batch size and compaction settings for a stream.

    Attributes:
        batches: The target number of micro-batches for the initial backlog.
        max_files: The maximum number of files per micro-batch.
        interval: A processing-time trigger interval, such as ``"10 seconds"``, to poll the feed
            until the query is stopped. If omitted, the stream ends once it has caught up.
        max_folders: The compaction threshold. Every micro-batch adds a directory to each table it
            changes, and a table is compacted when its directory count exceeds this value.
    """

    batches: int = 3
    max_files: int = 1000
    interval: str | None = None
    max_folders: int = 500


CATCH_UP = Pacing()

_MAX_FILE_AGE = "36500d"


def _split_into_files(feed_df: DataFrame, inbox_dir: str, num_files: int) -> DataFrame:
    """Copy a feed into about ``num_files`` or more files, once per feed version, and read the copy."""
    spark = feed_df.sparkSession
    files = (Location(spark, unquote(uri)) for uri in sorted(feed_df.inputFiles()))
    version_dir = f"{inbox_dir}/v{'_'.join(file.fingerprint() for file in files)}"
    if not Location(spark, f"{version_dir}/_SUCCESS").exists():
        writer = feed_df.write.option(
            "maxRecordsPerFile", math.ceil(feed_df.count() / num_files)
        )
        # Files left by an earlier attempt only add duplicate rows, which the jobs tolerate.
        writer.parquet(version_dir, mode="append")
    return spark.read.schema(feed_df.schema).parquet(version_dir)


class Feed:
    """Exposes an input table as the streaming DataFrame ``rows``, using its declared schema.

    A file stream consumes whole files. A directory is monitored in place, but a single file, or a
    backlog with fewer files than micro-batches, is first split into the warehouse's inbox directory.
    """

    def __init__(
        self, inputs: Inputs, table: Table, warehouse: Warehouse, pacing: Pacing
    ):
        spark = inputs.spark
        path = inputs.path(table)
        files_per_batch = pacing.max_files
        self._warehouse = warehouse
        self._pacing = pacing
        self._source = "feed"
        backlog_df = inputs.read(table)
        has_too_few_files = (
            not pacing.interval and len(backlog_df.inputFiles()) < pacing.batches
        )
        if has_too_few_files or not Location(spark, path).is_folder():
            inbox_dir = f"{warehouse.root}/inbox/{table.name}"
            backlog_df = _split_into_files(backlog_df, inbox_dir, pacing.batches)
            self._source, path = "inbox", f"{inbox_dir}/*"
        if not pacing.interval:
            target_files_per_batch = math.ceil(
                len(backlog_df.inputFiles()) / pacing.batches
            )
            files_per_batch = min(target_files_per_batch, files_per_batch)
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        self.rows = reader.schema(table.schema).parquet(path)

    def run(
        self, stream_df: DataFrame, name: str, commit_batch: Callable[[DataFrame], None]
    ) -> None:
        """Call ``commit_batch`` on each micro-batch of ``stream_df``, a stream derived from the feed.

        The checkpoint is stored under the warehouse root. After a restart, Spark replays the
        unfinished batch, so ``commit_batch`` must be idempotent.
        """
        warehouse = self._warehouse
        interval = self._pacing.interval

        def commit_and_compact(batch_df: DataFrame, _: int) -> None:
            commit_batch(batch_df)
            for table in list(warehouse.written):
                if len(warehouse.folders(table)) > self._pacing.max_folders:
                    warehouse.compact(table)

        query = (
            stream_df.writeStream.foreachBatch(commit_and_compact)
            # Checkpoints are per source. A feed that switches from inbox to direct reads is reread.
            .option(
                "checkpointLocation", f"{warehouse.root}/streams/{name}/{self._source}"
            )
            .trigger(
                **{"processingTime": interval} if interval else {"availableNow": True}
            )
            .start()
        )
        try:
            # Poll long-running queries from Python so an interrupt can stop the stream cleanly.
            while interval and query.isActive:
                time.sleep(1)
            query.awaitTermination()
        finally:
            query.stop()
