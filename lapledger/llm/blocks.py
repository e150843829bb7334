"""Partition a corpus into similarly sized blocks for multi-pass operators."""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from lapledger.llm.columns import text_or_empty
from lapledger.llm.parcels import MESSAGE_SCHEMA, relay_messages
from lapledger.shipping import ship_library

# Target bytes of text in memory per task. The derived word arrays use about 20 times as much.
BLOCK_BYTES = 6 << 20

# The random suffix avoids collisions with document column names.
_BLOCK_COLUMN = f"block_{uuid.uuid4().hex}"
_ROW_BYTES = 32


def _sort_deterministically(table: pa.Table) -> pa.RecordBatch:
    """Sort rows so all passes and retries see the same order; shuffle order is nondeterministic."""
    sorted_table = table.remove_column(0).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sorted_table], sorted_table.schema
    )


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into ``count`` blocks. All passes in a query reuse a single shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition documents by ID and text to distribute duplicates and sources evenly."""
        ship_library(docs.sparkSession)
        total_bytes = (
            docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 1
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(
            max(
                total_bytes / block_bytes,
                min(parallelism, 8 * total_bytes / block_bytes),
            )
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
        return cls(docs.select(block_id.alias(_BLOCK_COLUMN), "*"), num_blocks)

    def ask(
        self, handler: Callable[..., pa.Table], responses: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``handler(block_id, docs)`` to each block and return the messages it emits.

        If ``responses`` from an earlier pass are given, the handler receives those addressed to
        its block as a third argument.
        """

        def handle_group(key, table):
            return handler(key[0].as_py(), _sort_deterministically(table))

        if responses is None:
            messages = self.rows.groupBy(_BLOCK_COLUMN).applyInArrow(
                handle_group, MESSAGE_SCHEMA
            )
        else:
            messages = self.with_answers(responses, handler)
        return relay_messages(messages, self.count)

    def with_answers(
        self,
        messages: DataFrame,
        handler: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each block with its messages and apply ``handler(block_id, docs, received)``."""

        def handle_group(key, table, received):
            return handler(key[0].as_py(), _sort_deterministically(table), received)

        cogrouped = self.rows.groupBy(_BLOCK_COLUMN).cogroup(
            messages.groupBy("recipient")
        )
        return cogrouped.applyInArrow(handle_group, schema)
