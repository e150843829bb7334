"""Add columns computed in Python over size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapledger.llm.columns import quoted, with_positional_names
from lapledger.llm.words import run_starts
from lapledger.shipping import ship_library

# Spark batches by row count, but memory use scales with total value length, so re-split by length.
BATCH_LENGTH = 2 << 20

ComputeFn = Callable[[pa.Array], Sequence[pa.Array]]


def _split_batch(batch: pa.RecordBatch, values: pa.Array) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_lengths = np.cumsum(
        length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(run_starts(cumulative_lengths // BATCH_LENGTH))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    added_schema: str,
    compute_factory: Callable[[], ComputeFn],
) -> DataFrame:
    """Add columns derived from a single string or array column, without a shuffle.

    Args:
        added_schema: DDL schema of the new columns.
        compute_factory: Called once per task. Returns the function that computes the new columns
            from a batch of ``input_col`` values.
    """
    ship_library(df.sparkSession)
    added_fields = StructType.fromDDL(added_schema)
    passthrough_df = df.drop(*added_fields.names)
    schema = StructType([*passthrough_df.schema, *added_fields])
    # Serialize the input column to Python only once, whether it is passed through or replaced.
    batch_cols = (
        passthrough_df.columns
        if input_col in passthrough_df.columns
        else [*passthrough_df.columns, input_col]
    )
    input_index = batch_cols.index(input_col)
    num_passthrough = len(passthrough_df.columns)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = compute_factory()
        for batch in batches:
            for chunk in _split_batch(batch, batch[input_index]):
                columns = [
                    *chunk.columns[:num_passthrough],
                    *compute(chunk[input_index]),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return with_positional_names(df.select(*map(quoted, batch_cols))).mapInArrow(
        append_columns, schema
    )
