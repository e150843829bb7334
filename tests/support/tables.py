"""Helpers for building small input tables from Python rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.sources.inputs import INPUT_TABLES

START = datetime(2025, 4, 6, 12, tzinfo=timezone.utc)


def at_minute(minutes: float) -> datetime:
    """Return ``START`` offset by the given number of minutes."""
    return START + timedelta(minutes=minutes)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_call(seq: int, name: str, **fields) -> dict:
    """Build an ``app_calls`` record timestamped ``seq`` minutes after ``START``."""
    return {"seq": seq, "call_name": name, "called_at": at_minute(seq), **fields}


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        assert set(value) <= {field.name for field in data_type}
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    return value


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(arrow_schema)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and tuples."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(make_records(" ".join(schema.names), *rows), schema), schema
    )


def append_input_file(folder: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a new Parquet file. Missing columns default to null."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(rows, INPUT_TABLES[name].schema),
        table_dir / f"part-{part_index:03}.parquet",
    )


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder``. Unspecified tables are written empty."""
    assert set(tables) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
