"""Table definition and schema enforcement."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and primary key.

    Attributes:
        columns: The schema as a DDL string. If omitted, the schema is inferred from the written
            data and evolves when later writes add columns.
        key: The primary key columns. They are never null.
        defaults: Default values for columns omitted from an insert.
        sort_by: The sort order within each data file, which lets lookups skip row groups.
    """

    name: str
    columns: str | None = None
    key: tuple[str, ...] = ("id",)
    defaults: Mapping[str, object] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, parsed from DDL."""
        if self.columns is None:
            raise ValueError(f"Table {self.name} declares no columns.")
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the declared schema, if any."""
        if self.columns is None:
            return df
        if missing_columns := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"Rows for {self.name} lack {', '.join(sorted(missing_columns))}."
            )
        return df.to(self.schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select().to(schema).limit(0)
