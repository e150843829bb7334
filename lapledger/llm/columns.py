"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    # Splitting on a single literal character is faster than matching each word with a regex.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def wrap_row_struct(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*cols, struct("*").alias("row"))


def unwrap_row_struct(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, replacing fields of the same name."""
    row_fields = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(
        *(col("row")[name].alias(name) for name in row_fields), *added_cols
    )


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def with_positional_names(df: DataFrame, *preserved_cols: str) -> DataFrame:
    """Rename all columns except ``preserved_cols`` by position.

    PySpark cannot pass columns with dots in their names to Python workers.
    """
    return df.toDF(
        *(
            name if name in preserved_cols else f"_{i}"
            for i, name in enumerate(df.columns)
        )
    )
