"""Synthetic texts and helpers for testing the corpus operators."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Inputs that often break text processing: null or blank, unusual whitespace, non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    "  leading and trailing  \n",
    "no break em\u0085next\x1cseparator\x00nul",
    "Ünïcödé ÜNÏCÖDÉ straße İstanbul ſ K",
    "漢字 かな 🙂 🙂🙂 é",
    "line\nline\n\n \nline\r\nline\n",
    "a a a a a a a a a a a a a a a a a a a a",
    "x" * 5000,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_tokenize(text: str | None, *, fold_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace, as a pure-Python reference implementation."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if fold_case else {}),
    )


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    """Return distinct word shingles; a non-blank text with too few words forms one shingle."""
    words = reference_tokenize(text, fold_case=True)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets."""
    return len(left & right) / len(left | right)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1), 20
        ).split()
    return " ".join(words)


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """The documents with a column ``extra.column`` and others of the given names, all 'theirs'."""
    return docs_df.select(
        "*", *(lit("theirs").alias(name) for name in ("extra.column", *names))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
