"""Training corpus pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lapledger.llm import credentials, jaccard_join, mixing, pieces, quality
from lapledger.llm.columns import wrap_row_struct, quoted, unwrap_row_struct
from lapledger.llm.jobs import read_table
from lapledger.llm.staging import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail fixed rules or rules learned from ``labels``, or have null text."""
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return unwrap_row_struct(
        quality.apply_quality_rules(wrap_row_struct(docs, "text"), rules).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted documents."""
    wrapped_df = wrap_row_struct(docs, "text").withColumn(
        "row", col("row").dropFields("text")
    )
    n_chars = when(size("findings") > 0, length("text")).otherwise(col("row.n_chars"))
    redacted_df = credentials.redact_secrets(wrapped_df).withColumn("n_chars", n_chars)
    return unwrap_row_struct(redacted_df, "text", "n_chars").select(
        *map(quoted, docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by up- and downsampling documents, targeting the original word count."""
    return unwrap_row_struct(
        mixing.mix_documents(wrap_row_struct(docs, "doc_id", "source", "text"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece IDs and flag whether the encoding round-trips."""
    return pieces.encode_pieces(docs, pieces.PieceModel.load(spark)).drop("text")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in order, materializing each stage's output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
