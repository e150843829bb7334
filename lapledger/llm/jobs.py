"""Jobs that each apply one corpus operator to the tables in an input directory."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lapledger.llm import (
    credentials,
    jaccard_join,
    mixing,
    perplexity,
    pieces,
    quality,
    sharding,
)
from lapledger.llm.columns import text_or_empty
from lapledger.llm.fixity import diff_merkle_trees, build_merkle_tree
from lapledger.llm.minhash import MinHash
from lapledger.llm.shingle_sets import SimilarityConfig
from lapledger.llm.substrings import remove_repeated_passages
from lapledger.llm.warc import write_warc


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, archive: str, crawled_at: datetime | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory and return the file listing."""
    date = crawled_at or datetime.now(timezone.utc)
    return write_warc(read_table(spark, data_dir, "pages"), archive, date)


def replica_damage(spark: SparkSession, data_dir: str, replica: str) -> DataFrame:
    """List the records that differ between a replica and the web archive in the input directory."""
    return diff_merkle_trees(
        build_merkle_tree(spark, data_dir), build_merkle_tree(spark, replica)
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, sample_size: int = 20_000
) -> DataFrame:
    """Learn quality rules from the labels and report whether and why each document is rejected."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    rules = quality.learn_quality_rules(
        docs, read_table(spark, data_dir, "labels"), sample_size
    )
    return quality.apply_quality_rules(docs, rules).drop("text")


def perplexity_scores(
    spark: SparkSession, data_dir: str, folds: int = 7, fold: int = 2
) -> DataFrame:
    """Score every document with a language model trained on all but one held-out fold."""
    is_training = crc32(col("doc_id").cast("string")) % folds != fold
    return perplexity.score_documents(read_table(spark, data_dir), is_training)


def piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return pieces.encode_pieces(docs, pieces.PieceModel.load(spark, model_file)).drop(
        "text"
    )


def secret_findings(spark: SparkSession, data_dir: str, reach: int = 200) -> DataFrame:
    """Report the spans of the secrets in each document without exposing their values.

    ``base_sha256`` is a digest of the spans of strong findings, which need no complementary match.
    A strong finding's span covers the full match, so for an assignment it starts at the name.
    """
    kinds = lit([detector.kind for detector in credentials.DETECTORS])

    def to_span(finding: Column) -> Column:
        start = when(finding["strong"], finding["match_start"]).otherwise(
            finding["start"]
        )
        return struct(
            start.alias("start"),
            array_position(kinds, finding["kind"]).alias("rank"),
            finding["kind"].alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, to_span))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    def count_findings(kind: str) -> Column:
        matching = F.filter("findings", lambda finding: finding["kind"] == kind)
        return size(matching).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir).select("doc_id", "text")
    strong_findings = F.filter("findings", lambda finding: finding["strong"])
    return credentials.scan_secrets(docs, reach).select(
        "doc_id",
        *(
            count_findings(detector.kind)
            for detector in credentials.DETECTORS
            if detector.strong
        ),
        sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def shard_placement(
    spark: SparkSession,
    data_dir: str,
    regions: int = 2,
    racks: int = 2,
    shards: int = 2,
) -> DataFrame:
    """Assign each document a shard and slot, and compute its shard if one more were added.

    ``size`` is the text's byte length plus a separator, and ``text_crc32`` lets readers verify the
    text. ``law`` records that the shard depends only on the key. The extra shard is placed in a new
    region.
    """
    tree = sharding.build_uniform_tree(regions, racks, shards)
    entries = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = sharding.shard_for_key(
        col("doc_id"), sharding.with_new_region(tree)
    )
    return sharding.assign_shards(entries, tree).withColumn(
        "grown_shard", rebalanced_shard
    )


def fingerprints(
    spark: SparkSession, data_dir: str, bins: int = 256, bits: int = 4
) -> DataFrame:
    """Compute a compact MinHash fingerprint of each document for similarity estimation."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return MinHash(bins, bits).with_fingerprint(docs).drop("text")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    docs = read_table(spark, data_dir)
    return jaccard_join.near_duplicate_classes(
        docs, SimilarityConfig(shingle_words, percent)
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return remove_repeated_passages(docs, window).select(
        "doc_id", "n_words", "n_removed", digest
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    target_entropy: float = 0.75,
    max_repetition: float = 4.0,
    budget: float = 1.0,
) -> DataFrame:
    """Rebalance sources by temperature sampling and list the sampled documents, with repeats."""
    config = mixing.MixtureConfig(target_entropy, max_repetition, budget)
    return mixing.draw_mixture(read_table(spark, data_dir), config)


JOBS = (
    archive_pages,
    replica_damage,
    quality_verdicts,
    perplexity_scores,
    piece_ids,
    secret_findings,
    shard_placement,
    fingerprints,
    near_duplicates,
    repeated_passages,
    source_mixture,
)
