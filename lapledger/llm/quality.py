"""Filter documents using two fixed rules and a decision list learned from labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from lapledger.llm.decision_list import Rule, first_match, learn_rules
from lapledger.llm.staging import materialize
from lapledger.llm.text_statistics import quality_features, with_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Capped because the sampled labels are broadcast, at about 20 bytes each.
MAX_SAMPLE_SIZE = 1_000_000


def _fails_fixed_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> list[Rule]:
    """Learn rules that reject low-quality documents not caught by the fixed rules.

    Args:
        labels: ``doc_id`` and ``quality``, where 0 marks a bad document. Rows with a null or an
            unknown id are ignored. If a document has multiple labels, the lowest is used.
        sample_size: Maximum number of labelled documents to learn from, sampled by id hash.
    """
    if not 0 < sample_size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"The sample holds 1 to {MAX_SAMPLE_SIZE} documents.")
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") == 0).alias("is_bad"))
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(sample_size)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    # Split on the text hash so duplicates cannot leak from the training set into the holdout set.
    labelled = labelled.withColumn("held_out", pmod(xxhash64("text"), lit(3)) == 0)
    examples = materialize(
        with_text_statistics(labelled).filter(~_fails_fixed_rules()).drop("text")
    )
    return learn_rules(examples, quality_features(), col("is_bad"), col("held_out"))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the quality rules on each row's text independently, without a shuffle.

    Adds the columns from :func:`with_text_statistics`, plus:
        base_failed: Whether the text is null, has under 50 words, or is over 50% repeated words.
        rejected_by: A description of the first matching learned rule, or null if none matches.
        kept: Whether the document passes both the fixed and the learned rules.
    """
    evaluated = with_text_statistics(docs).withColumns(
        {
            "base_failed": _fails_fixed_rules(),
            "rejected_by": first_match(rules, quality_features()),
        }
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )
