"""Tests for text statistics, decision lists and the quality filter."""

import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod, xxhash64

from lapledger.llm import quality
from lapledger.llm.decision_list import Condition, Rule, first_match, learn_rules
from lapledger.llm.jobs import read_table
from lapledger.llm.staging import materialize
from lapledger.llm.text_statistics import with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    reference_tokenize,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_quality_metrics(text):
    words, text = reference_tokenize(text), text or ""
    lines = [line for line in text.split("\n") if reference_tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_capitals": sum(unicodedata.category(char) == "Lu" for char in text),
        "n_digits": sum(map(text.count, "0123456789")),
        "n_stops": sum(map(text.count, ".!?")),
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a b c", "a a a a", "a b c a b c", "<#> $5 & 7%! *|"]
    texts.append(generate_text(rng, 150_000, vocabulary=90))
    texts += [
        "".join(rng.choices("aB. \n\t#", k=rng.randrange(120))) for _ in range(200)
    ]
    for row in with_text_statistics(create_docs_df(spark, enumerate(texts))).collect():
        assert row.asDict() == {
            "doc_id": row.doc_id,
            "text": row.text,
            **reference_quality_metrics(row.text),
        }


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("word"))
    grouped_by_hash = words_df.groupBy(F.hash("word", lit("b"), lit("c")))
    word_pairs_df = grouped_by_hash.agg(
        F.min("word").alias("one"), F.max("word").alias("other")
    )
    _, word_a, word_b = word_pairs_df.where("one != other").first()
    texts = [f"{word_a} b c {word_b} b c", f"{word_a} b c {word_b} b c {word_a} b c"]
    stats_df = with_text_statistics(create_docs_df(spark, enumerate(texts)))
    assert dict(stats_df.select("doc_id", "n_repeat_words").collect()) == {0: 0, 1: 6}


def test_learns_known_conjunctions_despite_label_noise(spark):
    def uniform(name):
        return pmod(xxhash64("id", lit(name)), lit(1000)) / 1000

    x, y, z = features = [col(name) for name in "xyz"]
    true_label = ((x > 0.5) & (y <= 0.3)) | (z <= 0.05)
    features_df = spark.range(6000).select(
        "id", *(uniform(name).alias(name) for name in "xyz")
    )
    labeled_df = materialize(
        features_df.withColumn("bad", true_label != (uniform("noise") < 0.03))
    )
    features_by_name = dict(zip("xyz", features))
    rules = learn_rules(labeled_df, features_by_name, col("bad"), col("id") % 3 == 0)

    learned_conditions = [
        {(cond.feature, cond.above) for cond in rule.conditions} for rule in rules[:2]
    ]
    assert learned_conditions == [{("x", True), ("y", False)}, {("z", False)}]
    assert (
        features_df.where(
            first_match(rules, features_by_name).isNotNull() != true_label
        ).count()
        < 60
    )


def test_learned_rules_generalize_to_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.01", n) for n in ("documents", "labels")
    )
    is_train = col("doc_id") % 2 == 0
    rules = quality.learn_quality_rules(docs_df, labels_df.where(is_train))
    predictions_df = quality.apply_quality_rules(docs_df, rules).join(
        labels_df.where(~is_train), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in predictions_df.where("NOT base_failed").collect()
    )
    assert confusion_matrix[0, False] >= 10
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )


def test_applies_base_rules_then_first_matching_learned_rule(spark):
    def make_text(num_distinct, num_repeated=0, suffix=""):
        return " ".join(
            [*(f"w{n}{suffix}" for n in range(num_distinct)), *["again"] * num_repeated]
        )

    rules = [
        Rule(
            (Condition("symbol_share", True, 0.1), Condition("word_length", False, 9))
        ),
        Rule((Condition("stops_per_word", True, 0.5),)),
    ]
    texts = [None, make_text(49), make_text(50), make_text(30, 30), make_text(30, 31)]
    texts += [make_text(60, suffix="#!"), make_text(60, suffix="!")]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, enumerate(texts)), "kept", "N_WORDS", "value"
    )
    result_df = quality.apply_quality_rules(docs_df, rules)
    assert [
        (r.base_failed, r.rejected_by, r.kept)
        for r in result_df.orderBy("doc_id").collect()
    ] == [
        (True, None, False),
        (True, None, False),
        (False, None, True),
        (False, None, True),
        (True, None, False),
        (False, "symbol_share > 0.1 and word_length <= 9", False),
        (False, "stops_per_word > 0.5", False),
    ]
    plan = get_physical_plan(result_df.where("kept"))
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
    assert plan.count("array_remove(split(") == 1


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (None, 0), (99, 0)], [(0, 0), (1, 0)]]
)
def test_learns_no_rules_from_empty_or_single_class_labels(spark, labels):
    docs_df = create_docs_df(
        spark, [(n, generate_text(random.Random(n), 80)) for n in (0, 0, 1, None)]
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    assert (
        quality.learn_quality_rules(
            with_conflicting_columns(docs_df, "quality", "is_bad"), labels_df
        )
        == []
    )
    assert [row.kept for row in quality.apply_quality_rules(docs_df, []).collect()] == [
        True
    ] * 4
