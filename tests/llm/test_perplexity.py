"""Tests for the hierarchical Pitman-Yor language model."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lapledger.llm.perplexity import score_documents
from lapledger.llm.restaurants import PitmanYor
from lapledger.llm.seating import sample_table_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    reference_tokenize,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

FAST_PITMAN_YOR = PitmanYor(burn_in=1, samples=2)


def table_count_distribution(customers, new_table_weight, discount):
    """Compute Chinese restaurant process table-count probabilities, one customer at a time."""
    log_weights = np.array([-np.inf, 0.0])
    for num_seated in range(1, customers):
        log_join_weights = log_weights + np.log(
            num_seated - discount * np.arange(num_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_join_weights, -np.inf),
            np.append(-np.inf, log_weights + np.log(new_table_weight)),
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize(
    ("customers", "pull", "discount"),
    [
        *product([1, 2, 7, 300, 3000], [0.05, 3, 400], [0.8]),
        (5000, 30, 0.4),
        (1500, 1e7, 0.8),
    ],
)
def test_sampled_table_counts_match_conditional_distribution(customers, pull, discount):
    num_samples = 4000
    args = (
        np.full(num_samples, customers),
        np.full(num_samples, pull),
        discount,
        np.random.default_rng(0),
    )
    frequencies = (
        np.bincount(sample_table_counts(*args), minlength=customers + 1) / num_samples
    )
    assert (
        np.abs(
            np.cumsum(frequencies - table_count_distribution(customers, pull, discount))
        ).max()
        < 0.04
    )


def test_table_count_sampling_scales_to_a_trillion_customers():
    (table_count,) = sample_table_counts(
        np.array([10**12]), np.array([8000.0]), 0.8, np.random.default_rng(0)
    )
    assert table_count == pytest.approx(10_000, rel=0.05)


def test_counts_and_base_scores_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng, rng.randrange(60), 300) for _ in range(60)),
    ]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (None, "no id"),
        (1000, generate_text(rng, 100_000, 50)),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "score", "is_training", "topic"
    )
    scores = score_documents(
        docs_df, col("doc_id") % 3 != 0, FAST_PITMAN_YOR, block_bytes=60_000
    ).collect()

    tokens_by_id = {
        doc_id: [*reference_tokenize(text, fold_case=True), None]
        for doc_id, text in rows
    }
    counts = Counter(
        token
        for doc_id, _ in rows
        if doc_id and doc_id % 3
        for token in tokens_by_id[doc_id]
    )
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        token_counts = [counts[token] for token in tokens_by_id[row.doc_id]]
        held_out = not (row.doc_id and row.doc_id % 3)
        assert row[1:5] == (
            held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        expected_base_score = np.log10(
            (np.array(token_counts) + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert row.base_score == pytest.approx(expected_base_score)
        assert -math.inf < row.score < 0

    rescored_df = score_documents(
        docs_df.repartition(5), col("doc_id") % 3 != 0, FAST_PITMAN_YOR, 60_000
    )
    assert Counter(rescored_df.collect()) == Counter(scores)


def test_probabilities_of_all_texts_sum_to_one(spark):
    rng = random.Random(1)
    words = ["w0", "w1", "w2", "unseen"]
    training_rows = [(-1, generate_text(rng, rng.randrange(9), 3)) for _ in range(300)]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first, second in product(words, words)),
    ]
    docs_df = create_docs_df(spark, [*training_rows, *enumerate(eval_texts)])
    scores = score_documents(
        docs_df, col("doc_id") < 0, FAST_PITMAN_YOR, block_bytes=3000
    ).collect()
    probs = {eval_texts[row.doc_id]: 10**row.score for row in scores if row.held_out}

    # In a bigram model, appending a word multiplies a text's probability by a factor that depends
    # only on that word and the previous one, so the sum over all texts is a geometric series.
    factors = [
        [probs[f"{previous} {word}"] / probs[previous] for word in words]
        for previous in words
    ]
    continuation_sums = np.linalg.solve(
        np.eye(len(words)) - factors, np.ones(len(words))
    )
    assert probs[""] + np.dot(
        [probs[word] for word in words], continuation_sums
    ) == pytest.approx(1)


def test_deterministic_table_counts_give_closed_form_probability(spark):
    model = PitmanYor(discount=0.5, strength=1, burn_in=0, samples=1)
    docs_df = create_docs_df(spark, [(0, "a b"), (1, "B new")])
    training_row, held_out_row = sorted(
        score_documents(docs_df, col("doc_id") == 0, model).collect()
    )
    oov_prob = (1 + 0.5 * 3) / 4 / (1 + 3)
    in_vocab_prob = (1 - 0.5) / (1 + 3) + oov_prob
    assert 10**training_row.score == pytest.approx(
        ((0.5 + 1.5 * in_vocab_prob) / 2) ** 3
    )
    assert 10**held_out_row.score == pytest.approx(
        0.75 * in_vocab_prob * 0.75 * oov_prob * in_vocab_prob
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = PitmanYor(burn_in=0, samples=1)
    docs_df = create_docs_df(spark, [(1, "some words"), (2, None)])
    scores = sorted(score_documents(docs_df, lit(False), model).collect())
    assert list(map(tuple, scores)) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]
    assert score_documents(docs_df.limit(0), lit(True), model).collect() == []
