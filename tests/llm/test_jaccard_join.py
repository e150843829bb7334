"""Tests for the Jaccard similarity join and near-duplicate clustering."""

import random
from itertools import combinations

import pytest

from lapledger.llm import jaccard_join
from lapledger.llm.shingle_sets import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_docs_df,
    jaccard,
    generate_text,
    reference_shingles,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def generate_near_duplicates(seed):
    """Generate near duplicates, edit chains, texts sharing a passage and small-vocabulary texts."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS * 2
    shared_passage = generate_text(rng, 70)
    for length in (12, 40, 120):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(25)
        ]
    chained_text = generate_text(rng, 90)
    for _ in range(20):
        chained_text = apply_random_edits(rng, chained_text, 1)
        texts.append(chained_text)
    texts += [
        f"{generate_text(rng, rng.randrange(12))} {shared_passage}".upper()
        for _ in range(20)
    ]
    texts += [generate_text(rng, rng.randint(1, 60), vocabulary=2) for _ in range(30)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def brute_force_similar_pairs(rows, similarity):
    shingle_sets = sorted(
        (doc_id, reference_shingles(text, similarity.shingle_words))
        for doc_id, text in rows
    )
    return {
        (left_id, right_id): jaccard(left, right)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    }


def brute_force_clusters(rows, similarity):
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id in brute_force_similar_pairs(rows, similarity):
        merged = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged, merged))
    shingle_size = similarity.shingle_words
    return {
        (doc_id, len(reference_shingles(text, shingle_size)), min(clusters[doc_id]))
        for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 50)], ids=str
)
def test_clusters_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(similarity.percent)
    result = jaccard_join.near_duplicate_classes(
        create_docs_df(spark, rows), similarity, 10_000
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_clusters(rows, similarity)
    )


def test_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(1)
    representatives = {
        frozenset(reference_shingles(text, 5)): (doc_id, text)
        for doc_id, text in sorted(rows, reverse=True)
    }
    result = jaccard_join.find_similar_pairs(
        create_docs_df(spark, rows), block_bytes=10_000
    ).collect()
    assert len(result) > 100
    expected = brute_force_similar_pairs(representatives.values(), SimilarityConfig())
    assert {(row.doc_id, row.other_id): row.jaccard for row in result} == pytest.approx(
        expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result = jaccard_join.near_duplicate_classes(
        create_docs_df(spark, rows), SimilarityConfig(1, 85)
    )
    assert sorted(map(tuple, result.collect())) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_verified = jaccard_join._verified

    def spy_verified(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verified)
    rng = random.Random(0)
    original = generate_text(rng, 200)
    long_text = generate_text(rng, 150_000)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1500)] + [
        original
    ] * 1500
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    result = jaccard_join.near_duplicate_classes(
        create_docs_df(spark, enumerate(texts))
    )
    assert dict(result.groupBy("component_id").count().collect()) == {0: 3000, 3000: 2}
    assert sum(comparison_counts) < 2 * 1500


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 100) for seed in range(3)
    )
    expected_rows = [
        (3, text_a),
        (3, text_b),
        (None, text_c),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicate_rows = [
        (3, text_a),
        (4, f"{text_a} more"),
        (None, text_a),
        (None, text_c),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, expected_rows + duplicate_rows),
        "row",
        "own",
        "copy",
        "component_id",
    )
    result = jaccard_join.drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    assert sorted((row[:2] for row in result.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_empty_table(spark):
    assert (
        jaccard_join.near_duplicate_classes(create_docs_df(spark, [])).collect() == []
    )
