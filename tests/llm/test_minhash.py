"""Tests for one-permutation MinHash fingerprints."""

import random
from statistics import fmean

import pytest

from lapledger.llm.minhash import MinHash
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


def estimate_similarities(spark, minhash, pairs):
    pairs_df = spark.createDataFrame(pairs, "ours string, theirs string").coalesce(1)
    pairs_df = minhash.with_fingerprint(
        minhash.with_fingerprint(pairs_df, "ours", "a"), "theirs", "b"
    )
    return [row[0] for row in pairs_df.select(minhash.likeness("a", "b")).collect()]


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits):
    rng, pairs = random.Random(bits), []
    for length in (12, 60, 3000):
        for _ in range(100):
            text = generate_text(rng, length)
            pairs.append((text, f"{apply_random_edits(rng, text, length // 15)} end"))
    estimates = estimate_similarities(spark, MinHash(bits=bits), pairs)
    exact_similarities = [
        jaccard(reference_shingles(left, 5), reference_shingles(right, 5))
        for left, right in pairs
    ]
    errors = [
        estimate - exact for estimate, exact in zip(estimates, exact_similarities)
    ]
    for start in (0, 100, 200):
        assert abs(fmean(errors[start : start + 100])) < 0.02
    assert fmean(error**2 for error in errors) ** 0.5 < (0.07 if bits == 1 else 0.045)


def test_similarity_is_low_for_unrelated_texts_and_one_for_equivalent_texts(spark):
    rng = random.Random(0)
    unrelated_pairs = [
        (generate_text(rng, length), generate_text(rng, length))
        for length in (1, 2, 5, 6, 50, 900) * 20
    ]
    unrelated_pairs += [("", "word"), (None, generate_text(rng, 100))]
    equivalent_pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " "),
        ("A  b\nc", "a b C"),
    ]
    estimates = estimate_similarities(
        spark, MinHash(), unrelated_pairs + equivalent_pairs
    )
    assert all(0 <= estimate < 0.08 for estimate in estimates[: len(unrelated_pairs)])
    assert set(estimates[len(unrelated_pairs) :]) == {1.0}


def test_long_texts_are_not_truncated(spark):
    prefix, left_suffix, right_suffix = (
        generate_text(random.Random(seed), 200_000) for seed in range(3)
    )
    (estimate,) = estimate_similarities(
        spark, MinHash(), [(f"{prefix} {left_suffix}", f"{prefix} {right_suffix}")]
    )
    assert estimate == pytest.approx(1 / 3, abs=0.1)


def test_fingerprint_depends_only_on_text(spark):
    texts = EDGE_CASE_TEXTS * 200
    random.Random(0).shuffle(texts)
    docs_df = with_conflicting_columns(
        create_docs_df(spark, ((None, text) for text in texts)), "Fingerprint"
    )
    result = MinHash().with_fingerprint(docs_df)
    assert result.columns == ["doc_id", "text", "extra.column", "fingerprint"]
    distinct_pairs = {(row.text, row.fingerprint) for row in result.collect()}
    assert len(distinct_pairs) == len(EDGE_CASE_TEXTS)
    assert {len(fingerprint) for _, fingerprint in distinct_pairs} == {256}
    assert MinHash().with_fingerprint(docs_df.limit(0)).collect() == []


def test_rejects_invalid_bit_width():
    with pytest.raises(ValueError, match="bits"):
        MinHash(bits=3)
