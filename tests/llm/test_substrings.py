"""Tests for substring deduplication across documents."""

import math
import random

import pytest

from lapledger.llm.substrings import doubling_levels, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    reference_tokenize,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def brute_force_deduplicate(rows, window):
    def get_ngrams(text):
        words = reference_tokenize(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    def sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            min_id_by_ngram[ngram] = min(
                min_id_by_ngram.get(ngram, math.inf), sort_key(doc_id)
            )
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if min_id_by_ngram[ngram] < sort_key(doc_id)
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [
            word
            for i, word in enumerate(reference_tokenize(text))
            if i not in removed_positions
        ]
        yield doc_id, len(reference_tokenize(text)), len(removed_positions), " ".join(
            kept_words
        ), sorted(removed_positions)


def outcome(result_df):
    for row in result_df.collect():
        removed_positions = [
            i for span in row.removed_spans for i in range(span.start, span.end)
        ]
        yield row.doc_id, row.n_words, row.n_removed, row.kept_text, removed_positions


def test_level_lengths_double_up_to_window_size():
    assert [level.length for level in doubling_levels(4, 13)] == [4, 8, 13]
    assert [level.length for level in doubling_levels(1, 16)] == [1, 2, 4, 8, 16]
    assert [(level.length, level.decides) for level in doubling_levels(4, 3)] == [
        (3, True)
    ]


@pytest.mark.parametrize(
    ("window", "first_window", "block_bytes"),
    [(13, 4, 3000), (9, 1, 3000), (1, 4, 3000), (6, 4, 50)],
)
def test_matches_brute_force_across_blocks(spark, window, first_window, block_bytes):
    """The last case creates enough blocks that messages between them must be relayed."""
    rng = random.Random(window)
    passage = generate_text(rng, 60).split()
    texts = [generate_text(rng, rng.randrange(80), vocabulary=2) for _ in range(40)]
    for length in (12, 13, 14, 30, 60) * 4:
        start = rng.randint(0, 60 - length)
        excerpt = "\n".join(passage[start : start + length])
        texts.append(
            f"{generate_text(rng, rng.randrange(5))} {excerpt} {generate_text(rng, rng.randrange(5))}"
        )
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    rows += [
        rows[45],
        (None, " ".join(passage)),
        (None, "only in rows without an id " * 3),
    ] * 2

    result_df = remove_repeated_passages(
        create_docs_df(spark, rows), window, first_window, block_bytes
    )
    assert sorted(outcome(result_df), key=repr) == sorted(
        brute_force_deduplicate(rows, window), key=repr
    )


def test_partial_matches_from_different_documents_are_not_duplicates(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [(1, " ".join(words[:12])), (2, " ".join(words[1:])), (3, " ".join(words))]
    result_df = remove_repeated_passages(create_docs_df(spark, rows))
    assert [row.n_removed for row in result_df.collect()] == [0, 0, 0]


def test_reuses_shuffle_with_long_text_and_many_duplicates(spark):
    long_text = generate_text(random.Random(0), 200_000)
    rows = [
        (5, long_text),
        (4, long_text[-3000:]),
        *((n, long_text[:500]) for n in range(6, 2000)),
    ]
    result_df = remove_repeated_passages(
        create_docs_df(spark, rows), block_bytes=1 << 19
    )
    assert sorted(outcome(result_df)) == sorted(brute_force_deduplicate(rows, 13))
    assert get_physical_plan(result_df).count("ReusedExchange") == 3


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(1, "a b")]), "n_words", "topic", "recipient", "_block"
    )
    row = remove_repeated_passages(docs_df).first()
    assert row.n_words == 2
    assert {row[name] for name in ("extra.column", "topic", "recipient", "_block")} == {
        "theirs"
    }
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []
