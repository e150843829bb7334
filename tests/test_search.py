"""Tests that similarity joins find every match that a brute-force pairwise comparison finds."""

import random
import re
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from lapledger.operators import search, similarity
from lapledger.operators.components import connected_components
from lapledger.operators.similarity import similarity_edges, with_trigram_set
from tests.support.compare import rows
from tests.support.tables import create_df

DRIVER_COLUMNS = "id bigint, full_name string, birthdate date"


def _trigrams(text: str) -> set[str]:
    words = (f"  {word} " for word in re.findall(r"[^\W_]+", text.lower()))
    return {word[start : start + 3] for word in words for start in range(len(word) - 2)}


def _similar_pairs(names: list[str], threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(map(_trigrams, names)), 2)
        if left and Fraction(len(left & right), len(left | right)) >= threshold
    ]


def _generate_name_variants(rng: random.Random) -> list[str]:
    """Generate random names of 1 to 120 characters, each with several misspelled variants."""
    names = []
    for length in (1, 1, 2, 3, 5, 8, 12, 20, 36, 40, 44, 58, 70, 120):
        name = "".join(rng.choices("abcdefg ", k=length))
        for _ in range(7):
            names.append(name)
            position = rng.randint(0, len(name))
            typo = rng.choice(["", "h", " a", "ab "])
            name = name[:position] + typo + name[position + rng.randint(0, 2) :]
    return names


def test_search_matches_by_trigram_jaccard_similarity_or_substring(spark):
    terms = create_df(
        spark, "term string", [("word",), ("suzuca circuit",), ("bahrain",)]
    )
    names = [("two words",), ("Suzuka Circuit",), ("Bahrain International Circuit",)]
    tracks = create_df(spark, "name string", names)
    assert rows(search.trigram_search(terms, tracks, "name")) == [
        ("suzuca circuit", "Suzuka Circuit", 12, 12 / 18),
        ("word", "two words", 4, 4 / 11),
    ]
    matches = rows(search.pattern_search(terms, tracks, "name"))
    assert matches == [
        ("bahrain", "Bahrain International Circuit"),
        ("word", "two words"),
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_similarity_join_matches_brute_force(spark, threshold):
    names = _generate_name_variants(random.Random(11))
    expected = _similar_pairs(names, Fraction(threshold))
    driver_rows = [(driver_id, name, None) for driver_id, name in enumerate(names)]
    drivers = create_df(spark, DRIVER_COLUMNS, driver_rows)
    actual = search.similar_driver_names(drivers, float(threshold))
    assert expected and rows(actual, "driver_a driver_b") == expected


def test_zero_threshold_is_rejected(spark):
    terms = create_df(spark, "term string", [("a",)])
    with pytest.raises(ValueError, match="threshold"):
        search.trigram_search(terms, terms.toDF("name"), "name", threshold=0)


def test_identical_names_are_grouped_without_generating_all_pairs(spark):
    drivers = spark.range(30_000).selectExpr(
        "id",
        "'Test Driver' AS full_name",
        "date_from_unix_date(int(id % 2)) AS birthdate",
    )
    groups = search.duplicate_driver_groups(drivers).drop("driver_id").distinct()
    assert rows(groups) == [(0, 15_000), (1, 15_000)]


def test_near_duplicates_are_connected_with_few_edges_per_record(spark):
    # The name is fictional.
    near_duplicates = spark.range(3000).selectExpr(
        "id", "concat('Maximiliane von Hohenbruck-Waldegg ', id) AS name", "1 AS block"
    )
    edges = similarity_edges(with_trigram_set(near_duplicates, "name"), 0.7).distinct()
    assert edges.count() < 3000 * 40
    assert rows(connected_components(edges)) == [(node, 0) for node in range(1, 3000)]


@pytest.mark.parametrize("seed", [17, 19])
def test_duplicate_groups_are_connected_components_of_compatible_pairs(spark, seed):
    rng = random.Random(seed)
    names = _generate_name_variants(rng) * 2
    birthdates = rng.choices(
        [None, *(date(1990, 1, day) for day in range(1, 9))], k=len(names)
    )
    labels = list(range(len(names)))
    for a, b in _similar_pairs(names, Fraction("0.7")):
        if birthdates[a] == birthdates[b] or None in (birthdates[a], birthdates[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    drivers = create_df(
        spark, DRIVER_COLUMNS, zip(range(len(names)), names, birthdates)
    )
    expected = [
        (driver_id, label, labels.count(label))
        for driver_id, label in enumerate(labels)
    ]
    assert rows(search.duplicate_driver_groups(drivers)) == expected


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(13).sample(range(150), 150)
    chains = [nodes[:120], nodes[120:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(999, 999)]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node > min(chain)
    )
    assert (
        rows(connected_components(create_df(spark, "a bigint, b bigint", edges)))
        == expected
    )


def test_candidate_pairs_for_hot_signature_are_spread_across_partitions(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed = spark.range(400).selectExpr(
        "id set_id", "9 size", "9 reach", "id div 400 signature"
    )
    pair_counts = (
        similarity._candidates(skewed, skewed, 0.5)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [count for (count,) in rows(pair_counts, "count")]
    assert sum(partition_sizes) == 400**2 and max(partition_sizes) < 400**2 / 2
