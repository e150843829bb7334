"""Tests for temperature-based source mixing."""

import math
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from lapledger.llm import mixing
from lapledger.llm.mixing import MixtureConfig
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

SOURCE_SIZES = {"web": 90_000, "books": 9_000, None: 900, "letters": 100}
DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def entropy(weights):
    return -sum(
        weight / sum(weights) * math.log(weight / sum(weights)) for weight in weights
    )


def collect_source_weights(spark, config):
    sizes_df = spark.createDataFrame(
        [*SOURCE_SIZES.items(), ("blank", 0)], "source string, n_tokens long"
    )
    return {
        row.source: row for row in mixing.source_weights(sizes_df, config).collect()
    }


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 20)
    ]
    rows = [
        (doc_id, source, "word " * (10, 30, 20, 25, 15)[doc_id % 5])
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


@pytest.mark.parametrize("target", [0.0, 0.6, 1.0])
def test_weights_match_target_entropy(spark, target):
    plan = collect_source_weights(spark, MixtureConfig(target, max_repetition=1000))
    base_entropy = entropy(SOURCE_SIZES.values())
    exponent = plan["web"].exponent
    assert entropy([row.weight for row in plan.values()]) == pytest.approx(
        base_entropy + target * (math.log(4) - base_entropy), abs=1e-5
    )
    total_weight = sum(size**exponent for size in SOURCE_SIZES.values())
    expected = {
        source: size**exponent / total_weight for source, size in SOURCE_SIZES.items()
    }
    assert {source: row.weight for source, row in plan.items()} == pytest.approx(
        expected
    )


def test_max_repetition_overrides_target_entropy(spark):
    plan = collect_source_weights(spark, MixtureConfig(1.0, max_repetition=6, budget=2))
    assert max(row.quota / row.source_tokens for row in plan.values()) == 6
    assert sum(row.quota for row in plan.values()) == pytest.approx(200_000, abs=2)


def test_sampling_fills_each_quota_block_by_block(spark, docs):
    config = MixtureConfig(block_tokens=400)
    samples = mixing.draw_mixture(docs, config).collect()
    for source, plan in collect_source_weights(spark, config).items():
        source_rows = sorted(
            (row for row in samples if row.source == source),
            key=lambda row: row.progress,
        )
        end_offsets = [row.token_offset + row.n_tokens for row in source_rows]
        assert [row.token_offset for row in source_rows] == [0, *end_offsets[:-1]]
        assert abs(end_offsets[-1] - plan.quota) <= 15
        epochs = plan.quota / plan.source_tokens
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            int(epochs),
            math.ceil(epochs),
        }
        blocks = [
            block for block, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(blocks) == len(set(blocks))
        if source == "books":
            first_epoch, second_epoch = (
                [block for epoch, block in blocks if epoch == n] for n in (0, 1)
            )
            assert first_epoch[: len(second_epoch)] != second_epoch
    assert Counter(
        mixing.draw_mixture(docs.repartition(7), config).collect()
    ) == Counter(samples)


def test_sampling_edge_case_rows_preserves_columns(spark):
    rows = [(doc_id, "only", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "only", "no id"),
        (50, "only", "long " * 100_000),
        *[(51, "only", "twin")] * 2,
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "weight", "quota", "_identity"
    )
    mixed = mixing.mix_documents(docs_df, MixtureConfig(budget=2)).collect()
    assert Counter(row[:3] for row in mixed) == Counter(rows[4:] * 2)
    assert {(row.weight, row.quota, row["_identity"]) for row in mixed} == {
        (1, "theirs", "theirs")
    }


def test_sample_is_empty_without_tokens(spark, docs):
    assert mixing.mix_documents(docs.limit(0)).collect() == []
    assert mixing.draw_mixture(docs, tokens=lit(0)).collect() == []


def test_rejects_budget_above_max_repetition():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=5, max_repetition=4)
