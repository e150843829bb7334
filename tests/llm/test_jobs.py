"""Tests for the corpus jobs and pipeline on sample and edge-case tables."""

import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from lapledger import cli
from lapledger.llm import jobs, jobs_sql
from lapledger.llm.__main__ import build_parser
from lapledger.llm.staging import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support.compare import rows

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake password for testing.
TEXT_WITH_SECRET = "é password: made-up-123"


def write_corpus(spark, data_dir, texts):
    doc_rows = [
        (doc_id, text, None, (None, "a", "a", "a")[doc_id % 4], -1)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA),
        "kept",
        "row",
        "findings",
        "epoch",
    )
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    clean_texts = [generate_text(random.Random(seed), 100) for seed in range(40)]
    texts = [
        f"{TEXT_WITH_SECRET} {clean_texts[0]}",
        *clean_texts[1:],
        *EDGE_CASE_TEXTS * 2,
        clean_texts[1],
        f"{clean_texts[2].upper()} more",
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


@pytest.mark.parametrize("corpus", ["sample", "odd"])
@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages"])
def test_job_matches_reference_sql(spark, sample_dir, odd_corpus, name, corpus):
    data_dir = {"sample": sample_dir, "odd": odd_corpus}[corpus]
    path = Path(data_dir) / "documents.parquet"
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view("documents")
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    result = getattr(jobs, name)(spark, data_dir)
    assert result.columns == expected.column_names
    assert rows(result) == rows(expected)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    scores = jobs.perplexity_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in scores
    )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_findings_are_reported_with_offsets(spark, odd_corpus):
    row_with_secret, *clean_rows = rows(jobs.secret_findings(spark, odd_corpus))
    assert row_with_secret == (
        0,
        1,
        0,
        0,
        hashlib.sha256(b"assign:2:23").hexdigest(),
        "assign:2:23",
    )
    assert {row[1:] for row in clean_rows} == {
        (0, 0, 0, hashlib.sha256().hexdigest(), "")
    }


def test_full_assignment_span_is_reported_before_nested_findings(spark, tmp_path):
    # Fake keys and login for testing.
    text = f"🙂 API_KEY = '{'ab12' * 6}' token:AKIA{'MADEUP00' * 2} user=alice"
    strong_findings = "assign:2:37,hex:13:37,assign:39:65,access:45:65"
    assert rows(jobs.secret_findings(spark, write_corpus(spark, tmp_path, [text]))) == [
        (
            0,
            2,
            1,
            1,
            hashlib.sha256(strong_findings.encode()).hexdigest(),
            f"{strong_findings},account:71:76",
        )
    ]


def test_shard_metadata_matches_source_texts(spark, odd_corpus):
    texts_by_id = dict(rows(jobs.read_table(spark, odd_corpus), "doc_id text"))
    for entry in jobs.shard_placement(spark, odd_corpus).collect():
        text_bytes = (texts_by_id.pop(entry.doc_id) or "").encode()
        assert (entry.size, entry.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert entry.shard in range(8) and entry.grown_shard in (entry.shard, 8)
    assert not texts_by_id


def test_job_runs_from_cli(odd_corpus, capsys):
    cli.main(["fingerprints", "--input", odd_corpus, "--bins", "32"], build_parser())
    assert re.search(r"\|[0-9a-f]{32}\|", capsys.readouterr().out)


def test_each_pipeline_stage_produces_expected_output(spark, odd_corpus):
    docs_df = jobs.read_table(spark, odd_corpus)
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert len(filtered) == 42
    assert sorted(row.doc_id for row in deduplicated) == list(range(40))
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text.startswith("é password: [REDACTED] w")
    assert changed_row.n_chars == len(changed_row.text)
    assert set(mixed) < set(redacted)
    assert Counter(row.source for row in mixed) == {None: 15, "a": 25}
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trip and row.n_tokens > 100 and row.kept == "theirs"
        for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
