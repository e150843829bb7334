"""Tests for SentencePiece encoding and decoding."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import TrainerSpec

from lapledger.llm.jobs import read_table
from lapledger.llm.pieces import PieceModel, decode_pieces, encode_pieces
from lapledger.llm.viterbi import segment_words, unigram_step
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark)


@pytest.fixture(scope="module")
def scrambled():
    rng = random.Random(0)
    fragments = [
        *"aeinst .\n\r\t;)é漢🙂𓀀=-0",
        "  ",
        "the",
        "ing",
        "tion",
        " " * 9,
        "====",
        "The",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 50))) for _ in range(600)]


def assert_ids_match_library(docs_df, model):
    reference_tokenizer = SentencePieceProcessor(model_proto=model.content)
    rows = encode_pieces(docs_df, model).collect()
    for row in rows:
        assert row.token_ids == (
            None if row.text is None else reference_tokenizer.encode(row.text)
        )
        assert row.n_tokens == len(row.token_ids or [])
    return rows


def test_bpe_ids_match_sentencepiece(spark, sample_dir, model, scrambled):
    texts = [
        *EDGE_CASE_TEXTS,
        *scrambled,
        generate_text(random.Random(0), 100_000),
        " " * 100,
    ]
    docs_df = create_docs_df(spark, enumerate(texts)).union(
        read_table(spark, sample_dir)["doc_id", "text"]
    )
    assert all(row.round_trip for row in assert_ids_match_library(docs_df, model))


def test_unigram_ids_match_sentencepiece(spark, tmp_path, model, scrambled):
    # Build a unigram model with the same vocabulary, random scores and whitespace collapsing.
    model_proto = model.parsed()
    rng = random.Random(0)
    model_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    for piece in model_proto.pieces:
        piece.score = -rng.randrange(2048, 16384) / 1024
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    unigram_model = PieceModel.load(spark, str(tmp_path / "unigram.model"))
    assert_ids_match_library(create_docs_df(spark, enumerate(scrambled)), unigram_model)


def test_each_trie_node_is_scored_once():
    step = unigram_step({"car": -1, "ca": -1, "rt": -1, "t": -2, "s": -1, "on": -1})
    visited = []

    def spy_step(word, states):
        visited.append(word[: len(states)])
        return step(word, states)

    words = ["carts", "car", "cat", "cart", "carton", "x"]
    assert dict(segment_words(words, spy_step)) == {
        "car": ["car"],
        "cart": ["ca", "rt"],
        "carton": ["ca", "rt", "on"],
        "carts": ["ca", "rt", "s"],
        "cat": ["ca", "t"],
        "x": ["x"],
    }
    assert visited == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_encode_decode_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "a literal ▁ mark", "<s> <unk> <0x41>"] * 2
    docs_df = with_conflicting_columns(
        create_docs_df(spark, ((None, text) for text in texts)), "token_ids"
    )
    decoded = decode_pieces(encode_pieces(docs_df, model), model).collect()
    assert [(row.text, row["extra.column"]) for row in decoded] == [
        (t, "theirs") for t in texts
    ]
    assert decode_pieces(encode_pieces(docs_df.limit(0), model), model).collect() == []


def test_decoding_skips_control_tokens_and_replaces_invalid_tokens(spark, model):
    bos_id, eos_id, lead_byte_id = 1, 2, 3 + 0xC3
    hello_ids = SentencePieceProcessor(model_proto=model.content).encode("hello")
    id_sequences = [
        [bos_id, *hello_ids, eos_id],
        [*hello_ids, None, -5, 10**6],
        [lead_byte_id],
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_sequences], "token_ids array<int>"
    )
    decoded = [row.text for row in decode_pieces(tokens_df, model).collect()]
    assert decoded == ["hello", "hello" + " ⁇ " * 3, "�"]
