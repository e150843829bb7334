"""Encode documents as SentencePiece token ids and decode them back to text."""

import os
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lapledger.llm.batches import ComputeFn, with_computed_columns
from lapledger.llm.viterbi import merge_step, segment_words, unigram_step
from lapledger.llm.words import lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
# Capped because the model file is sent to every executor.
MAX_MODEL_BYTES = 64 << 20

_SPACE_MARK = "▁"
_PieceType = ModelProto.SentencePiece
_STEPS = {TrainerSpec.UNIGRAM: unigram_step, TrainerSpec.BPE: merge_step}
# An encoder clears its word-to-ids cache once it exceeds this many entries.
_WORD_CACHE_SIZE = 600_000


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece unigram or BPE model."""

    content: bytes

    def __post_init__(self) -> None:
        if len(self.content) > MAX_MODEL_BYTES:
            raise ValueError(f"A model file has at most {MAX_MODEL_BYTES} bytes.")
        proto = self.parsed()
        if proto.trainer_spec.model_type not in _STEPS:
            raise ValueError("Only unigram and BPE models are supported.")
        for entry in proto.pieces:
            if (
                entry.type == _PieceType.USER_DEFINED
                or _SPACE_MARK in entry.piece.lstrip(_SPACE_MARK)
            ):
                raise ValueError(
                    f"The piece {entry.piece!r} is user-defined or spans two words."
                )

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a model from any Spark-readable path, or the default model in ``$TOKENIZER_DIR``."""
        if path is None:
            with open(
                os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
            ) as file:
                return cls(file.read())
        return cls(bytes(spark.read.format("binaryFile").load(path).first().content))

    def parsed(self) -> ModelProto:
        """Parse the model into a protobuf message with its pieces and settings."""
        return ModelProto.FromString(self.content)


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex matching a word: optional spaces, then a run from one character set.

    Two characters are in the same set if they co-occur in a piece, directly or transitively. No
    piece can therefore span two words, and a word is segmented only once whether or not it is
    followed by punctuation such as a comma.
    """
    charsets: list[set[str]] = []
    for piece in pieces:
        chars = set(word := piece.lstrip(" "))
        if len(word) > 1 and not any(chars <= charset for charset in charsets):
            merged = chars.union(*(charset for charset in charsets if charset & chars))
            charsets = [
                merged,
                *(charset for charset in charsets if not charset & chars),
            ]
    charsets.sort(key=len, reverse=True)
    alternatives = "".join(
        f"[{re.escape(''.join(sorted(charset)))}]+|" for charset in charsets
    )
    return re.compile(f" *(?:{alternatives}[^ ])| +")


class _Encoder:
    """Encodes batches of text as token ids, using plain spaces instead of the U+2581 marker."""

    def __init__(self, model: PieceModel):
        proto = model.parsed()
        self._ids, scores, self._byte_ids = {}, {}, {}
        for piece_id, entry in enumerate(proto.pieces):
            packed_id = array("i", [piece_id]).tobytes()
            if entry.type == _PieceType.NORMAL:
                piece = entry.piece.replace(_SPACE_MARK, " ")
                self._ids[piece], scores[piece] = packed_id, entry.score
            elif entry.type == _PieceType.BYTE:
                self._byte_ids[int(entry.piece[1:-1], 16)] = packed_id
            elif entry.type == _PieceType.UNKNOWN:
                self._unknown_id = packed_id
        self._step = _STEPS[proto.trainer_spec.model_type](scores)
        self._known: dict[str, bytes] = {}

        spec = proto.normalizer_spec
        normalizes = spec.precompiled_charsmap or spec.remove_extra_whitespaces
        self._normalizer = (
            SentencePieceProcessor(model_proto=model.content) if normalizes else None
        )
        self._prefix = " " if spec.add_dummy_prefix else ""
        self._marked_words = _word_pattern(scores)

    def _marked(self, text: str) -> str:
        if self._normalizer is None:
            return self._prefix + text
        return self._normalizer.normalize(text).replace(_SPACE_MARK, " ")

    def _ids_of(self, pieces: list[str]) -> bytes:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return b"".join(ids)

    def _ids_by_word(self, words: list[str]) -> pa.ListArray:
        """Return the token ids for each of the distinct words, segmenting only on a cache miss."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        packed_ids = list(map(self._known.get, words))
        cache_misses = {
            words[i]: i for i, cached in enumerate(packed_ids) if cached is None
        }
        for word, pieces in segment_words(cache_misses, self._step):
            packed_ids[cache_misses[word]] = self._known[word] = self._ids_of(pieces)
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, packed_ids))) // ids.itemsize, ids
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        split_words = self._marked_words.findall
        words = [
            split_words(self._marked(text)) if text else []
            for text in texts.to_pylist()
        ]
        documents = pa.array(words, pa.list_(pa.string()))
        dict_encoded = documents.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = self._ids_by_word(distinct_words).take(dict_encoded.indices)
        offsets = ids_by_word.offsets.take(documents.offsets)
        return pa.ListArray.from_arrays(
            offsets, ids_by_word.values, mask=texts.is_null()
        )


class _Decoder:
    """Decodes batches of token id lists to text."""

    def __init__(self, model: PieceModel):
        proto = model.parsed()
        overrides = {
            _PieceType.CONTROL: "",
            _PieceType.UNKNOWN: proto.trainer_spec.unk_surface,
        }

        def piece_to_bytes(entry: _PieceType) -> bytes:
            if entry.type == _PieceType.BYTE:
                return bytes([int(entry.piece[1:-1], 16)])
            return overrides.get(
                entry.type, entry.piece.replace(_SPACE_MARK, " ")
            ).encode()

        self._spellings = pa.array(map(piece_to_bytes, proto.pieces), pa.binary())
        self._unknown_id = proto.trainer_spec.unk_id
        self._prefix = b" " if proto.normalizer_spec.add_dummy_prefix else b""

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        pieces = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids), mask=id_lists.is_null()
        )
        texts = [
            (
                None
                if raw is None
                else raw.removeprefix(self._prefix).decode(errors="replace")
            )
            for raw in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


@lru_cache(1)
def _get_encoder_decoder(model: PieceModel) -> tuple[_Encoder, _Decoder]:
    """Return an encoder and decoder, cached per worker process so tasks reuse the word cache."""
    return _Encoder(model), _Decoder(model)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row's full text, without a shuffle.

    Adds these columns:
        token_ids: The same ids the SentencePiece library produces, without BOS or EOS tokens. The
            only exception is a literal U+2581, which the library treats as a space; here it is
            encoded as a regular character unless the model normalizes text.
        n_tokens: The number of token ids.
        round_trip: Whether decoding the ids reproduces the text. Always true for a model with
            byte fallback and no normalization.

    Empty text yields an empty list. Null text yields null ids and 0 tokens. Only ``text`` is read.
    """

    def make_compute() -> ComputeFn:
        encode, decode = _get_encoder_decoder(model)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts)
            lengths = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
            return [ids, lengths, pc.equal(decode(ids), texts).fill_null(True)]

        return compute

    added_schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_computed_columns(docs, "text", added_schema, make_compute)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``.

    A null list decodes to null. BOS and EOS tokens are dropped, null and out-of-range ids are
    treated as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def make_compute() -> ComputeFn:
        _, decode = _get_encoder_decoder(model)
        return lambda id_lists: [decode(id_lists)]

    return with_computed_columns(df, "token_ids", "text string", make_compute)
