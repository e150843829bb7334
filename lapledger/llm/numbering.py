"""Encode a corpus as arrays of word ids, without holding the whole vocabulary on one machine.

The vocabulary is hash-partitioned into as many partitions as there are blocks. A word's id is
``local_id * partition_count + partition_id``, so the owning partition can be derived from the id.
Frequent words get the lowest local ids, which keeps the packed arrays small.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lapledger.llm.blocks import Blocks
from lapledger.llm.parcels import (
    Inbox,
    Route,
    exchange_messages,
    hash_partition_ids,
    make_message,
)
from lapledger.llm.staging import materialize
from lapledger.llm.words import Words, factorize

# End-of-text token. Also serves as the context for the first word of a text.
BOUNDARY = 0

_WORDS, _TOKENS = "words", "tokens"


@dataclass(frozen=True)
class TokenBlock:
    """The encoded documents of one block.

    Attributes:
        tokens: Concatenated word ids of all documents, with :data:`BOUNDARY` after each text.
        lengths, is_training, doc_ids: One entry per document. Lengths include the boundary token.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    is_training: np.ndarray
    doc_ids: pa.Array

    @classmethod
    def of(cls, received: pa.Table) -> "TokenBlock":
        """Deserialize the token block from the received messages."""
        columns = Inbox(received, _TOKENS).columns(
            np.uint32, np.int64, bool, np.int64, bool
        )
        tokens, lengths, is_training, ids, null_mask = columns
        return cls(tokens, lengths, is_training, pa.array(ids, mask=null_mask))

    def bigrams(self) -> np.ndarray:
        """Pack each bigram into 64 bits: previous token in the high half, current in the low."""
        return np.roll(self.tokens, 1).astype(np.uint64) << np.uint64(32) | self.tokens


@dataclass(frozen=True)
class EncodedCorpus:
    """One materialized message per :class:`TokenBlock`, and the block (and partition) count."""

    blocks: DataFrame
    groups: int


class WordRoute(Route):
    """Routes words to their vocabulary partitions, sending their local ids as the first column."""

    def __init__(self, topic: str, word_ids: np.ndarray, groups: int):
        self._places, partition_ids = np.divmod(word_ids, groups)
        super().__init__(topic, partition_ids, groups)

    def send(self, sender: int, *columns: np.ndarray) -> pa.Table:
        """Build messages containing the words' local ids and any additional per-word columns."""
        return super().send(sender, self._places, *columns)


def _is_training(docs: pa.RecordBatch) -> np.ndarray:
    return docs["is_training"].to_numpy(zero_copy_only=False)


def _send_word_counts(groups: int, block: int, docs: pa.RecordBatch) -> pa.Table:
    words = Words.of(docs["text"], fold_case=True)
    hashes, codes = factorize(words.hashes)
    counts = np.bincount(codes[_is_training(docs)[words.rows]], minlength=len(hashes))
    return Route.by_hash(_WORDS, hashes, groups).send(block, hashes, counts)


def _assign_word_ids(groups: int, owner: int, received: pa.Table) -> pa.Table:
    inbox = Inbox(received, _WORDS)
    hashes, counts = inbox.columns(np.uint64, np.int64)
    vocab, inverse = np.unique(hashes, return_inverse=True)
    if (len(vocab) + 1) * groups > 1 << 32:
        raise OverflowError(
            "The corpus has more distinct words than 32 bits can number."
        )
    local_ids = np.empty(len(vocab), np.uint32)
    local_ids[np.argsort(-np.bincount(inverse, counts), kind="stable")] = (
        np.arange(len(vocab)) + 1
    )
    return inbox.answer(owner, groups, local_ids[inverse])


def _encode_block(
    groups: int, block: int, docs: pa.RecordBatch, received: pa.Table
) -> pa.Table:
    words = Words.of(docs["text"], fold_case=True)
    hashes, codes = factorize(words.hashes)
    partition_ids = hash_partition_ids(hashes, groups)
    (local_ids,) = Route(_WORDS, partition_ids, groups).answers(received, np.uint32)
    word_ids = local_ids * np.uint32(groups) + partition_ids.astype(np.uint32)
    tokens = np.insert(word_ids[codes], np.cumsum(words.counts), BOUNDARY)
    ids = docs["doc_id"].fill_null(0)
    null_mask = docs["doc_id"].is_null()
    doc_columns = (
        words.counts + 1,
        _is_training(docs),
        np.asarray(ids),
        np.asarray(null_mask),
    )
    return make_message(_TOKENS, block, tokens, *doc_columns)


def encode_corpus(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> EncodedCorpus:
    """Encode documents as word ids, lowercasing ASCII. Words unseen in training are ranked last."""
    projected = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        coalesce(is_training, lit(False)),
    )
    blocks = Blocks.of(projected.toDF("doc_id", "text", "is_training"), block_bytes)
    word_counts = blocks.ask(partial(_send_word_counts, blocks.count))
    local_ids = exchange_messages(
        word_counts, partial(_assign_word_ids, blocks.count), blocks.count
    )
    encoded = blocks.with_answers(local_ids, partial(_encode_block, blocks.count))
    return EncodedCorpus(materialize(encoded), blocks.count)
