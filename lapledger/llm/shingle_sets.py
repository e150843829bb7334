"""Build per-document shingle sets in a global order of ascending document frequency.

This enables prefix filtering: two sets that meet the similarity threshold must share a shingle in
their *prefixes* (their first few shingles). Most prefixes contain only shingles unique to one
document, so those documents are pruned without any pairwise comparison.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from lapledger.llm.blocks import Blocks
from lapledger.llm.parcels import Inbox, Route, exchange_messages
from lapledger.llm.staging import materialize
from lapledger.llm.words import Words, lengths_to_offsets, run_starts, mix64

_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, row_id long, n_shingles long, set_key binary, prefix_key binary, "
    "prefix_length int, shared array<long>"
)
_SHINGLES_TOPIC = "shingles"


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for matching two documents as near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle. ASCII letters are compared case-insensitively.
        percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the percentage is 1 to 100."
            )


class _BlockShingles:
    """The distinct shingles of each document in a block, sorted by hash."""

    def __init__(self, similarity: SimilarityConfig, groups: int, docs: pa.RecordBatch):
        rows, hashes = Words.of(docs["text"], fold_case=True).shingles(
            similarity.shingle_words
        )
        order = np.argsort(hashes, kind="stable")
        order = order[run_starts(hashes[order], rows[order])]
        self.rows = rows[order]
        self.hashes = hashes[order]
        starts = np.flatnonzero(run_starts(self.hashes))
        self.distinct = self.hashes[starts]
        self.documents = np.diff(starts, append=len(order))
        self.route = Route.by_hash(_SHINGLES_TOPIC, self.distinct, groups)


def _send_shingle_counts(
    similarity: SimilarityConfig, groups: int, block: int, docs: pa.RecordBatch
) -> pa.Table:
    shingles = _BlockShingles(similarity, groups, docs)
    # 32-bit keys suffice: a collision inflates a count equally for all blocks, which is harmless.
    return shingles.route.send(
        block, shingles.distinct.astype(np.uint32), shingles.documents
    )


def _aggregate_shingle_counts(groups: int, owner: int, received: pa.Table) -> pa.Table:
    """Reply with ceil(log2(document frequency)) per shingle; 0 means it is in one document only."""
    inbox = Inbox(received, _SHINGLES_TOPIC)
    keys, doc_counts = inbox.columns(np.uint32, np.int64)
    _, inverse = np.unique(keys, return_inverse=True)
    log_doc_freq = np.ceil(np.log2(np.bincount(inverse, doc_counts))).astype(np.uint8)
    return inbox.answer(owner, groups, log_doc_freq[inverse])


def _profile_block(
    similarity: SimilarityConfig,
    groups: int,
    block: int,
    docs: pa.RecordBatch,
    received: pa.Table,
) -> pa.Table:
    shingles = _BlockShingles(similarity, groups, docs)
    log_doc_freq = np.repeat(
        *shingles.route.answers(received, np.uint8), shingles.documents
    )
    sizes = np.bincount(shingles.rows, minlength=len(docs))
    n_unique = np.bincount(shingles.rows[log_doc_freq == 0], minlength=len(docs))
    prefix_ends = np.minimum(sizes, sizes * (100 - similarity.percent) // 100 + 1)
    is_candidate = prefix_ends > n_unique

    indices = np.flatnonzero(is_candidate[shingles.rows])
    indices = indices[np.lexsort((log_doc_freq[indices], shingles.rows[indices]))]
    hashes = shingles.hashes[indices].view(np.int64)
    starts = lengths_to_offsets(sizes * is_candidate)
    set_keys, prefix_keys, shared = ([None] * len(docs) for _ in range(3))
    for row in np.flatnonzero(is_candidate):
        row_hashes = hashes[starts[row] : starts[row + 1]]
        set_keys[row] = xxhash.xxh3_128_digest(row_hashes)
        prefix_keys[row] = xxhash.xxh3_128_digest(
            row_hashes[n_unique[row] : prefix_ends[row]], len(row_hashes)
        )
        shared[row] = row_hashes[n_unique[row] :]
    row_ids = mix64(np.arange(len(docs), dtype=np.uint64) + np.uint64(block << 32))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "row_id": row_ids.view(np.int64),
            "n_shingles": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "prefix_key": pa.array(prefix_keys, pa.binary()),
            "prefix_length": np.maximum(prefix_ends - n_unique, 0).astype(np.int32),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def build_shingle_profiles(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build and materialize one shingle profile per row of ``docs``.

    doc_id, text_hash, row_id: Row identifiers. ``row_id`` is unique and pseudorandom.
    n_shingles: Number of distinct shingles in the document.
    shared: Hashes of the shingles that also occur in other documents, in the global order.
    prefix_length: Number of shared shingles in the prefix.
    set_key, prefix_key: Digests of the full set and of the prefix combined with the set size.

    ``shared`` and the digests are null if the document cannot match any other document.
    """
    projected = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), xxhash64("text")
    )
    blocks = Blocks.of(projected.toDF("doc_id", "text", "text_hash"), block_bytes)
    block_counts = blocks.ask(partial(_send_shingle_counts, similarity, blocks.count))
    counts = exchange_messages(
        block_counts, partial(_aggregate_shingle_counts, blocks.count), blocks.count
    )
    profile_block = partial(_profile_block, similarity, blocks.count)
    return materialize(blocks.with_answers(counts, profile_block, _PROFILE_SCHEMA))
