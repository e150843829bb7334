"""Vectorized word splitting and n-gram hashing for batches of texts, using flat NumPy arrays."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    return mix64(left * _GOLDEN_GAMMA + right)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than hashing at high cardinality."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and each value's index into them. Fast at low cardinality."""
    codes, uniques = pd.factorize(values, sort=True, size_hint=1 << 16)
    return uniques, codes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def lists_by_row(
    rows: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into ``n_rows`` lists by row index. ``rows`` must be sorted ascending."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash per word by summing position-dependent hashes of its 8-byte chunks."""
    lengths = pc.binary_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)
    padded_bytes = np.pad(
        np.frombuffer(words.buffers()[2] or b"", np.uint8, starts[-1]), (0, 8)
    )
    chunk_view = np.ndarray(starts[-1], "<u8", padded_bytes, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint8)
        return pair_hash(
            remaining_bytes.astype(np.uint64), chunk_view[offsets] << excess_bits
        )

    hashes = hash_chunks(starts[:-1], lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * (positions_in_runs(n_extra_chunks) + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, flattened in row order.

    Attributes:
        spellings, hashes, rows: Each word's string value, hash and source row index.
        counts: Number of words per text; 0 for a null text.
    """

    spellings: pa.Array
    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, fold_case: bool) -> "Words":
        """Split texts on ASCII whitespace, lowercasing ASCII letters if ``fold_case`` is set."""
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        words = tokens.filter(is_word)
        rows = (
            token_lists.value_parent_indices()
            .filter(is_word)
            .to_numpy()
            .astype(np.int32)
        )
        return cls(
            words, _hash_words(words), rows, np.bincount(rows, minlength=len(texts))
        )

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        ends = np.cumsum(self.counts, dtype=np.int32)
        return ends[self.rows] - np.arange(len(self.rows), dtype=np.int32)

    def window_hashes(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the ``length`` words at each start. Different seeds give independent hashes."""
        word_hashes = mix64(self.hashes + np.uint64(seed)) if seed else self.hashes
        acc = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            acc += word_hashes[offset:][starts]
            acc *= _GOLDEN_GAMMA
            acc ^= acc >> np.uint64(29)
        return mix64(acc)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every shingle of ``width`` words, in row order.

        Duplicates are included. A text shorter than ``width`` produces one shingle of all its
        words, and a text with no words produces none.
        """
        lengths = np.minimum(self.counts, width).astype(np.int32)[self.rows]
        starts = np.flatnonzero(self.remaining >= lengths)
        lengths = lengths[starts]
        hashes = np.empty(len(starts), np.uint64)
        for length in np.flatnonzero(np.bincount(lengths)):
            mask = lengths == length
            hashes[mask] = self.window_hashes(starts[mask], length)
        return self.rows[starts], hashes
