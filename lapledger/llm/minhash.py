"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin is filled from the first non-empty bin in its own fixed probe sequence,
the *optimal densification* of Shrivastava (2017). Only the lowest bits of each bin are stored, and
the estimate corrects for the resulting random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, conv, greatest, shiftright, substring

from lapledger.llm.batches import with_computed_columns
from lapledger.llm.words import Words, pair_hash

_EMPTY = np.iinfo(np.uint64).max
_CHUNK_BITS = 32
# Maximum number of texts whose bins are held in memory at once.
_TEXTS_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters. Fingerprints are comparable only if built with the same parameters.

    Attributes:
        bins: Number of bins. The estimate's standard error is about ``0.5 / sqrt(bins)``.
        bits: Bits stored per bin: 1, 2, 4 or 8.
        shingle_words: Words per shingle. ASCII letters are compared case-insensitively.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % _CHUNK_BITS
        ):
            raise ValueError(
                "Take 1, 2, 4 or 8 bits per bin, and a multiple of 32 bits in all."
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle has at least one word.")

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(self.bins)).astype(np.intp)

    def _minima(self, texts: pa.Array) -> np.ndarray:
        rows, hashes = Words.of(texts, fold_case=True).shingles(self.shingle_words)
        minima = np.full(len(texts) * self.bins, _EMPTY, np.uint64)
        np.minimum.at(minima, rows * np.intp(self.bins) + self._bin_of(hashes), hashes)
        return minima.reshape(len(texts), self.bins)

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        filled = minima != _EMPTY
        rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        bin_ids = np.arange(self.bins, dtype=np.uint64)
        attempt = 0
        while len(rows):
            attempt += 1
            source_bins = self._bin_of(pair_hash(bin_ids, np.uint64(attempt)))[bins]
            hit = filled[rows, source_bins]
            # Rehash so that bins filled from the same source don't have correlated collisions.
            rehashed = pair_hash(
                minima[rows[hit], source_bins[hit]], bin_ids[bins[hit]]
            )
            minima[rows[hit], bins[hit]] = rehashed
            rows, bins = rows[~hit], bins[~hit]
        return minima

    def _packed(self, minima: np.ndarray) -> list[str]:
        low_bits = np.unpackbits(minima.astype(np.uint8)[..., None], axis=2)[
            ..., 8 - self.bits :
        ]
        return [
            row.tobytes().hex()
            for row in np.packbits(low_bits.reshape(len(minima), -1), axis=1)
        ]

    def _fingerprints(self, texts: pa.Array) -> list[pa.Array]:
        fingerprints = []
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            minima = self._minima(texts.slice(start, _TEXTS_PER_BATCH))
            fingerprints += self._packed(self._densified(minima))
        return [pa.array(fingerprints, pa.string())]

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a hex-encoded fingerprint of each row's full text, without a shuffle.

        A text shorter than the shingle size counts as one shingle. Null, empty and blank texts
        share a fingerprint, so they match each other but not other texts. The fingerprint depends
        only on the text column.
        """
        return with_computed_columns(
            docs, text_col, f"`{output_col}` string", lambda: self._fingerprints
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints."""
        hex_digits = _CHUNK_BITS // 4
        low_bit_mask = sum(1 << offset for offset in range(0, _CHUNK_BITS, self.bits))

        def count_mismatches(start: int) -> Column:
            left_chunk, right_chunk = (
                conv(substring(side, start + 1, hex_digits), 16, 10).cast("long")
                for side in (left, right)
            )
            shifted = (
                shiftright(left_chunk.bitwiseXOR(right_chunk), i)
                for i in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = reduce(
            add, map(count_mismatches, range(0, self.bins * self.bits // 4, hex_digits))
        )
        # Bins with different minima still collide with probability 1 / 2 ** bits.
        return greatest(
            1 - mismatches / (self.bins * (1 - 0.5**self.bits)), mismatches * 0.0
        )
