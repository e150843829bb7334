"""Remove passages that also occur in an earlier document, using iterative window doubling.

A word window can only be a duplicate if both its halves are. Short windows are compared first, and
only those shared by multiple documents are doubled in length at the next level, until no candidates
remain or the target length is reached. In natural text, the first level prunes most positions, so
later levels mostly process true duplicates.

At each level, a block of documents sends each distinct window only once. This limits skew: a
passage making up a third of the corpus costs no more than any other that occurs in every block.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapledger.llm.blocks import BLOCK_BYTES, Blocks
from lapledger.llm.columns import with_positional_names
from lapledger.llm.parcels import Inbox, Route, exchange_messages, make_message
from lapledger.llm.words import Words, lists_by_row, lengths_to_offsets, run_starts

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, kept_text string, "
    "removed_spans array<struct<start: long, end: long>>"
)
_WINDOWS, _CANDIDATES = "windows", "candidates"
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Level:
    """One round of window comparison.

    Attributes:
        length: Number of words per window.
        shorter: The previous level. Two of its windows cover each window at this level.
        decides: Whether this is the final level, whose matches are removed. Earlier levels only
            prune candidates, so they can use short keys: a collision just keeps an extra candidate.
    """

    length: int
    shorter: "Level | None"
    decides: bool


def doubling_levels(first_length: int, last_length: int) -> list[Level]:
    """Build levels whose window length doubles from ``first_length`` up to ``last_length``.

    The final level's halves overlap if its length is less than twice the previous level's.
    """
    levels = [Level(min(first_length, last_length), None, first_length >= last_length)]
    while not levels[-1].decides:
        length = min(2 * levels[-1].length, last_length)
        levels.append(Level(length, levels[-1], length == last_length))
    return levels


class _CandidateWindows:
    """The candidate windows of one block at one level, grouped by hash."""

    def __init__(
        self, level: Level, words: Words, ids: np.ndarray, candidates: np.ndarray
    ):
        self._level, self._candidates = level, candidates
        starts = np.flatnonzero(candidates)
        hashes = words.window_hashes(starts, level.length)
        order = np.argsort(hashes)
        self._starts = starts[order]
        hashes = hashes[order]
        self._ids = ids[words.rows[self._starts]]
        self._heads = np.flatnonzero(run_starts(hashes))
        self._first_ids = np.minimum.reduceat(self._ids, self._heads)
        self._hashes = hashes[self._heads]
        self._words = words

    def _route(self, groups: int) -> Route:
        return Route.by_hash(_WINDOWS, self._hashes, groups)

    def questions(self, block: int, groups: int) -> pa.Table:
        """Build requests to each distinct window's owner, plus a message saving the candidates."""
        if self._level.decides:
            # Independent of the routing hash, so the effective key length grows with the corpus.
            keys = self._words.window_hashes(
                self._starts[self._heads], self._level.length, seed=1
            )
            columns = [keys, self._first_ids]
        else:
            columns = [self._hashes.astype(np.uint32)]
        candidates_message = make_message(_CANDIDATES, block, self._candidates)
        return pa.concat_tables(
            [self._route(groups).send(block, *columns), candidates_message]
        )

    def survivors(self, received: pa.Table, groups: int) -> np.ndarray:
        """Return a mask of the words that start a window also found in another document.

        At the final level, only matches in an earlier document count.
        """
        (in_other_block,) = self._route(groups).answers(received, bool)
        counts = np.diff(self._heads, append=len(self._starts))
        if self._level.decides:
            matched = np.repeat(in_other_block, counts) | (
                self._ids > np.repeat(self._first_ids, counts)
            )
        else:
            in_same_block = (
                np.maximum.reduceat(self._ids, self._heads) > self._first_ids
            )
            matched = np.repeat(in_other_block | in_same_block, counts)
        is_repeated = np.zeros_like(self._candidates)
        is_repeated[self._starts[matched]] = True
        return is_repeated


def _words_and_ids(docs: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    ids = docs["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()
    return Words.of(docs["text"], fold_case=False), ids


def _find_repeated_windows(
    level: Level, groups: int, words: Words, ids: np.ndarray, received: pa.Table
) -> np.ndarray:
    (candidates,) = Inbox(received, _CANDIDATES).columns(bool)
    return _CandidateWindows(level, words, ids, candidates).survivors(received, groups)


def _send_candidate_windows(
    level: Level,
    groups: int,
    block: int,
    docs: pa.RecordBatch,
    received: pa.Table | None = None,
) -> pa.Table:
    """Build requests for windows whose halves both matched, or all windows at the first level."""
    words, ids = _words_and_ids(docs)
    candidates = words.remaining >= level.length
    if level.shorter:
        half_matches = _find_repeated_windows(
            level.shorter, groups, words, ids, received
        )
        candidates &= half_matches & np.roll(
            half_matches, level.shorter.length - level.length
        )
    return _CandidateWindows(level, words, ids, candidates).questions(block, groups)


def _match_windows(
    level: Level, groups: int, owner: int, received: pa.Table
) -> pa.Table:
    """Reply to each block with a mask of its windows that also occur in another block.

    At the final level, only matches in an earlier document count.
    """
    windows = Inbox(received, _WINDOWS)
    candidates = Inbox(received, _CANDIDATES)
    if level.decides:
        keys, ids = windows.columns(np.uint64, np.int64)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        min_ids = np.full(len(distinct_keys), _MAX_DOC_ID)
        np.minimum.at(min_ids, inverse, ids)
        matched = min_ids[inverse] < ids
    else:
        (keys,) = windows.columns(np.uint32)
        _, inverse, block_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        matched = block_counts[inverse] > 1
    return pa.concat_tables(
        [windows.answer(owner, groups, matched), candidates.unopened()]
    )


def _build_removed_spans(words: Words, is_removed: np.ndarray) -> pa.ListArray:
    bounds = np.append(
        np.flatnonzero(run_starts(is_removed, words.rows)), len(is_removed)
    )
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    rows = words.rows[starts]
    offsets = lengths_to_offsets(words.counts)[rows]
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return lists_by_row(rows, spans, len(words.counts))


def _remove_block_passages(
    level: Level, groups: int, _: int, docs: pa.RecordBatch, received: pa.Table
) -> pa.Table:
    words, ids = _words_and_ids(docs)
    match_cumsum = np.cumsum(
        _find_repeated_windows(level, groups, words, ids, received)
    )
    is_removed = (
        match_cumsum > np.pad(match_cumsum, (level.length, 0))[: len(match_cumsum)]
    )
    kept_words = words.spellings.filter(~is_removed)
    kept_words_by_doc = lists_by_row(words.rows[~is_removed], kept_words, len(docs))
    added_columns = {
        "n_words": words.counts,
        "n_removed": np.bincount(words.rows[is_removed], minlength=len(docs)),
        "kept_text": pc.binary_join(kept_words_by_doc, " "),
        "removed_spans": _build_removed_spans(words, is_removed),
    }
    return pa.table(dict(zip(docs.column_names, docs.columns)) | added_columns)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_window: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in an earlier document.

    Earlier means a smaller ``doc_id``. Words are compared without normalization, and all windows
    are matched against the original input. Repeats within a single document are kept. Doubling
    stops at ``window``, because any longer duplicate consists of duplicate windows.

    Returns every row with these columns added:
        n_words, n_removed: Number of words in the input text and number of words removed.
        kept_text: The remaining words, joined by single spaces; empty for null or blank text.
        removed_spans: The removed ranges as zero-based word indices, with an exclusive end.

    Rows with the same ID are not deduplicated against each other. Null IDs sort last.
    """
    if min(window, first_window) < 1:
        raise ValueError("A window has at least one word.")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    input_df = docs.drop(*added_schema.names)
    renamed_df = with_positional_names(input_df, "doc_id", "text")
    blocks = Blocks.of(renamed_df, block_bytes)
    responses = None
    for level in doubling_levels(first_window, window):
        requests = blocks.ask(
            partial(_send_candidate_windows, level, blocks.count), responses
        )
        responses = exchange_messages(
            requests, partial(_match_windows, level, blocks.count), blocks.count
        )
    remove_passages = partial(_remove_block_passages, level, blocks.count)
    schema = StructType([*renamed_df.schema, *added_schema])
    return blocks.with_answers(responses, remove_passages, schema).toDF(
        *input_df.columns, *added_schema.names
    )
