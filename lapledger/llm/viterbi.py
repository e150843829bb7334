"""Segment words into SentencePiece pieces, reusing computation across common prefixes.

For each prefix of a word, the Viterbi forward pass finds the last piece of its best segmentation,
which depends only on that prefix. Distinct words are processed in sorted order, equivalent to a
depth-first traversal of their trie, with the forward states kept on a stack. For each new word, the
stack is popped back to the longest common prefix and only the remaining characters are processed.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from operator import itemgetter

# (best segmentation score, last piece, tail) for a prefix. The *tail* is its longest suffix that is
# a proper prefix of some piece.
State = tuple[float, str, str]
# Computes the state of a word's next prefix from the word and the states of its shorter prefixes.
Step = Callable[[str, list[State]], State]

# Unigram score penalty for an out-of-vocabulary character, relative to the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_MAX_CACHE_SIZE = 1 << 18


class _BoundedCache(dict):
    """A memoization cache that is cleared when full, which is cheaper than LRU tracking."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self._function(key))


def _lattice(scores: Mapping[str, float]) -> _BoundedCache:
    """Map a tail plus one character to the new tail and the multi-character pieces ending there."""
    prefixes = {piece[:end] for piece in scores for end in range(len(piece))}

    def advance(text: str) -> tuple[str, tuple[str, ...]]:
        suffixes = [sys.intern(text[start:]) for start in range(len(text) + 1)]
        tail = next(suffix for suffix in suffixes if suffix in prefixes)
        return tail, tuple(suffix for suffix in suffixes[:-2] if suffix in scores)

    return _BoundedCache(advance)


def unigram_step(scores: Mapping[str, float]) -> Step:
    """Build the step function for a unigram model, which maximizes the sum of piece scores."""
    lattice = _lattice(scores)
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def step(word: str, states: list[State]) -> State:
        char = word[len(states) - 1]
        tail, pieces = lattice[states[-1][2] + char]
        paths = (
            (states[-len(piece)][0] + scores.get(piece, unknown_score), piece, tail)
            for piece in (*pieces, char)
        )
        return max(paths, key=itemgetter(0))

    return step


def merge_step(scores: Mapping[str, float]) -> Step:
    """Build the step function for a BPE model, whose scores only define merge priority.

    These scores are not additive. Instead, a piece sequence is the BPE segmentation if and only if
    every adjacent pair, encoded in isolation, yields the same two pieces (Berglund and van der
    Merwe, 2023). The lattice allows only these transitions, leaving one path to each prefix.
    """

    def is_valid_pair(pair: tuple[str, str]) -> bool:
        parts = list("".join(pair))
        while len(parts) > 1:
            merge_scores = [
                scores.get(left + right, -math.inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts[-1] == pair[1]

    lattice = _lattice(scores)
    valid_pair_cache = _BoundedCache(is_valid_pair)

    def step(word: str, states: list[State]) -> State:
        char = word[len(states) - 1]
        tail, pieces = lattice[states[-1][2] + char]
        for piece in pieces:
            if valid_pair_cache[states[-len(piece)][1], piece]:
                return 0.0, piece, tail
        return 0.0, char, tail

    return step


def segment_words(words: Iterable[str], step: Step) -> Iterator[tuple[str, list[str]]]:
    """Yield each of the distinct words with its pieces. An unknown character is its own piece."""
    states: list[State] = [(0.0, "", "")]
    prev_word = ""
    for word in sorted(words):
        common_prefix_length = 0
        for char, prev_char in zip(word, prev_word):
            if char != prev_char:
                break
            common_prefix_length += 1
        del states[common_prefix_length + 1 :]
        for _ in range(common_prefix_length, len(word)):
            states.append(step(word, states))
        pieces, end = [], len(word)
        while end:
            pieces.append(states[end][1])
            end -= len(pieces[-1])
        yield word, pieces[::-1]
        prev_word = word
