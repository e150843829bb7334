"""Score documents with a hierarchical Pitman-Yor language model trained on the same corpus."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapledger.llm.numbering import TokenBlock, WordRoute, encode_corpus
from lapledger.llm.parcels import (
    Inbox,
    exchange_messages,
    exchange_without_shuffle,
    apply_per_recipient,
)
from lapledger.llm.restaurants import (
    DISHES,
    EXTRA_TABLES,
    WORD_COUNTS,
    PitmanYor,
    VocabularyTotals,
    join_bigrams,
    route_bigrams,
    sample_seatings,
    seating_topic,
    split_bigrams,
)
from lapledger.llm.words import factorize, lengths_to_offsets, sorted_distinct

# Lookups are deduplicated per block, so blocks are as large as comfortably fits in task memory.
BLOCK_BYTES = 12 << 20

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_ABOUT_WORDS = "about-words"
_ABOUT_BIGRAMS = "about-bigrams"


def _take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at the given indices, or 0 where an index is -1 or past the end."""
    return np.append(values, 0)[np.minimum(indices, len(values))]


@dataclass(frozen=True)
class _Scorer:
    """Scores a block's documents using one lookup per distinct word and bigram."""

    model: PitmanYor
    groups: int
    totals: list[VocabularyTotals]

    def ask(self, block_id: int, received: pa.Table) -> pa.Table:
        """Build lookup requests for a block's distinct words and bigrams."""
        block = TokenBlock.of(received)
        words = sorted_distinct(block.tokens)
        bigrams = sorted_distinct(block.bigrams())
        word_requests = WordRoute(_ABOUT_WORDS, words, self.groups).send(block_id)
        bigram_route = route_bigrams(_ABOUT_BIGRAMS, bigrams, self.groups)
        return pa.concat_tables(
            [word_requests, bigram_route.send(block_id, *split_bigrams(bigrams))]
        )

    def _answer_words(self, owner: int, received: pa.Table) -> pa.Table:
        requests = Inbox(received, _ABOUT_WORDS)
        (indices,) = requests.columns(np.uint32)
        columns = Inbox(received, WORD_COUNTS).columns(np.int64)
        for sample in range(self.model.samples):
            columns += Inbox(received, seating_topic(sample)).columns(*[np.int64] * 3)
        return requests.answer(
            owner, self.groups, *(_take_or_zero(column, indices) for column in columns)
        )

    def _answer_bigrams(self, owner: int, received: pa.Table) -> pa.Table:
        *bigram_cols, customers = Inbox(received, DISHES).columns(
            np.uint32, np.uint32, np.int64
        )
        known_bigrams = join_bigrams(*bigram_cols)
        extra_tables = np.zeros_like(customers)
        (extra_tables[customers > 1],) = Inbox(received, EXTRA_TABLES).columns(np.int64)
        requests = Inbox(received, _ABOUT_BIGRAMS)
        indices = pd.Index(known_bigrams).get_indexer(
            join_bigrams(*requests.columns(np.uint32, np.uint32))
        )
        return requests.answer(
            owner,
            self.groups,
            _take_or_zero(customers, indices),
            _take_or_zero(extra_tables, indices),
        )

    def answer(self, owner: int, received: pa.Table) -> pa.Table:
        """Respond to the lookups for one vocabulary partition and one bigram partition."""
        responses = self._answer_words(owner, received), self._answer_bigrams(
            owner, received
        )
        return pa.concat_tables(responses)

    def _from_own_tables(self, block: TokenBlock, received: pa.Table) -> np.ndarray:
        """Return each token's discounted bigram count, averaged over the samples."""
        bigrams, bigram_idx = np.unique(block.bigrams(), return_inverse=True)
        route = route_bigrams(_ABOUT_BIGRAMS, bigrams, self.groups)
        customers, extra_tables = route.answers(received, np.int64, np.int64)
        mean_tables = (customers > 0) + extra_tables / self.model.samples
        return (customers - self.model.discount * mean_tables)[bigram_idx]

    def score(self, _: int, received: pa.Table) -> pa.Table:
        """Compute the scores for each document in a block."""
        discount = self.model.discount
        strength = self.model.strength
        samples = self.model.samples
        block = TokenBlock.of(received)
        weight = self._from_own_tables(block, received)
        words, word_idx = factorize(block.tokens)
        context_idx = np.roll(word_idx, 1)
        route = WordRoute(_ABOUT_WORDS, words, self.groups)
        counts, *seatings = route.answers(received, *[np.int64] * (1 + 3 * samples))
        for sample, root in enumerate(self.totals):
            context_tables, customers, tables = seatings[3 * sample : 3 * sample + 3]
            base_weight = (strength + discount * root.tables) / (root.words + 1)
            root_probs = (customers - discount * tables + base_weight) / (
                strength + root.customers
            )
            weight += (
                (strength + discount * context_tables)[context_idx]
                * root_probs[word_idx]
                / samples
            )

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])

        unigram_log_probs = np.log10((counts + 1) / (root.tokens + root.words + 1))
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.is_training,
                "n_tokens": block.lengths,
                "n_known": sum_by_document(np.minimum(counts, 1)[word_idx]),
                "train_tokens": np.full(len(block.lengths), root.tokens),
                "base_score": sum_by_document(unigram_log_probs[word_idx]),
                "score": sum_by_document(
                    np.log10(weight / (strength + counts)[context_idx])
                ),
            }
        )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    model: PitmanYor = PitmanYor(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit a model on the rows where ``is_training`` is true, and score every row's full text.

    To score one corpus against another, pass their union. Tokens are words with A-Z lowercased,
    plus one end-of-text token per document; a null or blank text has only that token. All
    out-of-vocabulary words are treated as a single additional vocabulary entry.

    Returns one row for each row of ``docs``, including rows with null or duplicate ids:
        doc_id, held_out: The id, and whether the row was excluded from training. Rows where
            ``is_training`` is null are held out.
        n_tokens, n_known, train_tokens: The document's token count, its in-vocabulary token count,
            and the total number of training tokens.
        score: The document's log10 probability. Token probabilities are averaged over the samples.
        base_score: The log10 probability under a unigram baseline with add-one smoothing.
        perplexity: The inverse of the geometric mean of the token probabilities.

    If there are no training rows, every token is out of vocabulary and both scores are 0.
    """
    corpus = encode_corpus(docs, is_training, block_bytes)
    seatings = sample_seatings(corpus, model)
    scorer = _Scorer(model, corpus.groups, seatings.totals)
    requests = exchange_without_shuffle(corpus.blocks, scorer.ask, corpus.groups)
    responses = exchange_messages(
        requests.unionByName(seatings.parcels), scorer.answer, corpus.groups
    )
    scores = apply_per_recipient(
        responses.unionByName(corpus.blocks), scorer.score, _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )
