"""Gibbs sampling of a hierarchical Pitman-Yor bigram model (Teh, 2006) over a full corpus.

This module uses Chinese restaurant process terminology. Each context word has a *restaurant*, the
tokens that follow it are its *customers*, and each distinct bigram is a *dish*. Each *table*
contributes one customer to the root restaurant, the shared parent of all context restaurants.

The data is not partitioned by restaurant because of skew: one may have a third of all customers.
Instead, bigrams are hash-partitioned into *cells*, and per-word state is stored in vocabulary
partitions, or *slices*. Each Gibbs sweep alternates between the two:

1. Each slice samples its words' root weights and an auxiliary scale for each word's restaurant.
   Conditional on these, all bigrams are independent.
2. Each cell resamples its bigrams' table counts and aggregates them by context and by word.
3. Each slice merges these partial aggregates and resamples its words' root table counts.

A bigram that occurs once always has one table, so only the few repeated bigrams are resampled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lapledger.llm.numbering import EncodedCorpus, TokenBlock, WordRoute
from lapledger.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Route,
    exchange_messages,
    exchange_without_shuffle,
    filter_by_topic,
    make_message,
    apply_per_recipient,
)
from lapledger.llm.seating import sample_table_counts
from lapledger.llm.staging import materialize
from lapledger.llm.words import factorize, mix64
from lapledger.operators.frames import union_all

# Topics for a cell's bigram counts, and for each repeated bigram's table count minus one.
DISHES, EXTRA_TABLES = "dishes", "extra-tables"
# Per word in a slice: its frequency, and how many distinct bigrams start with it and end with it.
WORD_COUNTS = "word-counts"
# Per word in a slice: its restaurant's table count, and its root customer and table counts.
WORD_SEATING = "word-seating"

_SHARED_DISHES = "shared-dishes"
_DRAWS = "draws"
_TALLIES = "tallies"
_SLICE_SCHEMA = f"{MESSAGE_SCHEMA}, tokens long, words long, customers long, tables long, weight double"


@dataclass(frozen=True)
class PitmanYor:
    """Model hyperparameters and sampler settings.

    Attributes:
        discount, strength: Pitman-Yor parameters shared by all restaurants.
        burn_in: Number of sweeps to discard before the first sample.
        samples: Number of sweeps whose predictions are averaged.
    """

    discount: float = 0.8
    strength: float = 10.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "The discount lies between 0 and 1, and the strength is positive."
            )
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("It takes at least one sample.")


@dataclass(frozen=True)
class VocabularyTotals:
    """Aggregates over the full vocabulary after one sweep.

    Attributes:
        tokens, words: Total and distinct training token counts.
        customers, tables: Customer and table counts of the root restaurant.
        weight: Sum of the sampled word weights.
    """

    tokens: int = 0
    words: int = 0
    customers: int = 0
    tables: int = 0
    weight: float = 0.0


@dataclass(frozen=True)
class SeatingSamples:
    """The sampled states of a model.

    Attributes:
        parcels: Messages for :data:`DISHES`, :data:`WORD_COUNTS`, :data:`EXTRA_TABLES` (summed over
            the samples), and each sample's :data:`WORD_SEATING` under its :func:`seating_topic`.
        totals: One entry per sample.
    """

    parcels: DataFrame
    totals: list[VocabularyTotals]


def seating_topic(sample: int) -> str:
    """Return the topic name for one sample's word seating."""
    return f"{WORD_SEATING}-{sample}"


def route_bigrams(topic: str, bigrams: np.ndarray, groups: int) -> Route:
    """Create a route that hash-partitions bigrams into cells."""
    return Route.by_hash(topic, mix64(bigrams), groups)


def split_bigrams(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack 64-bit bigram keys into context ids and word ids."""
    return (bigrams >> np.uint64(32)).astype(np.uint32), bigrams.astype(np.uint32)


def join_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Pack context and word ids into 64-bit bigram keys; the inverse of :func:`split_bigrams`."""
    return contexts.astype(np.uint64) << np.uint64(32) | words


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray | int, length: int
) -> np.ndarray:
    sums = np.zeros(length, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _factorize_bigram_words(
    bigrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word ids, and each bigram's context and word indices into them."""
    words, indices = factorize(np.concatenate(split_bigrams(bigrams)))
    return words, *np.split(indices.astype(np.uint32), 2)


def _send_bigram_counts(groups: int, number: int, received: pa.Table) -> pa.Table:
    block = TokenBlock.of(received)
    training_bigrams = block.bigrams()[np.repeat(block.is_training, block.lengths)]
    bigrams, counts = np.unique(training_bigrams, return_counts=True)
    return route_bigrams(DISHES, bigrams, groups).send(
        number, *split_bigrams(bigrams), counts
    )


def _init_cell(groups: int, cell: int, received: pa.Table) -> pa.Table:
    """Aggregate a cell's bigram counts and precompute the messages reused by every sweep."""
    *bigram_cols, counts = Inbox(received, DISHES).columns(
        np.uint32, np.uint32, np.int64
    )
    bigrams, bigram_idx = np.unique(join_bigrams(*bigram_cols), return_inverse=True)
    customers = _sum_by_index(bigram_idx, counts, len(bigrams))

    words, context_idx, word_idx = _factorize_bigram_words(bigrams)
    aggregations = (word_idx, customers), (context_idx, 1), (word_idx, 1)
    word_counts = [
        _sum_by_index(indices, values, len(words)) for indices, values in aggregations
    ]
    sweep_words, *indices = _factorize_bigram_words(bigrams[customers > 1])
    return pa.concat_tables(
        [
            make_message(DISHES, cell, *split_bigrams(bigrams), customers),
            WordRoute(WORD_COUNTS, words, groups).send(cell, *word_counts),
            make_message(
                _SHARED_DISHES, cell, sweep_words, *indices, customers[customers > 1]
            ),
            WordRoute(_DRAWS, sweep_words, groups).send(cell),
        ]
    )


def _init_slice(owner: int, received: pa.Table) -> pa.Table:
    indices, *columns = Inbox(received, WORD_COUNTS).columns(np.uint32, *[np.int64] * 3)
    return make_message(
        WORD_COUNTS,
        owner,
        *(_sum_by_index(indices, col, indices.max() + 1) for col in columns),
    )


@dataclass(frozen=True)
class _Sweep:
    """The steps of one Gibbs sweep. All sampling is seeded, so task retries are deterministic."""

    model: PitmanYor
    groups: int
    number: int
    # Weight of a new root table, equal for all words because the base distribution is uniform.
    root_pull: float

    def _random(self, step: int, group: int = 0) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, self.number, step, group])

    def _scale(self, rng: np.random.Generator, tables: np.ndarray | int) -> np.ndarray:
        """Sample the auxiliary variable that decouples a restaurant's dishes, given ``tables``."""
        discount = self.model.discount
        return discount * rng.gamma(self.model.strength / discount + tables)

    def following(self, totals: VocabularyTotals) -> "_Sweep":
        """Create the next sweep from this sweep's final totals."""
        new_table_weight = self._scale(self._random(0), totals.tables) / (
            totals.words + 1
        )
        return _Sweep(self.model, self.groups, self.number + 1, new_table_weight)

    def _root_weights(
        self, owner: int, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        rng = self._random(1, owner)
        gamma_scale = 1 - self.model.discount
        # The mass of unoccupied tables has a tilted stable distribution. Approximate it with a
        # gamma distribution that has the same mean and variance.
        unoccupied_mass = gamma_scale * rng.gamma(
            self.root_pull / gamma_scale, size=len(customers)
        )
        return (
            rng.gamma(customers - self.model.discount * tables) + unoccupied_mass
        ) * (customers > 0)

    def offer_draws(
        self, totals: VocabularyTotals, owner: int, received: pa.Table
    ) -> pa.Table:
        """Respond to the cells with each requested word's restaurant scale and root probability."""
        context_tables, *root_counts = Inbox(received, WORD_SEATING).columns(
            *[np.int64] * 3
        )
        scales = self._scale(self._random(2, owner), context_tables)
        root_probs = self._root_weights(owner, *root_counts) / (
            totals.weight + self.root_pull
        )
        requests = Inbox(received, _DRAWS)
        (indices,) = requests.columns(np.uint32)
        return requests.answer(
            owner, self.groups, *np.float32([scales, root_probs])[:, indices]
        )

    def reseat_cell(self, cell: int, received: pa.Table) -> pa.Table:
        """Resample a cell's table counts and send per-word sums of extra tables to the slices."""
        repeated_bigrams = Inbox(received, _SHARED_DISHES).columns(
            *[np.uint32] * 3, np.int64
        )
        words, context_idx, word_idx, customers = repeated_bigrams
        scales, root_probs = WordRoute(_DRAWS, words, self.groups).answers(
            received, float, float
        )
        new_table_weights = scales[context_idx] * root_probs[word_idx]
        extra_tables = (
            sample_table_counts(
                customers, new_table_weights, self.model.discount, self._random(3, cell)
            )
            - 1
        )
        partial_sums = (
            _sum_by_index(indices, extra_tables, len(words))
            for indices in (context_idx, word_idx)
        )
        messages = [WordRoute(_TALLIES, words, self.groups).send(cell, *partial_sums)]
        if self.number > self.model.burn_in:
            (acc,) = Inbox(received, EXTRA_TABLES).columns(np.int64)
            messages.append(
                make_message(
                    EXTRA_TABLES, cell, acc + extra_tables if len(acc) else extra_tables
                )
            )
        return pa.concat_tables(messages)

    def reseat_root(self, owner: int, received: pa.Table) -> pa.Table:
        """Resample a slice's root table counts and append its partial totals to the seating row."""
        counts, n_successors, n_predecessors = Inbox(received, WORD_COUNTS).columns(
            *[np.int64] * 3
        )
        indices, extra_by_context, extra_by_word = Inbox(received, _TALLIES).columns(
            np.uint32, *[np.int64] * 2
        )
        context_tables = n_successors + _sum_by_index(
            indices, extra_by_context, len(counts)
        )
        customers = n_predecessors + _sum_by_index(indices, extra_by_word, len(counts))
        is_observed = customers > 0
        tables = np.zeros_like(customers)
        new_table_weights = np.full(is_observed.sum(), self.root_pull)
        rng = self._random(4, owner)
        tables[is_observed] = sample_table_counts(
            customers[is_observed], new_table_weights, self.model.discount, rng
        )

        weights = self._root_weights(owner, customers, tables)
        totals = VocabularyTotals(
            *(col.sum() for col in (counts, is_observed, customers, tables, weights))
        )
        seating = make_message(WORD_SEATING, owner, context_tables, customers, tables)
        for name, value in vars(totals).items():
            seating = seating.append_column(name, [[value]])
        passthrough = Inbox(received, EXTRA_TABLES).unopened()
        return pa.concat_tables([seating, passthrough], promote_options="default")


def _compute_totals(state: DataFrame) -> VocabularyTotals:
    sums = state.agg(*map(F.sum, vars(VocabularyTotals()))).first()
    return VocabularyTotals(*(value or 0 for value in sums))


def sample_seatings(corpus: EncodedCorpus, model: PitmanYor) -> SeatingSamples:
    """Run the Gibbs sampler over all training tokens, starting from one table per bigram."""
    groups = corpus.groups
    bigram_counts = exchange_without_shuffle(
        corpus.blocks, partial(_send_bigram_counts, groups), groups
    )
    cells = materialize(
        exchange_messages(bigram_counts, partial(_init_cell, groups), groups), "topic"
    )
    word_counts = materialize(
        apply_per_recipient(filter_by_topic(cells, WORD_COUNTS), _init_slice)
    )

    sweep = _Sweep(model, groups, number=0, root_pull=model.discount)
    state = materialize(
        apply_per_recipient(word_counts, sweep.reseat_root, _SLICE_SCHEMA)
    )
    history = [(state, _compute_totals(state))]
    for _ in range(model.burn_in + model.samples):
        state, totals = history[-1]
        draw_inputs = union_all(
            [filter_by_topic(state, WORD_SEATING), filter_by_topic(cells, _DRAWS)]
        )
        draws = exchange_messages(
            draw_inputs, partial(sweep.offer_draws, totals), groups
        )
        sweep = sweep.following(totals)
        cell_inputs = union_all(
            [
                draws,
                filter_by_topic(cells, _SHARED_DISHES),
                filter_by_topic(state, EXTRA_TABLES),
            ]
        )
        root_inputs = union_all(
            [exchange_messages(cell_inputs, sweep.reseat_cell, groups), word_counts]
        )
        state = materialize(
            apply_per_recipient(root_inputs, sweep.reseat_root, _SLICE_SCHEMA)
        )
        history.append((state, _compute_totals(state)))

    samples = history[-model.samples :]
    seatings = [
        filter_by_topic(df, WORD_SEATING).withColumn(
            "topic", lit(seating_topic(sample))
        )
        for sample, (df, _) in enumerate(samples)
    ]
    outputs = [
        filter_by_topic(cells, DISHES),
        word_counts,
        filter_by_topic(state, EXTRA_TABLES),
        *seatings,
    ]
    return SeatingSamples(union_all(outputs), [totals for _, totals in samples])
