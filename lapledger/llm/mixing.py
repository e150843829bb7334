"""Temperature-based source mixing, and document sampling to match the resulting weights.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the
original distribution. Exponent 0 weights all sources equally, which maximises both the entropy and
the repetition of the smallest source. Both decrease monotonically as the exponent grows, so
bisection finds the exponent that meets a target for either.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapledger.llm.columns import (
    wrap_row_struct,
    text_or_empty,
    unwrap_row_struct,
    split_words,
)
from lapledger.llm.staging import materialize
from lapledger.operators.ordering import with_running_totals

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 6
_PASSES = 4

_DRAW_COLUMNS = (
    "n_tokens",
    "exponent",
    "weight",
    "epoch",
    "block",
    "token_offset",
    "progress",
)
_IDENTITY_COLUMN = "_identity"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling a mixed corpus.

    Attributes:
        target_entropy: Target entropy of the weights, on a scale from 0 (the original
            distribution) to 1 (uniform weights).
        max_repetition: Maximum number of epochs per source. Takes precedence over the entropy.
        budget: Number of tokens to sample, as a multiple of the corpus token count.
        block_tokens: Mean size, in tokens, of the blocks whose order is permuted.
    """

    target_entropy: float = 0.75
    max_repetition: float = 4.0
    budget: float = 1.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "The target entropy lies between 0 and 1, and a block has tokens."
            )
        if not 0 < self.budget <= self.max_repetition:
            raise ValueError(
                "The budget must be positive and within the repetition limit."
            )


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the mixture statistics for each exponent, sorted by exponent."""
    size = col("source_tokens")
    mass = F.pow(size, col("exponent"))
    by_exponent = sources.withColumn("exponent", explode(lit(exponents))).groupBy(
        "exponent"
    )
    stats = by_exponent.agg(
        count("*").alias("sources"),
        F.sum(size).alias("tokens"),
        F.sum(mass).alias("mass"),
        (log(F.sum(mass)) - F.sum(mass * log(mass)) / F.sum(mass)).alias("entropy"),
        (F.max(mass / size) * F.sum(size) / F.sum(mass)).alias("repetition"),
    )
    return sorted(stats.collect())


def _bisect_exponent(sources: DataFrame, config: MixtureConfig) -> Row:
    """Return the statistics for the lowest exponent within the entropy and repetition limits."""
    baseline = _evaluate_exponents(sources, [1.0])
    if not baseline:
        return Row(exponent=1.0, mass=1.0, tokens=0)
    best, width, steps = baseline[0], 1.0, 1 << _BISECTIONS_PER_PASS
    max_entropy = best.entropy + config.target_entropy * (
        math.log(best.sources) - best.entropy
    )
    max_repetition = config.max_repetition / config.budget
    for _ in range(_PASSES):
        width /= steps
        candidates = _evaluate_exponents(
            sources, [best.exponent - width * step for step in range(1, steps)]
        )
        feasible = (
            mix
            for mix in candidates
            if mix.entropy <= max_entropy and mix.repetition <= max_repetition
        )
        best = next(feasible, best)
    return best


def source_weights(
    token_counts: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute the sampling plan per non-empty source from rows with ``source`` and ``n_tokens``.

    Returns ``source``, ``source_tokens``, ``exponent``, ``weight`` and ``quota`` (the number of
    tokens to sample). Sources are not collected to the driver, so there may be any number of them.
    """
    totals = token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    sources = materialize(totals.filter(col("source_tokens") > 0))
    stats = _bisect_exponent(sources, config)
    weight = F.pow("source_tokens", lit(stats.exponent)) / stats.mass
    quota = F.round(weight * stats.tokens * config.budget).cast("long")
    plan = {"exponent": lit(stats.exponent), "weight": weight, "quota": quota}
    return sources.withColumns(plan)


def _identity() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("digest"))


def _compute_draws(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    tokens = F.size(split_words(text_or_empty())) if tokens is None else tokens
    token_counts = docs.groupBy(_identity().alias(_IDENTITY_COLUMN)).agg(
        F.sum(tokens).alias("n_tokens")
    )
    token_counts = materialize(token_counts.filter(col("n_tokens") > 0))
    source = col(f"{_IDENTITY_COLUMN}.source")
    weights = source_weights(token_counts.withColumn("source", source), config)

    seed = lit(config.seed)
    size = col("source_tokens")
    quota = col("quota")
    n_blocks = ceil(size / config.block_tokens)
    candidates = (
        token_counts.join(weights.filter(quota > 0), source.eqNullSafe(col("source")))
        .withColumn("block", pmod(xxhash64(seed, _IDENTITY_COLUMN), n_blocks))
        .withColumn(
            "epoch", explode(sequence(lit(0), ceil(quota / size).cast("int") - 1))
        )
        .withColumn("_block_turn", xxhash64(seed, "source", "epoch", "block"))
        .withColumn("_turn", xxhash64(seed, "epoch", _IDENTITY_COLUMN))
    )
    sort_keys = ["epoch", "_block_turn", "_turn"]
    with_totals = with_running_totals(
        candidates, ["source"], sort_keys, _reached=col("n_tokens")
    )
    offset = col("_reached") - col("n_tokens")
    draws = with_totals.withColumns(
        {"token_offset": offset, "progress": (offset + col("n_tokens") / 2) / quota}
    )
    return draws.filter(col("progress") <= 1).select(_IDENTITY_COLUMN, *_DRAW_COLUMNS)


def draw_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample the documents that make up a mixed corpus. No text is shuffled.

    A source's documents are hashed into blocks. Each pass over the source, an *epoch*, reads the
    blocks in a new permutation, and the last epoch stops within half a document of the source's
    quota. Draw counts for documents of the same source therefore differ by at most one.

    Args:
        tokens: Token count of a document. Defaults to its word count.

    Returns one row per draw:
        doc_id, source, n_tokens: The sampled document.
        exponent, weight: The selected exponent and the source's weight.
        epoch, block, token_offset: The draw's epoch and block, and the number of tokens sampled
            from the source before it.
        progress: Fraction of the quota consumed at the document's midpoint. Sorting by this
            interleaves the sources, so every contiguous range of rows has the planned weights.

    A null source is treated as a regular source. Documents without tokens are never sampled. Rows
    with the same id, source and text are sampled as one unit, with their token counts summed.
    """
    draws = _compute_draws(docs, config, tokens)
    return draws.select(
        f"{_IDENTITY_COLUMN}.doc_id", f"{_IDENTITY_COLUMN}.source", *_DRAW_COLUMNS
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each input row once per :func:`draw_mixture` draw, with the draw columns added."""
    rows = wrap_row_struct(docs, _identity().alias(_IDENTITY_COLUMN))
    return unwrap_row_struct(
        rows.join(_compute_draws(docs, config, tokens), _IDENTITY_COLUMN),
        *_DRAW_COLUMNS,
    )
