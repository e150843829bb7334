"""Exact trigram similarity joins that avoid an all-pairs comparison.

Similarity is the Jaccard index of two texts' trigram sets. With trigrams sorted by ascending
frequency, similar texts must share some of their rarest, so only those are used as join keys
(prefix filtering; Xiao et al., 2008). Candidates are then verified against their full sets, with no
false negatives. Identical trigram sets are deduplicated before comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from lapledger.functions.text import trigrams
from lapledger.operators.skew import salted_join, with_group_aggregates, filter_by_keys
from lapledger.scratch import checkpoint

# Trigrams have low cardinality, so in a large table even rare ones are shared by many names. Sets
# up to this size are joined on trigram pairs instead; larger sets would produce too many pairs.
MAX_PAIRWISE_ROWS = 40


def _threshold_as_fraction(threshold: float) -> tuple[int, int]:
    """Return the threshold as an integer ratio, so comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold lies above 0 and at most at 1.")
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()


def with_trigram_set(df: DataFrame, text_column: str) -> DataFrame:
    """Add the trigram set ``grams`` and its hash ``set_id``, dropping rows with no trigrams."""
    with_grams = df.withColumn("grams", trigrams(text_column))
    hashed = with_grams.withColumn("set_id", unhex(sha2(array_join("grams", ""), 224)))
    return checkpoint(hashed).filter(array_size("grams") > 0)


def _sort_trigrams_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each distinct set with its ``size`` and ``grams`` sorted by ascending frequency."""
    postings = (
        sets.select("set_id", "grams").distinct().withColumn("gram", explode("grams"))
    )
    with_frequency = with_group_aggregates(
        postings.drop("grams"),
        ["gram"],
        count("*").alias("frequency"),
        spread_by="set_id",
    )
    sorted_grams = sort_array(collect_list(struct("frequency", "gram")))["gram"]
    return checkpoint(
        with_frequency.groupBy("set_id").agg(
            sorted_grams.alias("grams"), count("*").alias("size")
        )
    )


def _prefix_signatures(sets: DataFrame, threshold: float, width: int) -> DataFrame:
    """Hash each combination of ``width`` (1 or 2) trigrams that could begin a match's overlap.

    ``reach`` is the upper bound on that overlap: those trigrams plus all later ones.
    """
    numerator, denominator = _threshold_as_fraction(threshold)
    prefix_grams = (
        sets.select("*", posexplode("grams").alias("place", "gram"))
        .withColumn("reach", col("size") - col("place") - 1 + width)
        .filter(col("reach") * denominator >= col("size") * numerator)
    )
    earlier_gram = explode(F.slice("grams", 1, col("place"))) if width == 2 else lit("")
    return prefix_grams.withColumn("earlier", earlier_gram).select(
        "set_id", "size", "reach", xxhash64("earlier", "gram").alias("signature")
    )


def _self_join_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Build signatures so any two similar sets share one flagged ``leads`` in the smaller set.

    A larger fraction of the smaller set must overlap, so only its earliest signatures are flagged.
    """
    numerator, denominator = _threshold_as_fraction(threshold)
    size = col("size")
    can_match_small_set = size * numerator <= MAX_PAIRWISE_ROWS * denominator
    can_match_on_one_gram = size * numerator <= denominator
    return (
        _prefix_signatures(sets.filter(can_match_small_set), threshold, 2)
        .union(
            _prefix_signatures(
                sets.filter((size > MAX_PAIRWISE_ROWS) | can_match_on_one_gram),
                threshold,
                1,
            )
        )
        .withColumn(
            "leads", col("reach") * (numerator + denominator) >= size * 2 * numerator
        )
    )


def _suffix_columns(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"{name}_{suffix}" for name in df.columns)
    )


def _meets_threshold(overlap: Column, threshold: float) -> Column:
    numerator, denominator = _threshold_as_fraction(threshold)
    return (
        overlap.cast("bigint") * (numerator + denominator)
        >= (col("size_a") + col("size_b")) * numerator
    )


def _candidates(
    left: DataFrame, right: DataFrame, threshold: float, *keys: str
) -> DataFrame:
    """Join on signature and ``keys``, keeping pairs whose overlap bound meets the threshold."""
    join_keys = ["signature", *keys]
    # Salt the join: near-duplicates can be too few bytes for Spark to split, yet yield many pairs.
    pairs = salted_join(
        _suffix_columns(left, "a", *join_keys),
        _suffix_columns(right, "b", *join_keys),
        join_keys,
        spread_by="set_id_a",
    )
    return pairs.filter(_meets_threshold(least("reach_a", "reach_b"), threshold))


def _verified(
    pairs: DataFrame, sets: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    """Return distinct pairs whose full sets are similar, with ``shared`` and ``similarity``."""
    pair_columns = ["set_id_a", "set_id_b", *extra_columns]
    overlap = col("shared")
    similarity = overlap / (col("size_a") + col("size_b") - overlap)
    return (
        pairs.select(*pair_columns)
        .distinct()
        .join(_suffix_columns(sets, "a"), "set_id_a")
        .join(_suffix_columns(sets, "b"), "set_id_b")
        .withColumn("shared", array_size(array_intersect("grams_a", "grams_b")))
        .filter(_meets_threshold(overlap, threshold))
        .select(*pair_columns, overlap, similarity.alias("similarity"))
    )


def similarity_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of similar sets from ``left`` (``set_id_a``) and ``right`` (``set_id_b``)."""
    sets = _sort_trigrams_by_frequency(
        left.select("set_id", "grams").union(right.select("set_id", "grams"))
    )
    left, right = (
        _prefix_signatures(filter_by_keys(sets, side, ["set_id"]), threshold, 1)
        for side in (left, right)
    )
    return _verified(_candidates(left, right, threshold), sets, threshold)


def similarity_self_join(df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of similar sets in ``df``, in both directions and including self-pairs."""
    sets = _sort_trigrams_by_frequency(df)
    signatures = _self_join_signatures(sets, threshold)
    pairs = _candidates(signatures.filter("leads"), signatures, threshold)
    a_is_smaller = struct("size_a", "set_id_a") < struct("size_b", "set_id_b")
    matches = checkpoint(_verified(pairs.filter(a_is_smaller), sets, threshold))
    return (
        matches.select("set_id_a", "set_id_b", "similarity")
        .union(matches.select("set_id_b", "set_id_a", "similarity"))
        .union(sets.select("set_id", "set_id", lit(1.0)))
    )


def similarity_edges(df: DataFrame, threshold: float) -> DataFrame:
    """Return ``id`` edges connecting all similar rows whose ``block`` is equal, or null in either.

    Connectivity doesn't require every similar pair. Rows in each signature and block group are
    first compared with one pivot row. Matches are connected through the pivot and never compared
    with each other, so a large group of near-duplicates costs one comparison per row.
    """
    sets = _sort_trigrams_by_frequency(df)
    wildcard_block = lit("")
    own_block = coalesce(concat(lit("="), col("block").cast("string")), wildcard_block)
    postings = checkpoint(
        df.select("id", "set_id", "block")
        .join(_self_join_signatures(sets, threshold), "set_id")
        .withColumn(
            "visited", explode(array_distinct(array(own_block, wildcard_block)))
        )
        .withColumn("at_home", col("visited") == own_block)
    )
    pivot = F.min(when(col("at_home"), struct("size", "id", "set_id"))).alias("pivot")
    postings = checkpoint(
        with_group_aggregates(
            postings,
            ["signature", "visited"],
            pivot,
            count("*").alias("rows"),
            spread_by="id",
        ).filter(col("pivot").isNotNull() & (col("rows") > 1))
    )

    pivot_pairs = postings.withColumns(
        {"set_id_a": col("set_id"), "set_id_b": col("pivot.set_id")}
    )
    pivot_matches = checkpoint(_verified(pivot_pairs, sets, threshold))
    is_attached = col("shared").isNotNull().alias("attached")
    postings = pivot_pairs.join(pivot_matches, ["set_id_a", "set_id_b"], "left").select(
        *postings.columns, is_attached
    )

    # Compare rows attached to the pivot only with unattached rows, and unattached rows with both.
    target_states = explode(array_distinct(array(lit(False), ~col("attached"))))
    leading_postings = postings.filter("leads").withColumn("attached", target_states)
    pairs = _candidates(
        leading_postings, postings, threshold, "visited", "attached"
    ).filter(
        (col("at_home_a") | col("at_home_b"))
        & (struct("size_a", "id_a") < struct("size_b", "id_b"))
    )
    remaining_edges = _verified(pairs, sets, threshold, "id_a", "id_b").select(
        "id_a", "id_b"
    )
    return remaining_edges.union(postings.filter("attached").select("id", "pivot.id"))
