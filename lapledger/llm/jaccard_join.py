"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

Documents with identical shingle sets are deduplicated into one *set*. Sets with the same size and
prefix pass or fail every filter together, so they are collapsed into a *group*. Groups are joined
on their prefix shingles and pruned by the length and positional filters. Only the remaining pairs
are expanded into member sets and verified against the full sets.

Millions of near duplicates still produce too many pairs. For clustering, each set is therefore
first compared with one likely match, and the join then skips pairs that are already connected. This
does not lose any edge between two clusters.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from lapledger.llm.blocks import BLOCK_BYTES
from lapledger.llm.columns import wrap_row_struct, unwrap_row_struct
from lapledger.llm.shingle_sets import SimilarityConfig, build_shingle_profiles
from lapledger.llm.staging import materialize
from lapledger.operators.components import connected_components
from lapledger.operators.skew import salted_join, with_group_aggregates

# Stop the pivot rounds once the join yields at most this many matches per prefix posting.
_MATCHES_PER_POSTING = 16


def _identity(text_hash: Column) -> Column:
    """Build a document key that sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("id"), text_hash.alias("text")
    )


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Materialize one row per distinct set that may have a match, with its ``first`` document."""
    sets = profiles.filter(col("set_key").isNotNull()).groupBy("set_key")
    sets = sets.agg(
        F.min("row_id").alias("set_id"),
        F.min(_identity(col("text_hash"))).alias("first"),
        first("n_shingles").alias("size"),
        *(
            first(name).alias(name)
            for name in ("prefix_key", "prefix_length", "shared")
        ),
    )
    prefix = F.slice("shared", 1, col("prefix_length"))
    return materialize(sets.withColumns({"prefix": prefix, "n_shared": size("shared")}))


def _label_sets(sets: DataFrame, label: Column) -> DataFrame:
    """Select the filter columns and add ``label``. Sets sharing one are known to be connected."""
    return sets.select(
        "set_id", "size", "n_shared", "prefix_key", "prefix", label.alias("label")
    )


def _groups(members: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sets into one row per group, identified by its smallest set id."""
    leader = F.min(struct("set_id", "label")).alias("leader")
    common_cols = (first(name).alias(name) for name in ("size", "n_shared", "prefix"))
    groups = members.groupBy(*keys).agg(
        leader, F.count("*").alias("members"), *common_cols
    )
    return groups.withColumns(
        {"group": col("leader.set_id"), "label": col("leader.label")}
    )


def _build_prefix_postings(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Explode each group's prefix into one posting per shingle.

    ``reach`` is the size of the largest set that could meet the threshold if this were the first
    common shingle, so ``size <= other.reach`` applies both the length and the positional filter.
    """
    exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    max_overlap = (col("n_shared") - col("place")).cast("long")
    reach = floor(max_overlap * (100 + similarity.percent) / similarity.percent) - col(
        "size"
    )
    return exploded.select(
        "shingle", "group", "label", "members", "size", reach.alias("reach")
    )


def _is_indexed() -> Column:
    """Return whether a posting can belong to the smaller set of a pair."""
    return col("size") <= col("reach")


def _candidate_group_pairs(postings: DataFrame, label_filter: Column) -> DataFrame:
    """Return the group pairs that pass ``label_filter`` and the length and positional filters.

    Postings are first joined to one summary row per shingle and label, so that all postings of a
    label that is excluded or cannot match are pruned at once.
    """
    other_cols = (
        col(name).alias(f"other_{name}") for name in ("group", "label", "size", "reach")
    )
    indexed = postings.filter(_is_indexed()).select("shingle", *other_cols)
    summaries = indexed.groupBy("shingle", "other_label").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    size_filter = expr("other_size <= least(size, reach) AND size <= other_reach")
    probes = salted_join(postings, summaries, ["shingle"], spread_by="group").filter(
        label_filter & size_filter
    )
    probes = materialize(
        probes.select("shingle", "other_label", "group", "size", "reach")
    )
    pairs = salted_join(
        probes, indexed, ["shingle", "other_label"], spread_by="group"
    ).filter(size_filter)
    return pairs.select("group", "other_group").distinct()


def _candidates(
    members: DataFrame, similarity: SimilarityConfig, label_filter: Column
) -> DataFrame:
    """Return all set pairs, as ``low`` and ``high``, whose groups pass the filters."""
    groups = materialize(_groups(members, "prefix_key", "label"))
    pairs = materialize(
        _candidate_group_pairs(_build_prefix_postings(groups, similarity), label_filter)
    )
    membership = members.join(groups, ["prefix_key", "label"]).select("group", "set_id")
    left_expanded = salted_join(membership, pairs, ["group"], spread_by="set_id")
    other_membership = membership.toDF("other_group", "other_id")
    expanded = salted_join(
        left_expanded, other_membership, ["other_group"], spread_by="set_id"
    )
    ordered_pairs = expanded.select(
        least("set_id", "other_id"), greatest("set_id", "other_id")
    )
    return ordered_pairs.toDF("low", "high").filter(col("low") < col("high")).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs (two set id columns) that meet the threshold, and add their ``jaccard``."""
    left, right = pairs.columns
    contents = sets.select("set_id", struct("size", "shared"))
    joined = pairs.join(contents.toDF(left, "ours"), left).join(
        contents.toDF(right, "theirs"), right
    )
    overlap = size(array_intersect("ours.shared", "theirs.shared")).cast("long")
    total_size = col("ours.size") + col("theirs.size")
    matched = joined.filter(
        (100 + similarity.percent) * overlap >= similarity.percent * total_size
    )
    return matched.select(
        left, right, (overlap / (total_size - overlap)).alias("jaccard")
    )


def _pivot_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig, attempt: int
) -> DataFrame:
    """Pair each set with the group that is the pivot of the most shingles in its prefix.

    On the first attempt, a shingle's pivot is the group in which it appears earliest, which tends
    to be the original of the copies. Later attempts pick pivots pseudorandomly, in case that group
    matches none of the others.
    """
    groups = materialize(_groups(members, "prefix_key"))
    priority = (
        xxhash64("group", lit(attempt)) if attempt else col("reach") - col("size")
    )
    pivot = F.max(struct(priority, "group", "label")).alias("pivot")
    postings = _build_prefix_postings(groups, similarity)
    with_pivots = with_group_aggregates(postings, ["shingle"], pivot, spread_by="group")
    votes = with_pivots.filter(col("pivot.label") != col("label"))
    votes = votes.groupBy("group", col("pivot.group").alias("partner")).count()
    top_partner = max_by("partner", struct("count", "partner")).alias("partner")
    partners = groups.join(votes.groupBy("group").agg(top_partner), "group", "left")
    # If a group has no pivot but itself, compare its members with its representative set.
    partners = partners.select(
        "prefix_key", coalesce("partner", "group").alias("partner")
    )
    pairs = members.join(partners, "prefix_key").select("set_id", "partner")
    return pairs.filter(col("set_id") != col("partner"))


def _unconnected_match_rate(members: DataFrame, similarity: SimilarityConfig) -> float:
    """Return the number of shingle matches between unconnected sets per prefix posting."""
    postings = _build_prefix_postings(
        _groups(members, "prefix_key", "label"), similarity
    )
    n_sets = col("members").cast("double")
    by_label = postings.groupBy("shingle", "label").agg(
        F.sum(n_sets).alias("all"),
        F.sum(when(_is_indexed(), n_sets).otherwise(0)).alias("indexed"),
    )
    cross_matches = F.sum("all") * F.sum("indexed") - F.sum(col("all") * col("indexed"))
    by_shingle = by_label.groupBy("shingle").agg(
        cross_matches.alias("across"), F.sum("all").alias("all")
    )
    return by_shingle.agg(F.sum("across") / F.sum("all")).first()[0] or 0.0


def _merge_labels(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the labels of members connected by ``edges``, whose first two columns are set ids."""
    src, dst = edges.columns[:2]
    labels = members.select("set_id", "label")
    label_edges = edges.join(labels.toDF(src, "ours"), src).join(
        labels.toDF(dst, "theirs"), dst
    )
    merged = connected_components(
        materialize(label_edges.select("ours", "theirs"))
    ).toDF("label", "merged")
    relabelled = members.join(merged, "label", "left")
    return materialize(
        relabelled.withColumn("label", coalesce("merged", "label")).drop("merged")
    )


def _cluster_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``set_id`` with the ``label`` of its connected component."""
    members = _label_sets(sets, col("set_id"))
    match_rate = math.inf
    for attempt in count():
        pairs = materialize(_pivot_candidate_pairs(members, similarity, attempt))
        members = _merge_labels(members, _verified(pairs, sets, similarity))
        previous_rate = match_rate
        match_rate = _unconnected_match_rate(members, similarity)
        if match_rate <= _MATCHES_PER_POSTING or match_rate > previous_rate / 2:
            break
    if match_rate:
        pairs = materialize(
            _candidates(members, similarity, col("label") != col("other_label"))
        )
        members = _merge_labels(members, _verified(pairs, sets, similarity))
    return members.select("set_id", "label")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each row's profile with its ``own`` key and the ``first`` key in its cluster."""
    profiles = build_shingle_profiles(docs, similarity, block_bytes)
    sets = _distinct_sets(profiles)
    labels = _cluster_sets(sets, similarity)
    labelled = sets.select("set_id", "set_key", "first").join(labels, "set_id")
    canonical_keys = materialize(
        labelled.groupBy("label").agg(F.min("first").alias("first"))
    )
    clusters = (
        labelled.drop("first").join(canonical_keys, "label").select("set_key", "first")
    )

    doc_key = _identity(col("text_hash")).alias("own")
    rows = profiles.select("doc_id", "n_shingles", "set_key", doc_key)
    singletons = rows.filter(col("set_key").isNull()).withColumn("first", col("own"))
    return rows.join(clusters, "set_key").unionByName(singletons)


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Assign each document to a cluster: its connected component in the similarity graph.

    Returns one row per document with ``doc_id``, ``n_shingles`` (its distinct shingle count) and
    ``component_id`` (the smallest id in its cluster). A text shorter than the shingle size counts
    as one shingle. A null or blank text has no shingles and forms a singleton cluster. Rows are
    matched on text only, even if their ids are duplicated or null; ``component_id`` is null only if
    every id in the cluster is null.
    """
    clustered = _cluster_documents(docs, similarity, block_bytes)
    return clustered.select(
        "doc_id", "n_shingles", col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`near_duplicate_classes`.

    Rows with the same id and text are deduplicated. The result has the columns of ``docs``.
    """
    clustered = _cluster_documents(docs, similarity, block_bytes)
    canonical_keys = materialize(
        clustered.filter(col("own") == col("first")).select("own")
    )
    rows = wrap_row_struct(docs, _identity(xxhash64("text")).alias("own"))
    row_number = F.row_number().over(Window.partitionBy("own").orderBy(lit(0)))
    deduplicated = rows.withColumn("copy", row_number).filter(col("copy") == 1)
    return unwrap_row_struct(deduplicated.join(canonical_keys, "own", "left_semi"))


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all similar pairs of distinct sets: ``doc_id``, a larger ``other_id`` and ``jaccard``.

    Documents with identical sets are represented by their smallest id. Unlike that of
    :func:`near_duplicate_classes`, the output is quadratic in the size of a near-duplicate cluster.
    """
    sets = _distinct_sets(build_shingle_profiles(docs, similarity, block_bytes))
    pairs = materialize(_candidates(_label_sets(sets, lit(0)), similarity, lit(True)))
    ids = sets.select("set_id", "first.id")
    edges = _verified(pairs, sets, similarity)
    edges = edges.join(ids.toDF("low", "ours"), "low").join(
        ids.toDF("high", "theirs"), "high"
    )
    id_cols = least("ours", "theirs").alias("doc_id"), greatest("ours", "theirs").alias(
        "other_id"
    )
    return edges.select(*id_cols, "jaccard")
