"""Verify the integrity of web archive replicas using Merkle trees.

Each replica's tree has records as leaves, followed by increasingly wide byte ranges, files, hash
buckets of files (the ``SHELF`` level) and a single root. Nodes are keyed by byte offset rather than
record index, so corruption in one record does not affect other branches.

Matching root digests mean the replicas are identical. Otherwise, only the children of mismatched
nodes are compared, level by level, so cost scales with the amount of corruption rather than archive
size. A tree is a regular table that can be stored for later audits or sent to another site.
"""

import hashlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from lapledger.llm.staging import materialize
from lapledger.llm.warc import map_files, iter_segments
from lapledger.operators.frames import union_all

# Byte range size at each level below a file node, from widest to narrowest.
RANGE_BYTES = (16 << 20, 128 << 10)
ROOT, SHELF, FILE = 0, 1, 2
RECORD = FILE + len(RANGE_BYTES) + 1

# Three hex digits give 4,096 buckets, or a few hundred files per bucket for a petabyte archive.
_SHELF_DIGITS = 3
_LEAF_COLUMNS = ("file", "offset", "length", "readable", "record_id", "target_uri")
_NODES = (
    "level int, node string, parent string, digest string, file string, offset long, length long, "
    "readable boolean, record_id string, target_uri string"
)


def _node_path(name: str, offset: int) -> list[str]:
    """Return the node names on the path from the root to a record, indexed by level."""
    bucket = hashlib.sha256(name.encode()).hexdigest()[:_SHELF_DIGITS]
    return [
        "",
        bucket,
        name,
        *(f"{name}@{offset - offset % width}" for width in (*RANGE_BYTES, 1)),
    ]


def _build_file_tree(name: str, file: BinaryIO) -> Iterator[tuple]:
    """Yield the nodes of a file's subtree in a single pass, keeping one running hash per level."""
    hashers = {level: hashlib.sha256() for level in range(SHELF, RECORD + 1)}

    def finalize_node(level: int, path: list[str], *leaf_values) -> tuple:
        digest, hashers[level] = hashers[level].hexdigest(), hashlib.sha256()
        hashers[level - 1].update(f"{path[level]}={digest}\n".encode())
        return (
            level,
            path[level],
            path[level - 1],
            digest,
            *(leaf_values or [None] * len(_LEAF_COLUMNS)),
        )

    def finalize_ancestors(
        path: list[str], next_path: list[str | None]
    ) -> Iterator[tuple]:
        completed_levels = (
            level
            for level in range(RECORD - 1, SHELF, -1)
            if path[level] != next_path[level]
        )
        return (finalize_node(level, path) for level in completed_levels)

    path = _node_path(name, 0)
    for segment in iter_segments(file):
        previous_path, path = path, _node_path(name, segment.offset)
        yield from finalize_ancestors(previous_path, path)
        for chunk in segment.chunks(file):
            hashers[RECORD].update(chunk)
        header_values = map(segment.fields.get, ("warc-record-id", "warc-target-uri"))
        location = name, segment.offset, segment.length
        yield finalize_node(
            RECORD, path, *location, bool(segment.fields), *header_values
        )
    yield from finalize_ancestors(path, [None] * len(path))


def _build_parent_nodes(children: DataFrame, level: int, parent: Column) -> DataFrame:
    child_entries = sort_array(collect_list(format_string("%s=%s\n", "node", "digest")))
    digests_df = children.groupBy("parent").agg(sha2(concat_ws("", child_entries), 256))
    return digests_df.toDF("node", "digest").withColumns(
        {"level": lit(level), "parent": parent}
    )


def build_merkle_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build a Merkle tree over all raw bytes of the WARC files in ``folder``, one row per node.

    Unreadable segments between records also become leaves. A folder with no data yields no nodes.
    """
    subtrees_df = materialize(
        map_files(spark, folder, _build_file_tree, _NODES), "level"
    )
    buckets_df = _build_parent_nodes(
        subtrees_df.filter(col("level") == FILE), SHELF, lit("")
    )
    root_df = _build_parent_nodes(buckets_df, ROOT, lit(None).cast("string"))
    return union_all(
        [subtrees_df, materialize(union_all([buckets_df, root_df]), "level")]
    )


def root_digest(tree: DataFrame) -> str | None:
    """Return the root digest of a replica's tree, or None if the replica is empty."""
    root = tree.filter(col("level") == ROOT).first()
    return root.digest if root else None


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    payload = struct("digest", *_LEAF_COLUMNS)
    ours, theirs = (df.select("node", payload) for df in (ours, theirs))
    joined_df = ours.toDF("node", "ours").join(
        theirs.toDF("node", "theirs"), "node", "full"
    )
    return joined_df.filter(~col("ours.digest").eqNullSafe(col("theirs.digest")))


def diff_merkle_trees(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Traverse the mismatched branches of two Merkle trees and return the records that differ.

    Returns:
        file, offset: Start location of the record.
        fault: Status in the replica: ``missing``, ``extra``, ``unreadable`` or ``changed``.
        record_id, target_uri: From the original if it has the record, otherwise from the replica.
        length, replica_length: Stored size in bytes on each side, giving the range to restore.

    Records are matched by file and offset, so those shifted by inserted or deleted bytes are
    missing at their old offset and extra at the new one. For consecutive corrupt records, the first
    is reported as unreadable with their combined length and the rest as missing. Identical
    replicas, including two empty ones, return no rows.
    """
    mismatches_df = None
    for level in range(ROOT, RECORD + 1):
        level_dfs = [tree.filter(col("level") == level) for tree in (original, replica)]
        if mismatches_df is not None:
            parents_df = mismatches_df.select(col("node").alias("parent"))
            level_dfs = [df.join(parents_df, "parent", "left_semi") for df in level_dfs]
        mismatches_df = materialize(_differing(*level_dfs))
        if mismatches_df.isEmpty():
            break
    mismatch_type = (
        when(col("theirs").isNull(), "missing")
        .when(col("ours").isNull(), "extra")
        .when(~col("theirs.readable"), "unreadable")
        .otherwise("changed")
    )
    record = coalesce("ours", "theirs")
    return mismatches_df.select(
        *(record[name].alias(name) for name in ("file", "offset")),
        mismatch_type.alias("fault"),
        *(record[name].alias(name) for name in ("record_id", "target_uri")),
        col("ours.length"),
        col("theirs.length").alias("replica_length"),
    )
