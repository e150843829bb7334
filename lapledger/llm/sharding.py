"""Assign documents to shards using a weighted hierarchy of regions, racks and shards.

At each level, every child draws an exponential variate from a hash of the key and the child's path,
using its weight as the rate. The smallest draw is selected (CRUSH straw selection: Weil et al.,
2006). Selection probability is proportional to weight, and draws are independent of siblings. When
weights change, a document only moves into a subtree that gained weight or out of one that lost it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lapledger.llm.columns import wrap_row_struct, unwrap_row_struct
from lapledger.operators.ordering import assign_ids

_DRAW_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf node of the shard tree. Set its weight to 0 to drain it."""

    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        """The node name used as hash input for this shard's draws."""
        return f"shard-{self.number}"

    def shards(self) -> Iterator["Shard"]:
        """Yield this shard."""
        yield self


@dataclass(frozen=True)
class Branch:
    """An internal node of the shard tree: a rack, a region or the root.

    Attributes:
        fixed_weight: Overrides the default weight, which is the sum of the child weights. While it
            is set, changes within the subtree do not move documents into or out of the branch.
    """

    name: str
    children: Sequence["Branch | Shard"]
    fixed_weight: float | None = None

    def __post_init__(self) -> None:
        names = [c.name for c in self.children]
        numbers = [s.number for s in self.shards()]
        if len(set(names)) < len(names) or len(set(numbers)) < len(numbers):
            raise ValueError(f"{self.name} has a child or a shard twice.")
        if any(child.weight < 0 for child in self.children):
            raise ValueError(f"{self.name} has a child of negative weight.")

    @property
    def weight(self) -> float:
        """The weight relative to sibling nodes, or 0 if no child has positive weight."""
        total = sum(child.weight for child in self.children)
        return total if self.fixed_weight is None or not total else self.fixed_weight

    def shards(self) -> Iterator[Shard]:
        """Yield all shards in this subtree."""
        for child in self.children:
            yield from child.shards()


def build_uniform_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> Branch:
    """Build a tree of equally weighted shards, numbered from 0.

    The tree has ``regions`` regions, ``racks`` racks per region and ``shards`` shards per rack.
    """

    def build_rack(number: int) -> Branch:
        return Branch(
            f"rack-{number}", [Shard(number * shards + n) for n in range(shards)]
        )

    def build_region(number: int) -> Branch:
        return Branch(
            f"region-{number}", [build_rack(number * racks + n) for n in range(racks)]
        )

    return Branch("root", [build_region(number) for number in range(regions)])


def with_new_region(tree: Branch, weight: float = 1.0) -> Branch:
    """Return a copy of the tree with a new region containing a single shard.

    Existing subtree weights are unchanged, so documents only move to the new shard.
    """
    number = max(shard.number for shard in tree.shards()) + 1
    rack = Branch(f"rack-of-{number}", [Shard(number, weight)])
    return replace(
        tree, children=[*tree.children, Branch(f"region-of-{number}", [rack])]
    )


def _exponential_draw(key: Column, node: Branch | Shard, path: str) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(key, lit(path)), 64 - _DRAW_BITS)
    return -log((hash_bits + 0.5) / 2**_DRAW_BITS) / node.weight


def shard_for_key(key: Column, node: Branch | Shard, path: str = "") -> Column:
    """Return the shard number for a key. Only draws along the selected path are evaluated."""
    if isinstance(node, Shard):
        return lit(node.number)
    candidates = {
        f"{path}/{child.name}": child for child in node.children if child.weight > 0
    }
    if not candidates:
        raise ValueError("The tree has no shard of positive weight.")
    draws = [
        _exponential_draw(key, child, child_path)
        for child_path, child in candidates.items()
    ]
    selected = array_position(array(*draws), array_min(array(*draws)))
    shards = (
        shard_for_key(key, child, child_path)
        for child_path, child in candidates.items()
    )
    return coalesce(
        *(when(selected == index, shard) for index, shard in enumerate(shards, 1))
    )


def assign_shards(docs: DataFrame, tree: Branch, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, determined by the key and tree, and ``slot``, the row's index in its shard.

    Slots are contiguous from 0 and ordered by key hash, giving each shard a pseudorandom document
    order. Numbering is distributed, so no single task has to process a whole shard. Rows with equal
    keys, including nulls, share a shard but get distinct slots. Use ``key="text"`` to co-locate
    exact duplicates. Other columns do not affect shard assignment.
    """
    shard = shard_for_key(col(key), tree).alias("shard")
    key_hash = xxhash64(key).alias("turn")
    indexed = assign_ids(
        wrap_row_struct(docs, shard, key_hash, "doc_id"), ["shard", "turn", "doc_id"]
    )
    # Broadcast the offsets (at most one row per shard), so only the sort shuffles the documents.
    offsets = broadcast(indexed.groupBy("shard").agg(F.min("id").alias("first_id")))
    with_slots = indexed.join(offsets, "shard").withColumn(
        "slot", col("id") - col("first_id")
    )
    return unwrap_row_struct(with_slots, "shard", "slot")


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    Each file contains a sorted range of slots.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)
