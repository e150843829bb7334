"""Transactions (units of work): groups of calls that commit or roll back atomically.

Calls that share a ``txn_id`` form a transaction, and a call without one forms its own. Transactions
are keyed by ``first_seq``, their lowest ``seq``, and resolved as if they ran serially in that
order. They conflict only over tickets: a transaction fails if an earlier one has *committed* a sale
of a ticket that it claims. A rolled-back transaction never blocks another.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from lapledger.operators.calls import is_call
from lapledger.operators.components import connected_components
from lapledger.operators.frames import rejected, union_all
from lapledger.operators.skew import first_per_key, salted_join, with_group_aggregates
from lapledger.scratch import checkpoint, scratch_table
from lapledger.shipping import ship_library

UNIT = "first_seq"
LATE_CALL = "late_call"

# A transaction with more contended claims than this may be split across partitions.
LARGE_UNIT = 100_000


def with_transaction_key(calls: DataFrame) -> DataFrame:
    """Add the transaction key, ``first_seq``, to each call."""
    first_seq = F.min("seq").alias(UNIT)
    keyed_calls = with_group_aggregates(calls, ["txn_id"], first_seq, spread_by="seq")
    return keyed_calls.withColumn(UNIT, coalesce(UNIT, "seq"))


def split_late_calls(
    calls: DataFrame, resolved: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split calls into those of open transactions and late arrivals for ``resolved`` ones.

    Late calls can neither join their transaction nor apply without it, so they fail individually.
    """
    resolved_txns = resolved.select("txn_id", UNIT).dropna().distinct()
    joined = scratch_table(
        salted_join(calls, resolved_txns, ["txn_id"], "left", spread_by="seq")
    )
    late_calls = joined.filter(isnotnull(UNIT))
    failure_columns = {"reason": lit(LATE_CALL), "failed_seq": col("seq")}
    return joined.filter(isnull(UNIT)).drop(UNIT), late_calls.withColumns(
        failure_columns
    )


def _exclude_transactions(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    txn_keys = transactions.select(UNIT).distinct()
    return salted_join(claims, txn_keys, [UNIT], "left_anti", spread_by="ticket_id")


def _unopposed(claims: DataFrame) -> DataFrame:
    """Return the claims of transactions that are the earliest to claim all of their tickets."""
    earliest_claims = claims.groupBy("ticket_id").agg(F.min(UNIT).alias(UNIT))
    return _exclude_transactions(
        claims, claims.join(earliest_claims, [UNIT, "ticket_id"], "left_anti")
    )


def _partition_claims(claims: DataFrame) -> DataFrame:
    """Range-partition claims, adding a partition ID (``stretch``) and pass number (``turn``).

    A *chain* is a connected component of conflicting transactions. Passes within a chain follow
    transaction order, and separate chains are processed in parallel. A transaction that spans
    partitions gets its own pass.
    """
    earliest_txn = F.min(UNIT).alias("first_in_line")
    conflicts = with_group_aggregates(
        claims, ["ticket_id"], earliest_txn, spread_by=UNIT
    )
    chains = connected_components(conflicts.select(UNIT, "first_in_line")).toDF(
        UNIT, "chain"
    )
    transactions = scratch_table(
        claims.groupBy(UNIT).count().join(chains, UNIT, "left")
    )
    with_chain = claims.join(transactions, UNIT).withColumn(
        "chain", coalesce("chain", UNIT)
    )
    split_key = when(col("count") > LARGE_UNIT, col("ticket_id"))
    partitioned = with_chain.repartitionByRange("chain", UNIT, split_key)
    with_partition_id = scratch_table(
        partitioned.withColumn("stretch", spark_partition_id())
    )

    position = (F.min("stretch") + F.max("stretch")).alias("place")
    with_position = with_group_aggregates(
        with_partition_id, [UNIT], position, spread_by="ticket_id"
    )
    pass_number = row_number().over(Window.partitionBy("chain").orderBy("place"))
    passes = scratch_table(
        with_position.select("chain", "place")
        .distinct()
        .withColumn("turn", pass_number)
    )
    return with_position.join(passes, ["chain", "place"]).select(
        *claims.columns, "stretch", "turn"
    )


def _resolve_claims_in_order(stretch):
    """Scan a partition in order, granting a transaction's claims if all its tickets are free."""
    sorted_claims = stretch.drop_columns("stretch").sort_by(UNIT)
    _, txn_offsets = np.unique(sorted_claims[UNIT].to_numpy(), return_index=True)
    unique_tickets, ticket_indices = np.unique(
        sorted_claims["ticket_id"].to_numpy(), return_inverse=True
    )
    is_sold = np.zeros(len(unique_tickets), bool)
    is_granted = np.zeros(len(ticket_indices), bool)
    for start, end in zip(txn_offsets, [*txn_offsets[1:], len(ticket_indices)]):
        if not is_sold[ticket_indices[start:end]].any():
            is_sold[ticket_indices[start:end]] = is_granted[start:end] = True
    return sorted_claims.filter(pa.array(is_granted))


def _take_turn(claims: DataFrame, granted: DataFrame) -> DataFrame:
    """Return the successful claims of one pass, given those already ``granted``."""
    conflicts = claims.join(granted, "ticket_id", "left_semi")
    candidates = _exclude_transactions(claims, conflicts).select(
        *granted.columns, "stretch"
    )
    return checkpoint(
        candidates.groupBy("stretch").applyInArrow(
            _resolve_claims_in_order, granted.schema
        )
    )


def _resolve_conflict_chains(claims: DataFrame) -> DataFrame:
    """Return the successful claims, using as many passes as the longest chain has partitions."""
    ship_library(claims.sparkSession)
    partitioned = scratch_table(_partition_claims(claims), "turn")
    granted = partitioned.select(*claims.columns).limit(0)
    for pass_number in range(1, partitioned.agg(F.max("turn")).first()[0] + 1):
        granted = granted.union(
            _take_turn(partitioned.filter(col("turn") == pass_number), granted)
        )
    return granted


def resolve_ticket_claims(claims: DataFrame) -> DataFrame:
    """Filter distinct (``first_seq``, ``ticket_id``) claims to those whose transaction commits.

    Each pass commits the transactions with no earlier conflict and drops those that conflict with
    them. This usually resolves nearly all claims. If a pass doesn't halve the pending claims, the
    rest form long conflict chains, which are then resolved in order.
    """
    pending = checkpoint(claims)
    pending_count = pending.count()
    granted_batches = [pending.limit(0)]
    while pending_count:
        granted = checkpoint(_unopposed(pending))
        granted_batches.append(granted)
        resolved = pending.join(granted, "ticket_id", "left_semi")
        pending = checkpoint(_exclude_transactions(pending, resolved))
        pending_count, previous_count = pending.count(), pending_count
        if pending_count > previous_count / 2:
            return union_all([*granted_batches, _resolve_conflict_chains(pending)])
    return union_all(granted_batches)


def _find_already_sold_calls(validated: DataFrame) -> DataFrame:
    """Return ``first_seq`` and ``seq`` of valid sale calls whose ticket was already sold."""
    is_claim = is_call("sell_ticket") & col("reason").isNull()
    claims = validated.filter(is_claim).select(UNIT, "ticket_id", "seq")
    # Only tickets claimed more than once can create a dependency between transactions.
    contended_tickets = (
        claims.groupBy("ticket_id").count().filter("count > 1").drop("count")
    )
    contended_claims = checkpoint(
        salted_join(claims, contended_tickets, ["ticket_id"], spread_by="seq")
    )

    first_claims = first_per_key(contended_claims, [UNIT, "ticket_id"], "seq")
    duplicate_claims = contended_claims.join(first_claims, "seq", "left_anti")
    failed_txns = rejected(validated).select(UNIT).union(duplicate_claims.select(UNIT))
    granted = resolve_ticket_claims(
        _exclude_transactions(first_claims.drop("seq"), failed_txns)
    )
    conflicts = salted_join(
        first_claims,
        granted.withColumnRenamed(UNIT, "owner"),
        ["ticket_id"],
        spread_by="seq",
    ).filter(col("owner") < col(UNIT))
    return duplicate_claims.select(UNIT, "seq").union(conflicts.select(UNIT, "seq"))


def resolve_transactions(validated: DataFrame) -> DataFrame:
    """Determine which transactions commit, given individually validated calls.

    Sales get the ``reason`` 'already_ordered' if their own transaction or an earlier committed one
    sold the ticket first. Every call gets its transaction's ``failed_seq``, null if it commits.
    """
    validated = scratch_table(validated)
    failures = scratch_table(
        rejected(validated)
        .select(UNIT, "seq")
        .union(_find_already_sold_calls(validated))
    )
    failed_txns = checkpoint(
        failures.groupBy(UNIT).agg(F.min("seq").alias("failed_seq"))
    )
    failed_calls = failures.select("seq", lit("already_ordered").alias("other_reason"))
    return (
        validated.join(failed_txns, UNIT, "left")
        .join(failed_calls, "seq", "left")
        .withColumn("reason", coalesce("reason", "other_reason"))
        .drop("other_reason")
    )


def is_committed_call(name: str) -> Column:
    """Return a predicate for resolved calls of the given command whose transaction commits."""
    return is_call(name) & col("failed_seq").isNull()


def rolled_back_calls(resolved: DataFrame) -> DataFrame:
    """Return all calls of rolled-back transactions, defaulting ``reason`` to 'rolled_back'."""
    return resolved.filter(col("failed_seq").isNotNull()).fillna(
        "rolled_back", ["reason"]
    )
