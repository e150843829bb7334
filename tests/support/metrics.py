"""Collect execution metrics from a query's physical plan."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame


def _iter_plan_nodes(plan) -> Iterator:
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    else:
        yield plan
        children = plan.children()
        for i in range(children.size()):
            yield from _iter_plan_nodes(children.apply(i))


def collect_row_metrics(df: DataFrame) -> Counter:
    """Execute a query and return its ``returned``, ``scanned`` and ``shuffled`` row counts."""
    row_counts = Counter(returned=len(df.collect()))
    for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan()):
        if node.nodeName().startswith("Scan parquet"):
            row_counts["scanned"] += node.metrics().apply("numOutputRows").value()
        elif node.nodeName() == "Exchange":
            row_counts["shuffled"] += (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
    return row_counts
