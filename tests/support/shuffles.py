"""Helpers for counting the shuffle records written by a query."""

from pyspark.sql import DataFrame


def _count_shuffle_rows_written(plan) -> int:
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan":
        return _count_shuffle_rows_written(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return _count_shuffle_rows_written(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return rows_written + sum(
        _count_shuffle_rows_written(children.apply(i)) for i in range(children.size())
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total rows written by all shuffles. `df` must be collected or checkpointed first."""
    return _count_shuffle_rows_written(df._jdf.queryExecution().executedPlan())
