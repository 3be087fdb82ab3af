"""Helpers for inspecting Spark physical plans and their scan and shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def sum_plan_metric(
    collected_df: DataFrame, node_prefix: str, metric: str, column: str = ""
) -> int:
    """Sum a metric over plan nodes that match `node_prefix` and output `column`. Collect the DataFrame first."""
    nodes = _iter_plan_nodes(collected_df._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node
        for node in nodes
        if node.nodeName().startswith(node_prefix)
        and column in node.output().toString()
    )
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def _iter_plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from _iter_plan_nodes(node.children().apply(i))
