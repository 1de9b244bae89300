"""Helpers for measuring a job's shuffle, aggregation and sort workload from its physical plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter

from emberline.sources import files


def collect_plan_metrics(
    job: Callable[[], DataFrame], metric_fn: Callable[[JavaObject], float]
) -> list[float]:
    """Run ``job`` and apply ``metric_fn`` to each plan node of every table it writes and of its result."""
    metrics, original_write_new = [], files.write_new

    def record_metrics(df: DataFrame) -> None:
        query_execution = df.select("*")._jdf.queryExecution()
        query_execution.toRdd().count()
        metrics.extend(map(metric_fn, _iter_plan_nodes(query_execution.executedPlan())))

    def record_metrics_and_write(writer: DataFrameWriter, path: str) -> None:
        record_metrics(writer._df)
        original_write_new(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(files, "write_new", record_metrics_and_write)
        record_metrics(job())
    return metrics


def rows_shuffled(node: JavaObject) -> int:
    """Return the number of shuffle records written by an Exchange node, or 0 for any other node."""
    return (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )


def groups_per_task(node: JavaObject) -> float:
    """Return the average number of groups per task for an aggregate node, or 0 for any other node."""
    group_count = (
        node.nodeName().endswith("Aggregate")
        and node.metrics().apply("numOutputRows").value()
    )
    return group_count / node.execute().getNumPartitions() if group_count else 0


def sorted_per_task(node: JavaObject) -> float:
    """Return the average number of rows per task for a Sort node, or 0 for any other node."""
    row_count = node.nodeName() == "Sort" and node.execute().count()
    return row_count / node.execute().getNumPartitions() if row_count else 0


def _iter_plan_nodes(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _iter_plan_nodes(children.apply(index))
