"""Report sorting and window calculations that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberline.operators.skew import estimate_task_count
from emberline.session import get_shuffle_partitions
from emberline.sources.scratch import materialize


def sort_extract(extract: DataFrame) -> DataFrame:
    """Sort by slice in date order, then by id. The extra sort keys spread a skewed id across partitions.

    Extracts compress so well that Spark would sort millions of rows per task, so the partition count is
    derived from the row count. A small extract has one partition and is written as a single file.
    """
    order = ["slice_id", "id", "building_name", "device_type"]
    return extract.repartitionByRange(
        estimate_task_count(extract, min_tasks=1), *order
    ).sortWithinPartitions(*order)


def sort_by_customer(inventory: DataFrame) -> DataFrame:
    """Sort by customer name. The extra sort keys spread a large customer's rows across tasks."""
    return inventory.orderBy(
        "customer_name", "building_id", "device_id", "parent_device_id"
    )


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by the grouping keys, with the total row last."""
    return report.orderBy("is_total", *keys)


class WindowMeasure(NamedTuple):
    """A window calculation that :func:`running` evaluates for each row from the other rows in its group.

    ``scan`` evaluates it over a window, ``summarize`` aggregates a block of rows to the single value that
    other blocks need, and ``merge`` combines a row's block-local result with the carryover from other blocks.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the preceding rows, giving 0 for the first row."""
    return WindowMeasure(
        value,
        scan=lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarize=lambda column, sort_key: F.sum(column),
        merge=lambda local_sum, carryover: local_sum + F.coalesce(carryover, F.lit(0)),
    )


def last_preceding_value(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` in the preceding rows."""
    return WindowMeasure(
        value,
        scan=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def lead_value(value: Column) -> WindowMeasure:
    """Return a measure for the next row's ``value``, or null for the last row. ``value`` must not be null."""
    return WindowMeasure(
        value,
        scan=lambda column, window: F.lead(column).over(window),
        summarize=F.min_by,
        merge=F.coalesce,
    )


def running_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like :func:`running`, but for small groups: use a plain window, which sorts each group in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: measure.scan(measure.value, window)
            for name, measure in measures.items()
        }
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_blocks: int = 1,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` computed over each group in ascending ``order``, regardless of group size.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned by ``keys``
    and ``order`` into evenly sized blocks, which are scanned independently. Groups that span a block
    boundary are then corrected using one summary row per block. There is one block per shuffle partition,
    with a minimum of ``min_blocks``. Keys must not be null.
    """
    block_count = max(get_shuffle_partitions(rows.sparkSession), min_blocks)
    with_values = rows.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    # Range boundaries are sampled. Materializing the blocks keeps them stable across both passes and any retries.
    partitioned = with_values.repartitionByRange(block_count, *keys, *order)
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    block_keys = [*keys, "_block"]

    block_measures = {
        name: measure._replace(value=F.col(name)) for name, measure in measures.items()
    }
    scanned = running_in_window(
        blocks.repartitionById(block_count, "_block"),
        block_keys,
        order,
        **block_measures,
    )
    carryover = F.broadcast(
        _compute_block_carryover(blocks, keys, order, block_measures)
    )
    merged_columns = {
        name: measure.merge(F.col(name), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        scanned.join(carryover, block_keys, "left")
        .withColumns(merged_columns)
        .select(*with_values.columns)
    )


def with_row_number(
    rows: DataFrame,
    order: Sequence[str],
    name: str = "row_id",
    weight: Column | None = None,
) -> DataFrame:
    """Number all rows from 0 in ascending ``order``. Each row advances the counter by ``weight`` (default 1)."""
    row_offset = preceding_sum(F.lit(1) if weight is None else weight)
    return running(
        rows.withColumn("_all", F.lit(True)), ["_all"], order, **{name: row_offset}
    ).drop("_all")


def _compute_block_carryover(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return the contribution from other blocks for each group and block, as ``_carried``.

    Only a block's first and last groups can span a boundary, so the result has at most two rows per block,
    regardless of the number of rows and groups.
    """
    group = F.struct(*keys)
    boundary_keys = blocks.groupBy("_block").agg(
        F.array(F.min(group), F.max(group)).alias("ends")
    )
    boundary_rows = blocks.join(
        F.broadcast(boundary_keys.select(F.inline("ends"))), list(keys), "left_semi"
    )
    summaries = boundary_rows.groupBy(*keys, "_block").agg(
        *(
            measure.summarize(measure.value, F.struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    scanned = running_in_window(summaries, keys, ["_block"], **measures)
    return scanned.select(*keys, "_block", F.struct(*measures).alias("_carried"))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
