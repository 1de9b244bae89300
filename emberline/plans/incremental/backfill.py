"""Resumable, batched backfill of a persisted table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.keyed_table import KeyedTable
from emberline.sources.tables import checksum


class Store(Protocol):
    """A persisted table whose merges are idempotent and independent of batch order."""

    table: KeyedTable

    def merge(self, batch: DataFrame, batch_name: str) -> None: ...


def backfill(
    store: Store,
    history: DataFrame,
    column: str,
    boundaries: Sequence[date | int],
    lookup: DataFrame | None = None,
) -> None:
    """Merge ``history`` in batches split on ``column`` at ascending ``boundaries``, skipping completed batches.

    A batch is named after its bounds and a checksum of its rows, so it is merged again if its data changes.
    If the store joins the rows to a ``lookup`` table on ``column``, the checksum also covers the matching
    lookup rows. Batches run newest first, so recent data is available soonest. Nulls go in the oldest batch.
    """
    value = F.col(column)
    value_type = history.schema[column].dataType
    for start, end in reversed(list(pairwise(["start", *map(str, boundaries), "end"]))):
        in_batch = F.lit(True)
        if start != "start":
            in_batch &= value >= F.lit(start).cast(value_type)
        if end != "end":
            in_batch &= value.isNull() | (value < F.lit(end).cast(value_type))
        batch = history.where(in_batch)
        digest = checksum(batch)
        if lookup is not None:
            digest ^= checksum(
                lookup.where(in_batch).join(
                    batch.select(column).distinct(), column, "left_semi"
                )
            )
        batch_name = f"{start}_{end}_{digest:016x}"
        if not store.table.has_batch(batch_name):
            store.merge(batch, batch_name)
        store.table.remember(batch_name)
