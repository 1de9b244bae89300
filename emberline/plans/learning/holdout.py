"""Deterministic train/holdout split for measuring model accuracy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_holdout(id_column: str) -> Column:
    """Return whether an id is in the holdout set. Holdout rows are excluded from training but still scored."""
    return F.col(id_column) % HOLDOUT_MODULUS == 0
