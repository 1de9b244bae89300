"""Predicates on deficiency status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.text import normalize_text

CLOSED_STATUSES = ("resolved", "dismissed")


def is_closed(status: Column | str = "summary_status") -> Column:
    """Return whether a status marks a deficiency as closed. A null status counts as open."""
    return F.coalesce(normalize_text(status).isin(*CLOSED_STATUSES), F.lit(False))


def is_latest_status_closed() -> Column:
    """Aggregate a deficiency's timestamped rows, returning whether any row at the latest timestamp is closed."""
    last_closed_at = F.max(F.when(is_closed(), F.col("last_updated_at")))
    return last_closed_at.eqNullSafe(F.max("last_updated_at"))
