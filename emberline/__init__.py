"""Reliability and inventory analytics for fire-safety equipment, on Spark."""

from emberline.period import DEFAULT_PERIOD, Period

__all__ = ["DEFAULT_PERIOD", "Period"]
