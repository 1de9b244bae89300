"""The three standard reports: failure rates, failure modes and inventory."""
