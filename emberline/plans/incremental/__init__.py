"""Persisted tables that are updated incrementally in batches instead of reprocessing the full history."""
