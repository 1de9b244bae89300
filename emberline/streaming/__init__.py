"""Streaming jobs that incrementally update a stored table as files arrive.

Each job is a function ``job(spark, source, state_dir=..., every=...)``. It processes the data that arrived since
its last run with that ``state_dir`` and returns the table. Given a trigger interval ``every``, it keeps running.

Late data is always accepted, so there is no watermark and state is never evicted. State is
stored in RocksDB or Parquet, never on the heap.
"""
