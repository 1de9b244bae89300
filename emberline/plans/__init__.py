"""The batch jobs.

Every job is a function ``job(spark, source, **options)`` that returns a DataFrame. ``source`` is a
directory of Parquet tables, or a mapping from table names to DataFrames.
"""
