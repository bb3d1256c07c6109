"""Batch jobs, organized by subject area.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Its transformations are defined in
the same module; they take and return DataFrames and can be used independently.
"""
