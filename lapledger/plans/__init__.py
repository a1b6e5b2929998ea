"""Spark jobs, grouped by subject area.

A job is a function that takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that write tables or
reports also take ``output_dir``. Each job is defined alongside the DataFrame transformations it uses.
"""
