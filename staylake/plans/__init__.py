"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take an ``output_dir``, which defaults to a new directory on shared storage. The ``sql`` directories
contain equivalent DuckDB reference queries, which the tests use to validate job output.
"""
