"""Spark jobs that turn short-term rental snapshots into clean tables and market reports."""

__version__ = "0.1.0"
