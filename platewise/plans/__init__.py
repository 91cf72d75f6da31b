"""Batch jobs. Each takes a ``SparkSession`` and a ``Source``, writes any outputs, and returns its result.

Modules named ``<subject>_sql`` contain equivalent DuckDB reference queries, which the tests compare the jobs against.
"""
